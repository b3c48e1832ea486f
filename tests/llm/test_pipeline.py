"""Tests for the corpus pipeline on known cases. The insults and the password are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fitwright.llm.queries import PACKING_TOKENIZER
from fitwright.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_rows,
    pack_token_ids,
    prose,
    with_conflicting_columns,
)

CLEAN = range(200)
JUNK = range(200, 260)
TOXIC = range(260, 320)
TEXTS = {
    **{doc_id: prose(doc_id, 60 + 3 * doc_id) for doc_id in CLEAN},
    **{doc_id: make_low_quality_text(doc_id) for doc_id in JUNK},
    **{doc_id: f"{prose(doc_id)} You nitwit." for doc_id in TOXIC},
    400: prose(30, 150),
    401: f"{prose(31, 153)} The end.",
    402: f"{prose(402)} Use password=made-up-1 here.",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark, list(TEXTS.items()), n_chars=list(map(len, TEXTS.values()))
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    label_rows = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(0, 320, 2)
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, tables, tmp_path):
    pieces = (
        corpus_pipeline.run_pipeline(spark, tables, str(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == make_documents_df(spark, []).dtypes for df in stage_dfs)
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_dfs] == [
        [*CLEAN, *TOXIC, 400, 401, 402],
        [*CLEAN, 400, 401, 402],
        [*CLEAN, 402],
        [*CLEAN, 402],
    ]
    expected_texts = [
        *(TEXTS[doc_id] for doc_id in CLEAN),
        f"{prose(402)} Use [REDACTED] here.",
    ]
    final_rows = stage_dfs[-1].orderBy("doc_id")["text", "n_chars"].collect()
    assert final_rows == [(text, len(text)) for text in expected_texts]
    encodings = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER)).encode_batch(
        expected_texts
    )
    assert b"".join(p.ids for p in pieces) == b"".join(
        pack_token_ids([*encoding.ids, 0]) for encoding in encodings
    )


def test_keeps_clean_text_sharing_an_id_with_low_quality_text(
    spark, tables, either_way
):
    clean_rows = [(500, prose(500)), (None, prose(501))]
    docs = make_documents_df(
        spark,
        [
            *TEXTS.items(),
            *clean_rows,
            (500, make_low_quality_text(500)),
            (None, make_low_quality_text(501)),
        ],
    )
    filtered = corpus_pipeline.drop_low_quality(spark, docs, tables)
    assert set(
        filtered.filter("coalesce(doc_id, 500) = 500")["doc_id", "text"].collect()
    ) == set(clean_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(spark, tables, name, stage):
    rows = make_edge_case_rows([TEXTS[doc_id] for doc_id in range(320)])
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = stage(spark, docs, tables)
    if name == "packing":
        first_pieces = result.filter("piece = 0").collect()
        assert Counter(piece.doc_id for piece in first_pieces) == Counter(
            doc_id for doc_id, _ in rows
        )
    else:
        assert result.dtypes == docs.dtypes
        assert Counter(docs.filter("doc_id between 3 and 199").collect()) <= Counter(
            result.collect()
        )
        assert Counter(result.collect()) <= Counter(docs.collect())
    assert stage(spark, make_documents_df(spark, []), tables).collect() == []
