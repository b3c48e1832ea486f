"""Tests for byte-level BPE, token files and sequence packing against reference tokenizers."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitwright.llm import queries
from fitwright.llm.byte_pairs import (
    BytePairEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from fitwright.llm.cutting_stock import (
    best_fit_decreasing,
    knapsack_table,
    plan_bins,
    solve_relaxation,
)
from fitwright.llm.packing import assemble_sequences, pack_documents
from fitwright.llm.token_files import read_token_files, write_token_files
from fitwright.llm.tokenizing import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    checksum,
    make_documents_df,
    make_edge_case_rows,
    pack_token_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import simulate_executor_loss
from tests.support import settings as spark_settings

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
EDGE_CASE_FRAGMENTS = [
    *"'''stmd   \n\n\t.,,a1é!Σ",
    "re",
    "ll",
    "ve",
    "\u0301",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x00",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
        "".join
    )
    | st.text(),
    max_size=5,
)
ROWS = make_edge_case_rows(
    [prose(1), prose(2, 3), prose(3, 400_000), "x" * 20_000, *map(prose, range(4, 40))]
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library_bpe(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def own_bpe(ranks):
    return BytePairEncoder(ranks)


@pytest.fixture(
    scope="module", params=[queries.STORAGE_TOKENIZER, queries.PACKING_TOKENIZER, None]
)
def tokenizer_pair(request):
    tokenizer = Tokenizer.from_file(
        vocabulary_path(request.param or queries.STORAGE_TOKENIZER)
    )
    if not request.param:
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    return tokenizer, TextEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 0])
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    ]


def read_document_rows(spark, tables_dir):
    return sorted(
        spark.read.parquet(f"{tables_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_bpe_matches_tiktoken(own_bpe, library_bpe, texts):
    ids, _ = own_bpe(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        pack_token_ids(library_bpe.encode_ordinary(text)) for text in texts
    ]


def test_bpe_matches_tiktoken_across_unicode_code_points(own_bpe, library_bpe):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert own_bpe(pa.array([text]))[0][0].as_py() == pack_token_ids(
        library_bpe.encode_ordinary(text)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer_pair, texts):
    tokenizer, encoder = tokenizer_pair
    expected = [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_cache_overflow_and_collisions_do_not_affect_encoding(
    ranks, library_bpe, monkeypatch
):
    monkeypatch.setattr("fitwright.llm.tokenizing._CACHE_BYTES", 2000)
    monkeypatch.setattr("fitwright.llm.tokenizing._CACHE_SLOTS", 64)
    encoder = BytePairEncoder(ranks)
    for text in map(prose, range(30)):
        assert encoder(pa.array([text]))[0][0].as_py() == pack_token_ids(
            library_bpe.encode_ordinary(text)
        )


def test_encode_decode_round_trip_with_byte_offsets(spark, ranks, library_bpe):
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents_df(spark, ROWS)), ranks
    )
    for _, ids, offsets in encoded_df.collect():
        tokens = library_bpe.decode_tokens_bytes(np.frombuffer(ids, "<u4").tolist())
        assert offsets == pack_token_ids(
            list(accumulate(map(len, tokens), initial=0))[:-1]
        )
    assert Counter(map(tuple, decode_ids(encoded_df, ranks).collect())) == Counter(
        (
            doc_id,
            pack_token_ids(library_bpe.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in ROWS
    )
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), ranks), ranks).collect()
        == []
    )


def test_round_trip_report(spark, small_tables, library_bpe):
    report = sorted(queries.byte_pair_round_trip(spark, small_tables).collect())
    for row, (doc_id, text) in zip(
        report, read_document_rows(spark, small_tables), strict=True
    ):
        ids = library_bpe.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        assert row == (doc_id, len(ids), *digests)


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_token_shards_form_contiguous_array_ordered_by_doc_id(
    spark, tmp_path, end_id, id_type
):
    output_dir = tmp_path / "a folder"
    tokenizer_file = vocabulary_path(queries.STORAGE_TOKENIZER)
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = sorted(
            write_token_files(
                docs_df, str(output_dir), tokenizer_file, end_id
            ).collect()
        )
    assert len(shards) > 3
    (output_dir / "shard-000001-lost.tokens").write_bytes(b"left by a lost executor")
    all_ids = np.concatenate(
        [np.memmap(output_dir / f"{s.name}.tokens", id_type, "r") for s in shards]
    )

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    sort_keys = [-np.inf if row.doc_id is None else row.doc_id for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert [*(row.start for row in stored_rows), len(all_ids)] == [
        0,
        *accumulate(r.n_tokens for r in stored_rows),
    ]
    assert b"".join(row.ids for row in stored_rows) == pack_token_ids(all_ids)
    expected = reference_token_ids(queries.STORAGE_TOKENIZER, ROWS)
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == Counter(
        (doc_id, pack_token_ids([*ids[:-1], end_id])) for doc_id, ids in expected
    )


def test_token_file_report(spark, small_tables, tmp_path):
    encoded = reference_token_ids(
        queries.STORAGE_TOKENIZER, read_document_rows(spark, small_tables)
    )
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, next(starts), len(ids), checksum(ids)) for doc_id, ids in encoded
    ]
    assert sorted(queries.token_file_export(spark, small_tables).collect()) == expected

    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        vocabulary_path(queries.STORAGE_TOKENIZER),
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_shards_and_manifest_share_directory_for_unnormalized_uri(spark, tmp_path):
    tokenizer_file = vocabulary_path(queries.STORAGE_TOKENIZER)
    docs_df = make_documents_df(spark, [(1, prose(1))])
    (shard,) = write_token_files(
        docs_df, f"file://{tmp_path}/a/../b/", tokenizer_file
    ).collect()
    assert [path.name for path in tmp_path.iterdir()] == ["b"]
    assert (tmp_path / "b" / f"{shard.name}.tokens").exists()
    assert (
        read_token_files(spark, str(tmp_path / "b")).first().n_tokens == shard.n_tokens
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**11]), min_size=1, max_size=20))
def test_bin_plan_satisfies_demand_exactly(counts):
    demand = np.array([0, *counts])
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for configuration, n_bins in plan_bins(demand).items():
        assert 0 < sum(configuration) <= len(counts) and n_bins > 0
        np.add.at(packed_counts, list(configuration), n_bins)
    assert list(packed_counts) == list(demand)


def test_knapsack_table_matches_known_values():
    assert list(knapsack_table(np.array([0, 0, 3, 5, 0, 0, 0, 0.0]))) == [
        0,
        0,
        3,
        5,
        6,
        8,
        10,
        11,
    ]


def test_linear_program_outperforms_best_fit_on_hard_instance():
    lengths = np.random.default_rng(0).integers(100, 275, 20_000)
    demand = np.bincount(lengths, minlength=513)
    covered = np.zeros(513)
    for configuration, n_bins in solve_relaxation(demand).items():
        np.add.at(covered, list(configuration), n_bins)
    assert (covered >= demand - 1e-6).all()
    lower_bound = lengths.sum() / 512
    assert plan_bins(demand).total() < 1.025 * lower_bound
    assert best_fit_decreasing(demand, Counter()).total() > 1.04 * lower_bound


def test_packed_sequences_contain_each_chunk_once_without_gaps(spark):
    rng = random.Random(0)
    tokenizer_file = vocabulary_path(queries.PACKING_TOKENIZER)
    rows = make_edge_case_rows(
        [prose(seed, rng.choice([5, 40, 90, 3000])) for seed in range(60)]
        + ["a " * 255]
    )
    chunks_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer_file,
        capacity=256,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }
    simulate_executor_loss(spark)
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in chunks_df.collect()
    )
    encoded = reference_token_ids(queries.PACKING_TOKENIZER, rows)
    assert actual == Counter(
        (doc_id, start // 256, start, pack_token_ids(ids[start : start + 256]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    )
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) == 256 and sum(lengths) == sum(len(ids) for _, ids in encoded)
    assert pack_documents(make_documents_df(spark, []), tokenizer_file).collect() == []


def test_packing_report_reaches_sequence_count_lower_bound(spark, medium_tables):
    chunks = (
        queries.packed_pieces(spark, medium_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sorted(chunk[:5] for chunk in chunks) == [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
        )
        for doc_id, ids in reference_token_ids(
            queries.PACKING_TOKENIZER, read_document_rows(spark, medium_tables)
        )
        for start in range(0, len(ids), 2048)
    ]
    for _, group in groupby(chunks, lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(
            *((chunk.offset, chunk.length) for chunk in group), strict=True
        )
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert chunks[-1].sequence_id + 1 == -(
        -sum(chunk.length for chunk in chunks) // 2048
    )
