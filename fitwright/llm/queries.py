"""Corpus jobs that each apply one operator to a full table and return per-row results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from fitwright.llm.expressions import count_where
from fitwright.llm.minhash import MinHash
from fitwright.llm.near_duplicates import find_near_duplicates
from fitwright.llm.packing import SEQUENCE_TOKENS, pack_documents
from fitwright.llm.personal_data import SEED_RULES, find_personal_data
from fitwright.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from fitwright.llm.secret_scan import BASE_RULES, find_secrets
from fitwright.llm.spans import Rule, format_spans
from fitwright.llm.tables import (
    fit_and_score_quality,
    read_corpus_table,
    read_training_labels,
)
from fitwright.llm.token_files import read_token_files, write_token_files
from fitwright.llm.tokenizing import vocabulary_path
from fitwright.llm.toxicity import THRESHOLD, ToxicityModel
from fitwright.llm.training import is_held_out
from fitwright.llm.vector_index import VectorIndex
from fitwright.storage import new_output_path

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def toxicity_scores(
    spark: SparkSession, tables: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without holdout labels."""
    docs = read_corpus_table(spark, tables)
    model = ToxicityModel.fit(docs, read_training_labels(spark, tables))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality from its text and source, and flag whether to keep it."""
    scored = fit_and_score_quality(
        read_corpus_table(spark, tables), read_training_labels(spark, tables)
    )
    return scored.withColumn("held_out", is_held_out())


def embedding_neighbours(
    spark: SparkSession, tables: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of ids divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, tables, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return VectorIndex.build(embeddings).search(queries, k)


def near_duplicate_components(
    spark: SparkSession, tables: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates. The smallest id labels each component and is marked as kept."""
    return find_near_duplicates(
        read_corpus_table(spark, tables), MinHash(shingle_words, percent)
    )


def packed_pieces(
    spark: SparkSession,
    tables: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    tokenizer_file = vocabulary_path(PACKING_TOKENIZER, tokenizers)
    docs = read_corpus_table(spark, tables)
    return pack_documents(docs, tokenizer_file, capacity, keep_ids=False)


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report secrets per document: counts and a digest of base-rule spans, plus all spans."""
    return _span_report(find_secrets(read_corpus_table(spark, tables)), BASE_RULES)


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report PII per document: counts and a digest of seed-rule spans, plus all spans."""
    return _span_report(
        find_personal_data(read_corpus_table(spark, tables)), SEED_RULES
    )


def quality_rule_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its failed quality rules.

    ``base_failed`` flags documents with fewer than 50 words, or with more than half of their
    words in repeated n-grams.
    """
    quality_df = apply_quality_rules(read_corpus_table(spark, tables)).select(
        "doc_id", "quality.*"
    )
    base_rules = F.lit([rule.name for rule in BASE_THRESHOLDS])
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = F.arrays_overlap("failed", base_rules).alias("base_failed")
    return quality_df.select("doc_id", *count_cols, base_failed, "kept", "failed")


def token_file_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Export token files, read them back, and return each document's offset and checksum."""
    output = output or new_output_path(spark, "tokens")
    tokenizer_file = vocabulary_path(STORAGE_TOKENIZER, tokenizers)
    write_token_files(read_corpus_table(spark, tables), output, tokenizer_file)
    tokens_df = read_token_files(spark, output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS, tokenizers))
    return decode_ids(
        encode_texts(read_corpus_table(spark, tables), ranks), ranks
    ).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _span_report(spans_df: DataFrame, base_rules: Sequence[Rule]) -> DataFrame:
    kinds = [rule.kind for rule in base_rules]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))

    def count_spans(kind: str) -> Column:
        return count_where(F.col("spans"), lambda span: span["kind"] == kind).alias(
            f"n_{kind}"
        )

    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
