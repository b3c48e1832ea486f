"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory containing
the training labels. All stages but the last preserve the input schema, including extra columns.
Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.llm.joins import unique_column_name, exclude_doc_texts
from fitwright.llm.near_duplicates import drop_near_duplicates
from fitwright.llm.packing import pack_documents
from fitwright.llm.queries import PACKING_TOKENIZER
from fitwright.llm.secret_scan import find_secrets
from fitwright.llm.spans import redact
from fitwright.llm.tables import (
    fit_and_score_quality,
    read_corpus_table,
    read_training_labels,
)
from fitwright.llm.tokenizing import vocabulary_path
from fitwright.llm.toxicity import THRESHOLD, ToxicityModel
from fitwright.storage import new_output_path, write_and_reload


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, matching on both ID and text."""
    predictions = fit_and_score_quality(docs, read_training_labels(spark, sf_dir))
    return exclude_doc_texts(docs, predictions.filter(~F.col("kept")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text scores at or above the toxicity threshold."""
    model = ToxicityModel.fit(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score() < THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping one lowest-ID row per group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows without secrets are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    scanned = find_secrets(docs, output=spans_col)
    redacted = scanned.withColumn("text", redact(F.col("text"), F.col(spans_col)))
    n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and positions in 2,048-token sequences."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<output>/<stage>``."""
    output = output or new_output_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
