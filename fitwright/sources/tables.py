"""Schemas and readers for the input tables, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.files import read_text_lines, repartition_small_input
from fitwright.sources.rentals import TEXT_COLUMNS, read_rental_csv
from fitwright.storage import glob

SCHEMAS = {
    "page_lines": "line_id bigint, line string",
    "news_lines": "line_id bigint, publisher string, line string",
    "headline_feed": (
        "message_id bigint, article_id bigint, publisher string, title string, "
        "edited_at timestamp_ntz"
    ),
    "rental_hours": ", ".join(
        ["instant bigint", *(f"{name} string" for name in TEXT_COLUMNS)]
    ),
    "rental_requests": "request_id bigint, sent_at timestamp_ntz, raw_record string",
    "unspaced_sentences": "sentence_id bigint, text string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<word: string, tag: string>>",
    "lexicon": "word string, freq bigint",
    "word_tags": "word string, tag string, freq bigint",
    "gazetteer": "name string, kind string",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without repartitioning."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read like :func:`scan_table`, repartitioning small tables to spread heavy per-row work."""
    return repartition_small_input(scan_table(spark, folder, name))


def scan_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` if ``path`` contains tables; otherwise read ``path`` as text files."""
    if _contains_tables(spark, path):
        return scan_table(spark, path, name)
    return read_text_lines(spark, path)


def scan_rentals(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read ``rental_hours`` if ``path`` contains tables; otherwise read ``path`` as CSV files."""
    if _contains_tables(spark, path):
        return scan_table(spark, path, "rental_hours")
    return read_rental_csv(spark, path, multi_line)


def _contains_tables(spark: SparkSession, path: str) -> bool:
    return bool(glob(spark, path, f"{{{','.join(SCHEMAS)}}}.parquet"))
