"""Hashed TF-IDF.

A document is a row with ``buckets``, the sorted hash buckets of its tokens as returned by
:func:`fitwright.functions.text.hash_buckets`. Vectors stay sparse throughout, and only
per-bucket counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.operators.lookup import lookup_join

N_BUCKETS = 10_000
IDF_SCHEMA = "bucket int, doc_freq bigint, idf double"

# Sentinel bucket added once per document, so documents are counted in the same pass as terms.
DOC_COUNT_BUCKET = -1

_IDF_ROW_BYTES = 48


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``bucket``, with the token count as ``tf``.

    The buckets are sorted, so the counts are run lengths and need no shuffle.
    """
    buckets = F.col("buckets")
    run_ends = F.array_compact(
        F.transform(
            buckets,
            lambda bucket, i: F.when(~bucket.eqNullSafe(F.get(buckets, i + 1)), i + 1),
        )
    )
    runs = documents.withColumn("_ends", run_ends).select(
        "*", F.posexplode_outer("_ends").alias("_run", "_end")
    )
    run_start = F.zeroifnull(F.get("_ends", F.col("_run") - 1))
    return runs.filter(F.col("_end").isNotNull()).select(
        *[name for name in documents.columns if name != "buckets"],
        buckets[run_start].alias("bucket"),
        (F.col("_end") - run_start).alias("tf"),
    )


def count_terms(documents: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute term frequency (``tf``) and document frequency (``doc_freq``) per group and ``bucket``.

    The :data:`DOC_COUNT_BUCKET` row holds the group's document count. Counts from disjoint sets
    of documents can be combined with :func:`merge_counts`.
    """
    terms = documents.select(
        *group_cols,
        "buckets",
        F.posexplode(F.array_prepend("buckets", DOC_COUNT_BUCKET)).alias(
            "position", "bucket"
        ),
    )
    is_duplicate = terms.bucket.eqNullSafe(F.get("buckets", terms.position - 2))
    return terms.groupBy(*group_cols, "bucket").agg(
        F.count("*").alias("tf"), F.count_if(~is_duplicate).alias("doc_freq")
    )


def merge_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the output of :func:`count_terms` by ``group_cols`` and ``bucket``."""
    return counts.groupBy(*group_cols, "bucket").agg(
        F.sum("tf").alias("tf"), F.sum("doc_freq").alias("doc_freq")
    )


def compute_idf(counts: DataFrame, n_buckets: int) -> DataFrame:
    """Compute ``doc_freq`` and ``idf = ln((documents + 1) / (doc_freq + 1))`` for every ``bucket``.

    ``counts`` comes from :func:`count_terms`. It is read twice, so it should be materialized.
    """
    doc_counts = counts.filter(counts.bucket == DOC_COUNT_BUCKET)
    n_documents = doc_counts.agg(F.zeroifnull(F.sum("doc_freq"))).scalar()
    zero_counts = counts.sparkSession.range(n_buckets).selectExpr(
        "int(id) bucket", "0L doc_freq"
    )
    observed_counts = counts.filter(counts.bucket != DOC_COUNT_BUCKET).select(
        "bucket", "doc_freq"
    )
    totals = (
        observed_counts.union(zero_counts)
        .groupBy("bucket")
        .agg(F.sum("doc_freq").alias("doc_freq"))
    )
    return totals.withColumn("idf", F.log((n_documents + 1) / (totals.doc_freq + 1)))


def tfidf(documents: DataFrame, idf: DataFrame, n_buckets: int) -> DataFrame:
    """Return :func:`term_frequencies` with ``weight = tf * idf``. Vectors are not normalized."""
    weights = idf.select("bucket", "idf")
    terms = lookup_join(
        term_frequencies(documents),
        weights,
        ["bucket"],
        n_bytes=n_buckets * _IDF_ROW_BYTES,
    )
    return terms.withColumn("weight", terms.tf * terms.idf).drop("idf")
