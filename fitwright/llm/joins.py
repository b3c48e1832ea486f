"""Helpers for joining per-document results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.operators.lookup import lookup_join, size_in_bytes
from fitwright.session import fits_broadcast, tasks_for
from fitwright.storage import materialize

_BYTES_PER_TASK = (2**18, 2**27)


def materialize_and_coalesce(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and coalesce it to a partition count suited to its size."""
    return _materialize_with_size(df)[0]


def broadcast_if_small(df: DataFrame, size_expr: Column | None = None) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is small enough.

    Broadcasting avoids shuffling document text. Larger tables use a sort-merge join, where AQE
    splits skewed partitions. ``size_expr`` is the aggregate that measures the size in bytes.
    """
    df, size = _materialize_with_size(df, size_expr)
    return (
        F.broadcast(df) if fits_broadcast(df.sparkSession, size) else df.hint("merge")
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df`` and join it to ``df``, which may be heavily skewed on ``key``.

    The lookup table is broadcast if its measured size is small. Otherwise, hot keys are salted.
    """
    lookup_df, size = _materialize_with_size(lookup_df)
    return lookup_join(df, lookup_df, [key], how, size)


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``, using a null-safe anti join."""
    return _null_safe_anti_join(docs, F.col("doc_id"), excluded.select("doc_id"))


def exclude_doc_texts(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents that match a row of ``excluded`` on both ``doc_id`` and ``text_hash``."""
    return _null_safe_anti_join(
        docs, row_key(), excluded.select(F.struct("doc_id", "text_hash"))
    )


def row_key() -> Column:
    """Return a (``doc_id``, ``text_hash``) key to distinguish texts with duplicate or null IDs."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _null_safe_anti_join(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    key_col = unique_column_name(docs, "unwanted_id")
    return docs.join(
        broadcast_if_small(keys_df.toDF(key_col)),
        key.eqNullSafe(F.col(key_col)),
        "left_anti",
    )


def _materialize_with_size(
    df: DataFrame, size_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and coalesce ``df``, returning it with its size in bytes.

    Coalescing helps because small results often inherit the full corpus's partition count.
    """
    spark, df = df.sparkSession, materialize(df)
    coalesced = df.coalesce(spark.sparkContext.defaultParallelism)
    size = (
        coalesced.agg(size_in_bytes(df) if size_expr is None else size_expr).first()[0]
        or 0
    )
    return df.coalesce(tasks_for(spark, size, *_BYTES_PER_TASK)), size
