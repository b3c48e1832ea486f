"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.arrays import inline_rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or model parameters without starting Python workers."""
    return spark.range(0, 1, numPartitions=1).select(inline_rows(rows, schema))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, frames)


def with_columns_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a regular column's expression into every downstream filter that references
    it, which would parse the same line repeatedly. Generator output is not inlined.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return frame.select("*", F.inline(F.array(F.struct(*aliased))))


def preview(frame: DataFrame, n_rows: int) -> list[dict[str, Any]]:
    """Return the first rows as dicts. On an ordered DataFrame this is a top-k, not a full sort."""
    return [row.asDict(recursive=True) for row in frame.take(n_rows)]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
