"""Utilities for processing Arrow record batches in Spark tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitwright.session import fits_broadcast

_RESULT_BATCH_ROWS = 512
_TASK_RESULT_BYTES = 4096


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_runs(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each run of consecutive rows with the same key (the first column).

    The key is prepended to every output row. The caller must ensure each key forms a single run.
    For many small groups this is far cheaper than ``applyInArrow``, which shuffles, sorts and
    then makes one call into Python per group.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (
            row
            for b in batches
            for row in zip(*map(_to_pylist, b.columns), strict=True)
        )
        runs = groupby(tuples, itemgetter(0))
        results = ((key, *result) for key, run in runs for result in func(run))
        for chunk in batched(results, _RESULT_BATCH_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return rows.mapInArrow(map_partition, schema)


def sum_over_batches(
    rows: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    n_tasks: int | None = None,
) -> np.ndarray:
    """Sum ``summand(batch)``, an array of the given ``shape``, over all batches of ``rows``.

    Each task returns one partial sum. If ``n_tasks`` bounds the task count and the combined size is
    small, the partial sums are collected directly, which saves a stage. Otherwise Spark aggregates
    them element-wise, so the driver collects only one array regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summand(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"cells": to_lists(total.reshape(1, -1))})

    partial_sums = rows.mapInArrow(sum_partition, "cells array<double>")
    size = math.prod(shape)
    if n_tasks and fits_broadcast(
        rows.sparkSession, n_tasks * (8 * size + _TASK_RESULT_BYTES)
    ):
        return (
            pc.list_flatten(partial_sums.toArrow()["cells"])
            .to_numpy()
            .reshape(-1, *shape)
            .sum(0)
        )

    cells = partial_sums.select(F.posexplode("cells").alias("cell", "value"))
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total.reshape(shape)


def _to_pylist(column: pa.Array) -> list:
    """Convert to a Python list via NumPy, which is many times faster than ``to_pylist``."""
    values = np.full(len(column), None)
    is_valid = column.is_valid().to_numpy(zero_copy_only=False)
    values[is_valid] = column.drop_null().to_numpy(zero_copy_only=False)
    return values.tolist()
