"""Binning of continuous features."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.operators.batches import to_lists, to_matrix
from fitwright.operators.frames import create_local_df
from fitwright.operators.ranking import add_running_totals
from fitwright.storage import materialize

# Up to this many distinct values across all features, each feature is summed in a single task.
_LOW_CARDINALITY_LIMIT = 1_000_000


class Split(NamedTuple):
    """A binary split on whether the value at index ``feature`` exceeds ``threshold``."""

    feature: int
    threshold: float


def bin_indices(features: Column | str, edges: Mapping[int, np.ndarray]) -> Column:
    """Return each feature's bin index: the number of its ascending ``edges`` below its value."""

    @F.arrow_udf("array<int>")
    def assign_bins(values: pa.Array) -> pa.Array:
        columns = enumerate(to_matrix(values).T)
        bins = [
            np.searchsorted(edges.get(feature, []), column)
            for feature, column in columns
        ]
        return to_lists(np.column_stack(bins).astype(np.int32))

    # Marked nondeterministic only to stop Catalyst re-evaluating it in inferred filters.
    return assign_bins.asNondeterministic()(features)


def find_midpoint_splits(
    points: DataFrame, features_col: str, n_bins: int
) -> list[Split]:
    """Find 1 to ``n_bins - 1`` splits per non-constant feature, midway between adjacent values.

    Low-cardinality features are split between all distinct values, and others nearest their
    quantiles. Splits use exact counts over all points, so they are independent of partitioning.
    """
    values = points.select(F.posexplode_outer(features_col).alias("feature", "value"))
    counts = values.groupBy("feature", "value").agg(
        F.count("*").alias("n"), F.lit(1).alias("one")
    )
    counts = materialize(counts)
    is_bounded = counts.count() <= _LOW_CARDINALITY_LIMIT
    totals = add_running_totals(
        counts, ["feature"], F.col("value"), ["n", "one"], is_bounded
    )

    def get_count(prefix: str) -> Column:
        is_low_cardinality = F.col("total_one") <= n_bins
        return F.when(is_low_cardinality, F.col(f"{prefix}one")).otherwise(
            F.col(f"{prefix}n")
        )

    def find_nearest_value(rank: Column) -> Column:
        offset = rank * n_bins - F.col("cut") * get_count("total_")
        distance = 2 * F.abs(offset) + (offset > 0).cast("int")
        return F.min_by(
            "value", F.when((rank > 0) & (rank < get_count("total_")), distance)
        )

    lower, upper = map(
        find_nearest_value,
        (get_count("running_"), get_count("running_") - get_count("")),
    )
    candidates = totals.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(n_bins - 1)))
    )
    splits = candidates.groupBy("feature", "cut").agg(
        (lower / 2 + upper / 2).alias("threshold")
    )
    return sorted(
        {Split(row.feature, row.threshold) for row in splits.dropna().collect()}
    )


def quantile_thresholds(
    points: DataFrame, width: int, n_bins: int, relative_error: float = 0.001
) -> DataFrame:
    """Compute equal-frequency bin thresholds for each of the ``width`` elements of ``features``.

    Returns one row per ``feature`` and 1-based ``cut``. Tree-aggregated sketches keep the rank of
    each ``threshold`` within ``relative_error`` of its quantile, in one pass and without a sort.
    """
    wide_df = points.selectExpr(*[f"features[{i}] as f{i}" for i in range(width)])
    probs = [cut / n_bins for cut in range(1, n_bins)]
    rows = [
        (feature, cut, threshold)
        for feature, edges in enumerate(
            wide_df.approxQuantile(wide_df.columns, probs, relative_error)
        )
        for cut, threshold in enumerate(edges, start=1)
    ]
    return create_local_df(
        points.sparkSession, rows, "feature int, cut int, threshold double"
    )
