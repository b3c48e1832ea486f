"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitwright.storage import materialize


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    value_cols: Sequence[str],
    bounded: bool = False,
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` sums for each of ``value_cols``.

    ``order_by`` must be unique within a group. A plain window would sort a whole group in one
    task, so the rows are range-partitioned; each partition is summed separately and then offset by
    the totals of the preceding ones. Pass ``bounded`` only when groups are known to be small.
    """
    if bounded:
        group_window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {
                f"running_{name}": _cumulative_sum(name, group_window, order_by)
                for name in value_cols
            }
            | {f"total_{name}": F.sum(name).over(group_window) for name in value_cols}
        )

    # Range boundaries are sampled, so checkpoint to keep them stable across both uses.
    range_key = F.struct(F.spark_partition_id().alias("_number"), *group_cols)
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn("_range", range_key)
    )
    range_sums = partitioned_df.groupBy(*group_cols, "_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = add_running_totals(
        range_sums, group_cols, F.col("_range"), value_cols, bounded=True
    ).select(
        "_range",
        *[
            (F.col(f"running_{name}") - F.col(name)).alias(f"running_{name}")
            for name in value_cols
        ],
        *[f"total_{name}" for name in value_cols],
    )
    range_window = Window.partitionBy("_range")
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + _cumulative_sum(name, range_window, order_by)
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    output_col: str,
    bounded: bool = False,
) -> DataFrame:
    """Add consecutive 0-based row numbers per group as ``output_col``, sorted by ``order_by``."""
    numbered_df = add_running_totals(
        df.withColumn("one", F.lit(1)), group_cols, order_by, ["one"], bounded
    )
    return numbered_df.select(*df.columns, (F.col("running_one") - 1).alias(output_col))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so this is safe for large groups.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _cumulative_sum(value_col: str, window: WindowSpec, order_by: Column) -> Column:
    frame = window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value_col).over(frame)
