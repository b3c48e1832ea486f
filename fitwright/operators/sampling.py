"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.draws import SEED, draw, poisson_count


def sample_with_replacement(
    df: DataFrame, key_col: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each row a Poisson-distributed number of times, adding a 1-based ``copy_no``.

    The count depends only on ``key_col`` and ``seed``, so the sample is independent of
    partitioning and needs no shuffle.
    """
    copies = F.array_repeat(F.lit(0), poisson_count(F.col(key_col), fraction, seed))
    copy_no = F.explode(F.transform(copies, lambda _, idx: idx + 1)).alias("copy_no")
    return df.select(
        key_col, copy_no, *[name for name in df.columns if name != key_col]
    )


def sample_exactly(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` of the ``n_rows`` rows by unique key, or all if there are fewer.

    The rows with the lowest pseudorandom values are selected. High values are filtered out first,
    as every task would otherwise emit its own ``sample_size`` candidates.
    """
    random_value = draw(F.col(key_col), seed)
    return (
        df.filter(random_value < (2 * sample_size + 64) / n_rows)
        .orderBy(random_value, key_col)
        .limit(sample_size)
    )
