"""Joins against lookup tables of any size, with handling for skewed join keys."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fitwright.functions.arrays import array_literal
from fitwright.operators.batches import to_lists
from fitwright.session import broadcast_limit, fits_broadcast, task_count
from fitwright.storage import materialize

# A key with at least this fraction of the rows is salted across all tasks. Milder skew is left to
# adaptive query execution, which splits oversized partitions of a sort-merge join.
HOT_KEY_FRACTION = 0.001

# A matrix with up to this many elements is inlined as a literal in the query plan.
INLINE_CELLS = 2048

_HOT_KEY_SAMPLE_FRACTION = 0.01
_ROW_OVERHEAD_BYTES = 32
_MIN_BUCKETS = 1024
_KEYS_PER_BUCKET = 4


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the memory size of scalar, string and numeric array data."""
    row_size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_size += 8 * F.zeroifnull(F.array_size(field.name))
    return F.zeroifnull(F.sum(row_size))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with a ``left`` or an ``inner`` join.

    Estimating the lookup table's size takes an extra pass unless ``n_bytes`` is given. Within the
    broadcast limit, it is broadcast to avoid a shuffle. Otherwise both sides are shuffled, and hot
    keys, including null, are salted so that no single task receives all the rows of a hot key.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a 'left' or an 'inner' join, not {how!r}.")
    if n_bytes is None:
        n_bytes = lookup_df.agg(size_in_bytes(lookup_df)).first()[0]
    if fits_broadcast(df.sparkSession, n_bytes):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return _salted_join(df, lookup_df, on, how)


def broadcast_bucket_count(spark: SparkSession, bucket_bytes: int) -> int:
    """Return how many hash buckets of the given size can be broadcast, as a power of two."""
    max_buckets = broadcast_limit(spark) // (_ROW_OVERHEAD_BYTES + bucket_bytes)
    return 2 ** (max(max_buckets, _MIN_BUCKETS).bit_length() - 1)


def build_bloom_filter(
    lookup_df: DataFrame, on: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops most rows whose key is not in ``lookup_df``, without a shuffle.

    The Bloom filter sets three bits per key in one 64-bit bucket and has no false negatives. Its
    size stays within the broadcast limit, so a very large table only adds false positives.
    """
    target_buckets = 2 ** (lookup_df.count() // _KEYS_PER_BUCKET).bit_length()
    bucket = F.hash(on).bitwiseAND(
        min(target_buckets, broadcast_bucket_count(lookup_df.sparkSession, 16)) - 1
    )
    bit_positions = (
        f"int(shiftright(xxhash64(`{on}`), {shift}) & 63)" for shift in (0, 6, 12)
    )
    bits = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    buckets = materialize(
        lookup_df.groupBy(bucket.alias("_bucket")).agg(F.bit_or(bits).alias("_bits"))
    )
    may_match = (bucket == F.col("_bucket")) & (
        bits.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return lambda df: df.join(F.broadcast(buckets), may_match, "semi")


def select_most_frequent(
    lookup_df: DataFrame, usage_df: DataFrame, on: str
) -> DataFrame:
    """Return the lookup rows with the most frequent keys in ``usage_df`` that fit a broadcast."""
    tiers = usage_df.groupBy(on).agg(F.floor(F.log2(F.count("*"))).alias("_tier"))
    tiered_df = materialize(lookup_join(lookup_df, materialize(tiers), [on], "inner"))
    tier_sizes = sorted(
        tiered_df.groupBy("_tier").agg(size_in_bytes(lookup_df)).collect(), reverse=True
    )
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in tier_sizes)
    n_tiers = sum(
        fits_broadcast(lookup_df.sparkSession, total) for total in cumulative_bytes
    )
    min_tier = tier_sizes[n_tiers - 1][0] if n_tiers else math.inf
    return tiered_df.filter(F.col("_tier") >= min_tier).select(lookup_df.columns)


def with_matrix_rows(
    df: DataFrame, matrix: np.ndarray, row_indices: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry of ``row_indices``, holding that row of ``matrix`` or null.

    A tiny matrix is inlined in the query plan. Larger ones are joined with :func:`lookup_join`.
    """
    spark = df.sparkSession
    n_bytes = matrix.nbytes + 2 * _ROW_OVERHEAD_BYTES * len(matrix)
    if matrix.size <= INLINE_CELLS and fits_broadcast(spark, n_bytes):
        matrix_literal = array_literal(matrix.tolist(), "array<array<double>>")
        return df.withColumns(
            {name: F.get(matrix_literal, idx) for name, idx in row_indices.items()}
        )
    table = pa.table({"_position": np.arange(len(matrix)), "row": to_lists(matrix)})
    table = materialize(spark.createDataFrame(table))
    for name, idx in row_indices.items():
        keyed_df = df.withColumn("_position", idx)
        lookup_df = table.toDF("_position", name)
        df = lookup_join(keyed_df, lookup_df, ["_position"], n_bytes=n_bytes).drop(
            "_position"
        )
    return df


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # Hash the keys as strings, so that both sides agree even if their key types differ in width.
    key_hash = F.xxhash64(*[F.col(name).cast("string") for name in on])
    is_hot = key_hash.isin(_find_hot_keys(df.select(key_hash.alias("key"))))
    n_salts = task_count(df.sparkSession)
    salt = F.when(is_hot, F.pmod(F.spark_partition_id(), n_salts)).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    replicated = lookup_df.withColumn("_salt", all_salts).hint("merge")
    return (
        df.withColumn("_salt", salt).join(replicated, [*on, "_salt"], how).drop("_salt")
    )


def _find_hot_keys(keys: DataFrame) -> list[int]:
    """Return at most ``1 / HOT_KEY_FRACTION`` hot keys.

    A sample is sufficient, as the result only affects load balancing.
    """
    counts = materialize(
        keys.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    )
    hot_keys = counts.filter(
        F.col("count") >= HOT_KEY_FRACTION * counts.agg(F.sum("count")).scalar()
    )
    return [row.key for row in hot_keys.collect()]
