"""Deterministic pseudorandom numbers derived from a hash of the row key.

Unlike ``rand`` and ``randomSplit``, these do not depend on partitioning or row order. Results match
across reruns, task retries and streaming jobs, and rows with the same key always share a split.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitwright.functions.arrays import array_literal

SEED = 123
TRAIN_FRACTION = 0.8
N_FOLDS = 5

_HASH_RANGE = 2**32


def draw(key: Column, seed: int | str = SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``<seed>:<key>``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(_HASH_RANGE)


def in_training_split(
    key: Column, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return whether a key belongs to the training split."""
    return draw(key, seed) < train_fraction


def assign_fold(key: Column, n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Return the zero-based cross-validation fold for a key."""
    return F.floor(draw(key, seed) * n_folds).cast("int")


def poisson_count(key: Column, mean: float, seed: int = SEED) -> Column:
    """Sample a Poisson count per key, independent of its train/test split for the same seed."""
    if mean <= 0:
        raise ValueError(f"The mean must be above 0, not {mean}.")
    cdf = [math.exp(-mean)]
    while cdf[-1] < 1 - 1 / _HASH_RANGE:
        count = len(cdf)
        pmf = math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        cdf.append(cdf[-1] + pmf)
    uniform = draw(key, f"{seed}:sample")
    cdf_col = array_literal(cdf, "array<double>")
    return F.transform(
        F.array(uniform), lambda u: F.size(F.filter(cdf_col, lambda p: p <= u))
    )[0]
