"""Hierarchical empirical Bayes priors for document quality by source site.

A host's rate of high-quality documents follows a Beta distribution centred on the corpus rate,
and a path's rate follows one centred on its host's rate. Both prior strengths, in pseudo-counts
of documents, are estimated from the variance between hosts and between paths. Sites with few
documents are therefore shrunk towards their parent level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.operators.lookup import lookup_join
from fitwright.storage import materialize

_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
# Clamp site priors at both ends so that strong document-level evidence can still override them.
_MAX_SITE_PRIOR = 0.99


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, computed from ``host``, ``path`` and ``chance``.

    Both are leave-one-out posterior means of the rate of high-quality documents. A row's own
    probability (``chance``) is excluded so that it is not double-counted when combined with the
    prior. ``host`` and ``path`` must not be null.
    """
    prob = F.col("chance")
    path_stats = materialize(
        df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("path_n"),
            F.sum(prob).alias("path_good"),
            F.sum(prob * prob).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_good").alias("host_good"),
            F.sum("squares").alias("squares"),
            F.count("*").alias("n_paths"),
            F.sum(F.col("path_good") ** 2 / F.col("path_n")).alias("path_squares"),
            F.sum(F.col("path_n") ** 2).alias("path_sizes"),
        )
    )
    mean, host_strength, path_strength = _estimate_hyperparameters(host_stats)

    joined = lookup_join(df, host_stats.select("host", "host_n", "host_good"), ["host"])
    joined = lookup_join(joined, path_stats.drop("squares"), ["host", "path"])
    host_n = F.col("host_n")
    host_good = F.col("host_good")
    path_n = F.col("path_n")
    path_good = F.col("path_good")
    other_paths_mean = _shrink_to_prior(
        host_good - path_good, host_n - path_n, F.lit(mean), host_strength
    )
    return joined.select(
        *df.columns,
        _shrink_to_prior(
            host_good - prob, host_n - 1, F.lit(mean), host_strength
        ).alias("host_prior"),
        _shrink_to_prior(
            path_good - prob,
            path_n - 1,
            other_paths_mean,
            # Uncertainty in the host estimate adds to the between-path variance.
            1 / (1 / path_strength + 1 / (host_strength + host_n - path_n)),
        ).alias("path_prior"),
    )


def _shrink_to_prior(
    positives: Column, n: Column, prior_mean: Column, strength: Column | float
) -> Column:
    posterior_mean = (positives + strength * prior_mean) / (n + strength)
    return F.greatest(
        F.least(posterior_mean, F.lit(_MAX_SITE_PRIOR)), F.lit(1 - _MAX_SITE_PRIOR)
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths by unbalanced nested ANOVA."""
    host_n = F.col("host_n")
    sums = host_stats.agg(
        F.sum(host_n).alias("n"),
        F.sum("host_good").alias("good"),
        F.count("*").alias("n_hosts"),
        F.sum("n_paths").alias("n_paths"),
        F.sum("squares").alias("by_row"),
        F.sum("path_squares").alias("by_path"),
        F.sum(F.col("host_good") ** 2 / host_n).alias("by_host"),
        F.sum(host_n**2).alias("host_sizes"),
        F.sum("path_sizes").alias("path_sizes"),
        F.sum(F.col("path_sizes") / host_n).alias("nested_sizes"),
    ).first()
    if not sums.n:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares / weight, 0.0) if weight > 1e-9 else 0.0

    def estimate_strength(within_var: float, between_var: float) -> float:
        if between_var <= 1e-12 or sums.n == sums.n_paths:
            return _STRONGEST_PRIOR
        return min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    row_var = estimate_variance(sums.by_row - sums.by_path, sums.n - sums.n_paths)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.n_paths - sums.n_hosts) * row_var,
        sums.n - sums.nested_sizes,
    )
    path_weight = sums.nested_sizes - sums.path_sizes / sums.n
    explained = (sums.n_hosts - 1) * row_var + path_weight * path_var
    host_var = estimate_variance(
        sums.by_host - sums.good**2 / sums.n - explained,
        sums.n - sums.host_sizes / sums.n,
    )
    return (
        sums.good / sums.n,
        estimate_strength(row_var + path_var, host_var),
        estimate_strength(row_var, path_var),
    )
