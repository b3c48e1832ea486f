"""Skip-gram word vectors for a corpus and a vocabulary of any size.

Vectors are stored in a DataFrame. Training runs for one epoch, split into stages. In each stage,
every shard of sentences is joined to only the vectors it needs, and the shards' updates are merged.
Stages and shards are determined by the data alone, so results do not depend on the cluster. Each
task trains a bundle of shards, so a vector and its update are shuffled once per bundle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.draws import SEED, draw
from fitwright.operators.batches import to_lists, to_matrix
from fitwright.session import tasks_for
from fitwright.storage import materialize

_TOKENS_PER_SHARD = (25_000, 2_000_000)
_SMALL_SHARDS = 64
_TOKENS_PER_BUNDLE = (25_000, 5_000_000)

# Approximate number of updates for a word's vector to converge; further updates have little effect.
_SATURATION_UPDATES = 100.0
_NEGATIVES = 5
_SHARED_NEGATIVES = 32
_MINIBATCH_TOKENS = 96
_TRAINING_SORT_KEYS = [("turn", "ascending"), ("tie", "ascending")]
_UPDATE_SCHEMA = (
    "word string, change array<float>, remainder array<float>, uses array<double>"
)


@dataclass(frozen=True)
class SkipGramSettings:
    """Hyperparameters for one epoch of skip-gram training."""

    dimensions: int = 100
    window: int = 5
    min_count: int = 5
    learning_rate: float = 0.025
    seed: int = SEED


def train_word_vectors(
    sentences: DataFrame, settings: SkipGramSettings | None = None
) -> DataFrame:
    """Return ``n_occurrences`` and a trained ``vector`` for each ``word`` that meets ``min_count``.

    Sentences have a unique ``id`` and ``tokens``. Context windows never cross sentence boundaries.
    """
    settings = settings or SkipGramSettings()
    sort_key = draw(sentences.id, settings.seed).alias("turn")
    sentences = materialize(
        sentences.select(sort_key, F.xxhash64("id").alias("tie"), "tokens")
    )
    counts = sentences.select(F.explode("tokens").alias("word")).groupBy("word").count()
    vocabulary = materialize(
        counts.filter(F.col("count") >= settings.min_count).toDF(
            "word", "n_occurrences"
        )
    )
    n_tokens = vocabulary.agg(F.sum("n_occurrences")).first()[0]

    vectors = initial_vectors = _initial_state(vocabulary, settings)
    for stage in _stages(n_tokens) if n_tokens else []:
        vectors = _train_stage(sentences, vectors, stage, n_tokens, settings)
    if n_tokens:
        vectors = vectors.union(initial_vectors.filter("word is null"))
    vector = F.slice("state", 1, settings.dimensions).alias("vector")
    return vectors.select("word", "n_occurrences", vector)


def _initial_state(vocabulary: DataFrame, settings: SkipGramSettings) -> DataFrame:
    """Initialize each word's ``state``: its word vector concatenated with its context vector.

    Word vectors start much smaller than context vectors, so that even a rare word's few updates
    outweigh the random initialization.
    """
    n_dims = settings.dimensions

    def initial_weight(i: Column) -> Column:
        uniform = F.hash("word", i, F.lit(settings.seed)) / 2.0**31
        return (
            uniform * F.when(i <= n_dims, 0.001).otherwise(1.0) / n_dims**0.5
        ).cast("float")

    state = F.transform(F.sequence(F.lit(1), F.lit(2 * n_dims)), initial_weight)
    return vocabulary.withColumn("state", state)


def _stages(n_tokens: int) -> list[tuple[float, float]]:
    """Return each training stage's (start, end) as fractions of the corpus.

    The corpus is split into quarters, and the first quarter into growing warm-up stages that start
    at the size of one shard. Warm-up establishes a shared orientation of the embedding space.
    Without it each shard would learn its own, and summing their updates would be meaningless.
    """
    ends = [0.25, 0.5, 0.75, 1.0]
    while ends[0] * n_tokens > 2 * min(_TOKENS_PER_SHARD):
        ends.insert(0, ends[0] / 4)
    return list(pairwise([0.0, *ends]))


def _train_stage(
    sentences: DataFrame,
    vectors: DataFrame,
    stage: tuple[float, float],
    n_tokens: int,
    settings: SkipGramSettings,
) -> DataFrame:
    """Train on one stage's sentences, then merge each word's updates across shards.

    Updates are summed for rare words, which change little in each shard, and averaged for frequent
    words, which converge in every shard. Other words interpolate between the sum and the mean.
    """
    start, end = stage
    max_shards, min_shards = (
        math.ceil(n_tokens * (end - start) / size) for size in _TOKENS_PER_SHARD
    )
    n_shards = max(min_shards, min(max_shards, _SMALL_SHARDS)) if start else 1
    n_tasks = tasks_for(
        sentences.sparkSession, n_tokens * (end - start), *_TOKENS_PER_BUNDLE
    )
    n_bundles = min(n_shards, n_tasks)
    progress = (F.col("turn") - start) / (end - start)
    shard_id = F.floor(progress * n_shards).cast("int")
    shards = sentences.filter((progress >= 0) & (progress < 1)).withColumns(
        {"shard": shard_id, "bundle": shard_id % n_bundles}
    )
    # The null word is never trained. Dropping it lets both joins reuse one shuffle of the vectors.
    vectors = vectors.filter("word is not null")
    # Deduplicate to one row per word and bundle so frequent words do not skew the join.
    bundle_words = shards.select(
        F.col("bundle").alias("needed_in"), F.explode("tokens").alias("word")
    )
    states = bundle_words.distinct().join(vectors.hint("merge"), "word")

    learning_rate = settings.learning_rate * (1 - start / 2)
    window = settings.window
    bundle_updates = (
        shards.repartitionById(n_bundles, "bundle")
        .groupBy("bundle")
        .cogroup(states.repartitionById(n_bundles, "needed_in").groupBy("needed_in"))
        .applyInArrow(
            lambda bundle, words: _train_bundle(bundle, words, learning_rate, window),
            _UPDATE_SCHEMA,
        )
    )

    def sum_arrays(col_name: str) -> Column:
        return vector_to_array(Summarizer.sum(array_to_vector(F.col(col_name))))

    def sum_over_shards(func: Callable[[Column], Column]) -> Column:
        return F.sum(
            F.aggregate("uses", F.lit(0.0), lambda acc, count: acc + func(count))
        )

    total_delta = F.zip_with(
        sum_arrays("change"),
        sum_arrays("remainder"),
        lambda delta, residual: delta + residual,
    )
    saturation = sum_over_shards(lambda count: count / _SATURATION_UPDATES)
    update_scale = F.expm1(-saturation) / sum_over_shards(
        lambda count: F.expm1(-count / _SATURATION_UPDATES)
    )
    # Each task emits a word once, so map-side partial aggregation would only widen the rows.
    by_word = bundle_updates.repartition("word").groupBy("word")
    updates = by_word.agg(total_delta.alias("added"), update_scale.alias("share"))
    updated_state = F.zip_with(
        "state",
        "added",
        lambda weight, delta: (weight + F.col("share") * delta).cast("float"),
    )
    merged = vectors.join(updates.hint("merge"), "word", "left")
    merged = merged.withColumn("state", F.coalesce(updated_state, "state"))
    return materialize(merged.select(vectors.columns))


def _train_bundle(
    sentences: pa.Table, words: pa.Table, learning_rate: float, window: int
) -> pa.Table:
    """Train each shard from the same states. Return summed updates and per-shard counts (``uses``).

    ``remainder`` holds each sum's float32 rounding error, so results do not depend on the bundling.
    """
    if not len(words):
        empty = words["state"]
        counts = to_lists(np.zeros((0, 1)))
        return pa.table(
            dict(word=words["word"], change=empty, remainder=empty, uses=counts)
        )
    words = words.sort_by("word")
    shard_ids = pc.unique(sentences["shard"]).sort()
    total_delta = np.zeros((len(words), len(words["state"][0])))
    counts = np.zeros((len(words), len(shard_ids)))
    for i, shard_id in enumerate(shard_ids):
        shard = sentences.filter(pc.equal(sentences["shard"], shard_id))
        in_shard = pc.is_in(
            words["word"], pc.unique(pc.list_flatten(shard["tokens"]))
        ).to_numpy()
        if in_shard.any():
            shard_updates = _train_shard(
                shard, words.filter(in_shard), learning_rate, window
            )
            total_delta[in_shard] += to_matrix(shard_updates["change"])
            counts[in_shard, i] = shard_updates["uses"].to_numpy()
    rounded_delta = total_delta.astype(np.float32)
    total_delta -= rounded_delta
    columns = {
        "change": rounded_delta,
        "remainder": total_delta.astype(np.float32),
        "uses": counts,
    }
    return pa.table(
        {"word": words["word"]} | {name: to_lists(columns[name]) for name in columns}
    )


def _train_shard(
    sentences: pa.Table, words: pa.Table, learning_rate: float, window: int
) -> pa.Table:
    """Train skip-gram with negative sampling on one shard.

    Tokens in a minibatch share negative samples, which reduces each update to a few matrix
    products, as in Ji et al., "Parallelizing Word2Vec in Shared and Distributed Memory" (2016).
    Contexts extend one window past both ends of the minibatch, within sentence boundaries, so
    every pair is trained exactly once.
    """
    if not len(words):
        return pa.table(
            {"word": words["word"], "change": words["state"], "uses": np.zeros(0)}
        )
    words, tokens = (
        words.sort_by("word"),
        sentences.sort_by(_TRAINING_SORT_KEYS)["tokens"].combine_chunks(),
    )
    word_ids = pc.index_in(tokens.flatten(), words["word"].combine_chunks())
    sentence_ids = pc.list_parent_indices(tokens).filter(word_ids.is_valid()).to_numpy()
    word_ids = word_ids.drop_null().to_numpy()
    counts = np.bincount(word_ids, minlength=len(words)).astype(np.float64)
    noise_cdf = np.cumsum(counts**0.75)
    rng = np.random.default_rng(len(word_ids))

    distances = np.abs(
        np.subtract.outer(
            np.arange(_MINIBATCH_TOKENS), np.arange(-window, _MINIBATCH_TOKENS + window)
        )
    )
    window_weights = (
        (distances > 0) * np.maximum(window + 1 - distances, 0) / window
    ).astype(np.float32)
    word_vectors, context_vectors = (
        half.copy() for half in np.hsplit(to_matrix(words["state"]), 2)
    )
    for offset in range(0, len(word_ids), _MINIBATCH_TOKENS):
        center_ids = word_ids[offset : offset + _MINIBATCH_TOKENS]
        batch_sentence_ids = sentence_ids[offset : offset + _MINIBATCH_TOKENS]
        start = max(offset - window, sentence_ids.searchsorted(batch_sentence_ids[0]))
        end = min(
            offset + _MINIBATCH_TOKENS + window,
            sentence_ids.searchsorted(batch_sentence_ids[-1], "right"),
        )
        context_ids = word_ids[start:end]
        context_slice = slice(start - offset + window, end - offset + window)
        negative_ids = np.searchsorted(
            noise_cdf, rng.random(_SHARED_NEGATIVES) * noise_cdf[-1]
        )
        centers = word_vectors[center_ids]
        positives = context_vectors[context_ids]
        negatives = context_vectors[negative_ids]
        pair_weights = (
            learning_rate
            * window_weights[: len(center_ids), context_slice]
            * np.equal.outer(batch_sentence_ids, sentence_ids[start:end])
        )
        positive_grad = pair_weights * _sigmoid(-centers @ positives.T)
        negative_grad = (
            pair_weights.sum(axis=1)[:, None]
            * _NEGATIVES
            / len(negative_ids)
            * _sigmoid(centers @ negatives.T)
        )
        _damped_scatter_add(
            word_vectors,
            center_ids,
            positive_grad @ positives - negative_grad @ negatives,
        )
        _damped_scatter_add(context_vectors, context_ids, positive_grad.T @ centers)
        _damped_scatter_add(context_vectors, negative_ids, -negative_grad.T @ centers)
    delta = to_lists(
        np.hstack([word_vectors, context_vectors]) - to_matrix(words["state"])
    )
    return pa.table({"word": words["word"], "change": delta, "uses": counts})


def _damped_scatter_add(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add ``updates`` in place, damping frequently repeated rows to avoid overshooting."""
    counts = np.equal.outer(row_indices, row_indices).sum(
        axis=1, keepdims=True, dtype=np.float32
    )
    flat_indices = row_indices.astype(np.int64)[:, None] * matrix.shape[1] + np.arange(
        matrix.shape[1]
    )
    np.add.at(
        matrix.reshape(-1),
        flat_indices.ravel(),
        (updates / np.maximum(counts / 2, 1)).ravel(),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
