"""Multinomial Naive Bayes on hashed TF-IDF vectors.

A class's total TF-IDF weight in a bucket is the bucket's IDF times the class's term frequency.
A single pass of integer counts therefore determines both the IDF and the model for any smoothing
value, and counts are additive across folds and batches. Labels may be of any orderable type.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitwright.operators.frames import union_all
from fitwright.operators.lookup import lookup_join
from fitwright.operators.tfidf import (
    DOC_COUNT_BUCKET,
    IDF_SCHEMA,
    count_terms,
    compute_idf,
    merge_counts,
)
from fitwright.session import fits_broadcast
from fitwright.storage import materialize, read_json, write_json

COUNT_KEYS = ("label", "is_train")

# Scores that differ only by floating-point rounding must still be treated as ties.
_TIE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class TermStatistics:
    """Sufficient statistics for training on a corpus.

    ``counts`` is the output of :func:`count_terms` grouped by ``label`` and ``is_train``.
    Documents outside the training set contribute only to the IDF.
    """

    counts: DataFrame
    n_buckets: int
    saved_idf: DataFrame | None = None

    @classmethod
    def of(cls, documents: DataFrame, n_buckets: int) -> Self:
        """Compute statistics in one pass from ``label``, ``is_train`` and ``buckets`` columns."""
        return cls(materialize(count_terms(documents, COUNT_KEYS)), n_buckets)

    def including(self, documents: DataFrame) -> Self:
        """Return statistics updated with new documents, without rescanning earlier ones."""
        combined = self.counts.unionByName(count_terms(documents, COUNT_KEYS))
        return type(self)(
            materialize(merge_counts(combined, COUNT_KEYS)), self.n_buckets
        )

    @cached_property
    def idf(self) -> DataFrame:
        """``doc_freq`` and ``idf`` for each ``bucket``."""
        if self.saved_idf is not None:
            return self.saved_idf
        return compute_idf(self.counts, self.n_buckets)

    @cached_property
    def training_counts(self) -> DataFrame:
        """``tf`` by ``label`` and ``bucket`` for the training documents."""
        return self.counts.filter("is_train").select("label", "bucket", "tf")

    @cached_property
    def n_classes(self) -> int:
        """The number of distinct labels in the training set."""
        return self.training_counts.filter(F.col("bucket") == DOC_COUNT_BUCKET).count()

    @cached_property
    def arrays(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Sorted labels, IDF, and a bucket-by-class TF matrix with class sizes in the last row."""
        # Held-out documents only affect the IDF, so aggregate across their labels first.
        label = F.when(F.col("is_train"), F.col("label")).alias("label")
        sums = [F.sum(name).alias(name) for name in ("tf", "doc_freq")]
        counts = self.counts.groupBy("is_train", label, "bucket").agg(*sums).toArrow()
        training = counts.filter(counts["is_train"])
        labels = pc.unique(training["label"]).sort()
        tf = np.zeros((self.n_buckets + 1, len(labels)))
        tf[training["bucket"], pc.index_in(training["label"], labels)] = training["tf"]
        if self.saved_idf is not None:
            return (
                labels,
                self.saved_idf.toArrow().sort_by("bucket")["idf"].to_numpy(),
                tf,
            )
        doc_freq = np.zeros(self.n_buckets + 1)
        np.add.at(doc_freq, counts["bucket"].to_numpy(), counts["doc_freq"].to_numpy())
        return (
            labels,
            np.log((doc_freq[DOC_COUNT_BUCKET] + 1) / (doc_freq[:-1] + 1)),
            tf,
        )


@dataclass(frozen=True)
class NaiveBayes:
    """A classifier with additive ``smoothing`` of both its priors and its term probabilities."""

    statistics: TermStatistics
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError(f"The smoothing must be above 0, not {self.smoothing}.")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier and its IDF weights written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/naive_bayes.json")
        counts = spark.read.schema(metadata["counts_schema"]).parquet(f"{path}/counts")
        idf = spark.read.schema(IDF_SCHEMA).parquet(f"{path}/idf")
        return cls(
            TermStatistics(counts, metadata["n_buckets"], idf), metadata["smoothing"]
        )

    def save(self, path: str) -> None:
        """Write the classifier and its IDF weights to a new directory.

        The classifier is stored as counts, so it can be trained incrementally after loading.
        """
        counts = self.statistics.counts
        counts.write.parquet(f"{path}/counts")
        self.statistics.idf.write.parquet(f"{path}/idf")
        metadata = {
            "n_buckets": self.statistics.n_buckets,
            "smoothing": self.smoothing,
            "counts_schema": counts.schema.toDDL(),
        }
        write_json(counts.sparkSession, f"{path}/naive_bayes.json", metadata)

    def parameters(self) -> DataFrame:
        """Return the model parameters for each label and bucket.

        Includes ``n_documents``, ``idf``, ``log_prior`` and ``log_probability``.
        """
        statistics = self.statistics
        smoothing = self.smoothing
        n_buckets = statistics.n_buckets
        counts = statistics.training_counts
        idf = statistics.idf.select("bucket", "idf")
        class_sizes = counts.filter(counts.bucket == DOC_COUNT_BUCKET)
        smoothed_total = class_sizes.agg(F.sum(F.col("tf") + smoothing)).scalar()
        weight = F.zeroifnull(F.col("tf") * F.col("idf"))
        class_totals = (
            counts.join(idf, "bucket", "left")
            .groupBy("label")
            .agg(
                F.sum(F.when(F.col("bucket") == DOC_COUNT_BUCKET, F.col("tf"))).alias(
                    "n_documents"
                ),
                F.sum(weight).alias("class_weight"),
            )
        )
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        grid = class_totals.withColumn("bucket", all_buckets).join(
            idf.hint("merge"), "bucket"
        )
        probability = (weight + smoothing) / (
            F.col("class_weight") + n_buckets * smoothing
        )
        return grid.join(counts.hint("merge"), ["label", "bucket"], "left").select(
            "label",
            "bucket",
            "n_documents",
            "idf",
            F.log((F.col("n_documents") + smoothing) / smoothed_total).alias(
                "log_prior"
            ),
            F.log(probability).alias("log_probability"),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the most probable label as ``prediction``, and its log ``score``.

        Ties resolve to the lowest label. Both columns are null where ``buckets`` is null, and
        for all rows if the training set was empty.
        """
        return predict_with(documents.withColumn("model", F.lit(0)), [self]).drop(
            "model"
        )

    @cached_property
    def shared_scores(self) -> Broadcast:
        """The score table, broadcast once and reused across batches."""
        return self.statistics.counts.sparkSession.sparkContext.broadcast(
            _build_score_table(self)
        )


def predict_with(documents: DataFrame, models: Sequence[NaiveBayes]) -> DataFrame:
    """Predict as in :meth:`NaiveBayes.predict`, using the ``model`` column to index ``models``.

    The models are broadcast if their combined size fits the broadcast limit. Otherwise their
    parameters stay distributed and are joined to the document terms.
    """
    n_cells = sum(m.statistics.n_classes * (m.statistics.n_buckets + 1) for m in models)
    if fits_broadcast(documents.sparkSession, 8 * n_cells):
        return _predict_by_broadcast(documents, models)
    return _predict_by_join(documents, models)


def _build_score_table(model: NaiveBayes) -> tuple[pa.Array, np.ndarray]:
    """Return the labels and bucket-by-class token scores, with log priors in the last row."""
    labels, idf, tf = model.statistics.arrays
    weights = tf[:-1] * idf[:, None] + model.smoothing
    sizes = tf[-1] + model.smoothing
    log_probabilities = np.log(weights / weights.sum(axis=0))
    return labels, np.vstack(
        [idf[:, None] * log_probabilities, np.log(sizes / sizes.sum())]
    )


def _best_classes(
    score_table: np.ndarray, buckets: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of the highest-scoring class for each document."""
    doc_indices = pc.list_parent_indices(buckets).to_numpy()
    terms = buckets.flatten().to_numpy()
    best_indices = np.zeros(len(buckets), np.int64)
    best_scores = np.full(len(buckets), -np.inf)
    for class_idx, weights in enumerate(score_table.T):
        scores = weights[DOC_COUNT_BUCKET] + np.bincount(
            doc_indices, weights[terms], len(buckets)
        )
        is_better = scores - _TIE_TOLERANCE * np.abs(scores) > best_scores
        best_indices[is_better], best_scores[is_better] = class_idx, scores[is_better]
    return best_indices, best_scores


def _predict_by_broadcast(
    documents: DataFrame, models: Sequence[NaiveBayes]
) -> DataFrame:
    broadcasts = [model.shared_scores for model in models]
    label_type = models[0].statistics.counts.schema["label"].dataType.simpleString()

    @F.arrow_udf(f"prediction {label_type}, score double")
    def classify(model_indices: pa.Array, buckets: pa.Array) -> pa.Array:
        all_labels = pa.concat_arrays([bc.value[0] for bc in broadcasts])
        label_indices = np.full(len(model_indices), -1)
        scores = np.zeros(len(model_indices))
        label_offset = 0
        for model_idx, (labels, score_table) in enumerate(
            bc.value for bc in broadcasts
        ):
            rows = np.flatnonzero(
                pc.and_(pc.equal(model_indices, model_idx), buckets.is_valid())
            )
            if len(labels):
                class_indices, scores[rows] = _best_classes(
                    score_table, buckets.take(rows)
                )
                label_indices[rows] = label_offset + class_indices
            label_offset += len(labels)
        predictions = all_labels.take(pa.array(label_indices, mask=label_indices < 0))
        columns = [predictions, pa.array(scores, mask=label_indices < 0)]
        return pa.StructArray.from_arrays(columns, ["prediction", "score"])

    # Marked nondeterministic only to stop Catalyst re-evaluating it in filters on the prediction.
    classified = documents.withColumn(
        "_best", classify.asNondeterministic()("model", "buckets")
    )
    return classified.select(*documents.columns, "_best.*")


def _predict_by_join(documents: DataFrame, models: Sequence[NaiveBayes]) -> DataFrame:
    parameters = materialize(
        union_all(
            m.parameters().withColumn("model", F.lit(i)) for i, m in enumerate(models)
        )
    )
    token_scores = parameters.selectExpr(
        "model", "bucket", "label", "idf * log_probability gain"
    )
    priors = parameters.filter("bucket = 0").selectExpr(
        "model", f"{DOC_COUNT_BUCKET} bucket", "label", "log_prior gain"
    )
    indexed = materialize(documents.withColumn("_row", F.monotonically_increasing_id()))
    terms = indexed.select(
        "_row",
        "model",
        F.explode(F.array_prepend("buckets", DOC_COUNT_BUCKET)).alias("bucket"),
    )
    # Decimal sums are exact, so identical documents get the same score in any summation order.
    score = F.sum(F.col("gain").cast("decimal(38, 20)")).cast("double")
    scores = (
        lookup_join(terms, token_scores.union(priors), ["model", "bucket"], "inner")
        .groupBy("_row", F.col("label").alias("prediction"))
        .agg(score.alias("score"))
        .withColumn("top", F.max("score").over(Window.partitionBy("_row")))
    )
    top_scores = scores.filter(
        scores.score >= scores.top - _TIE_TOLERANCE * F.abs(scores.top)
    )
    best = top_scores.groupBy("_row").agg(
        F.min(F.struct("prediction", "score")).alias("_best")
    )
    return indexed.join(best.hint("merge"), "_row", "left").select(
        *documents.columns, "_best.*"
    )
