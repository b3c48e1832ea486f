"""Read a corpus from a directory of Parquet tables and train classifiers on its labels.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` (a URL or site name), ``n_chars``
- ``labels``: ``doc_id``, with ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.llm.quality_classifier import (
    QualityClassifier,
    score_quality,
    extract_host_and_path,
)
from fitwright.llm.training import is_held_out
from fitwright.sources.files import repartition_small_input


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return repartition_small_input(spark.read.parquet(f"{corpus_dir}/{name}.parquet"))


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the training labels, excluding those held out for evaluation."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet").filter(~is_held_out())


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality classifier and score ``docs`` using per-source priors.

    If ``source`` is not a URL, it is used directly as the host and ``lang`` is used as the path.
    """
    host, path = extract_host_and_path(F.col("source").cast("string"))
    classifier = QualityClassifier.fit(docs, labels)
    return score_quality(
        docs, classifier, F.coalesce(host, "source"), F.coalesce(path, "lang")
    )
