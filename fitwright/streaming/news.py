"""Streaming headline classification and incremental classifier training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.operators.bayes import NaiveBayes, TermStatistics
from fitwright.operators.frames import create_local_df
from fitwright.operators.tfidf import N_BUCKETS
from fitwright.plans.news import to_documents, classify_titles, train_title_classifier
from fitwright.sources.news import validate_news
from fitwright.sources.quarantine import filter_valid
from fitwright.storage import new_output_path
from fitwright.streaming.jobs import StreamJob, train_and_replay
from fitwright.streaming.tables import BatchFolders, BatchTable, sum_by_keys


class _HeadlineJob(StreamJob):
    """Base class for jobs that classify the headline feed with the model at ``model_path``."""

    table = "headline_feed"

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output)
        self.model = NaiveBayes.load(spark, model_path)


class ArticleClasses(_HeadlineJob):
    """Upserts the predicted class of each article's latest title into ``<output>/articles``.

    Messages are ordered by ``edited_at`` (nulls first), then ``message_id``. Arrival order is
    irrelevant, so late and duplicate messages are handled without deduplication state.
    """

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output, model_path)
        schema = (
            "article_id bigint, edited_at timestamp_ntz, message_id bigint, "
            "prediction int, class_name string"
        )
        self.articles = BatchTable(
            spark, f"{output}/articles", schema, _get_latest_per_article
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest_df = _get_latest_per_article(
            batch.filter("title is not null").drop("publisher")
        )
        self.articles.commit(batch_id, classify_titles(latest_df, self.model))

    def result(self) -> DataFrame:
        return self.articles.read().drop("edited_at")


class ClassCounts(_HeadlineJob):
    """Counts messages by class and UTC hour of ``edited_at`` in ``<output>/counts``."""

    delivery_key = "message_id"

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output, model_path)
        schema = (
            "edited_date date, edited_hour int, class_name string, n_messages bigint"
        )
        merge = sum_by_keys("edited_date", "edited_hour", "class_name")
        self.counts = BatchTable(spark, f"{output}/counts", schema, merge)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = classify_titles(
            batch.select("title", "edited_at").dropna(), self.model
        )
        by_hour = messages.groupBy(
            F.col("edited_at").cast("date").alias("edited_date"),
            F.hour("edited_at").alias("edited_hour"),
            "class_name",
        )
        self.counts.commit(batch_id, by_hour.agg(F.count("*").alias("n_messages")))

    def result(self) -> DataFrame:
        return self.counts.read()


class BayesRefresh(StreamJob):
    """Updates the classifier with each labelled batch and saves it to ``<output>/models``.

    The classifier stores raw counts and applies the IDF afterwards, so an IDF update also
    reweights earlier articles without reprocessing them.
    """

    table = "news_lines"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.models = BatchFolders(spark, f"{output}/models")

    def current_model(self) -> NaiveBayes | None:
        """Return the classifier trained on all lines so far, or None before the first batch."""
        folder = self.models.latest()
        return NaiveBayes.load(self.spark, folder) if folder else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        documents = to_documents(filter_valid(validate_news(batch)))

        def save_updated_model(folder: str) -> None:
            if model := self.current_model():
                NaiveBayes(model.statistics.including(documents)).save(folder)
            else:
                NaiveBayes(TermStatistics.of(documents, N_BUCKETS)).save(folder)

        self.models.publish(batch_id, save_updated_model)

    def result(self) -> DataFrame:
        if model := self.current_model():
            return model.parameters().drop("n_documents")
        schema = "label int, bucket int, idf double, log_prior double, log_probability double"
        return create_local_df(self.spark, [], schema)


def stream_article_classes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the headline stream and return each article's latest class."""
    return train_and_replay(
        train_title_classifier, ArticleClasses, spark, folder, output
    )


def stream_class_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the headline stream and return message counts by hour and class."""
    return train_and_replay(train_title_classifier, ClassCounts, spark, folder, output)


def stream_bayes_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the news lines as a stream and return the final classifier parameters."""
    return BayesRefresh(
        spark, output or new_output_path(spark, "bayes-refresh")
    ).replay(folder)


def _get_latest_per_article(messages: DataFrame) -> DataFrame:
    """Return the latest message for each article.

    Uses an aggregate instead of a window so hot keys are reduced before the shuffle.
    """
    order_cols = ["edited_at", "message_id"]
    value_cols = [
        name for name in messages.columns if name not in ["article_id", *order_cols]
    ]
    latest_df = messages.groupBy("article_id").agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("newest")
    )
    return latest_df.select("article_id", "newest.*")
