"""Streaming scoring, error monitoring and online learning for rental requests."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.arrays import dot
from fitwright.operators.linear import DescentConfig, LinearModel, with_margins
from fitwright.operators.metrics import ERROR_SUMS_SCHEMA, error_metrics, error_sums
from fitwright.plans.rentals import (
    DemandModel,
    build_feature_layout,
    train_demand_model,
)
from fitwright.sources.rentals import validate_requests
from fitwright.streaming.jobs import StreamJob, train_and_replay
from fitwright.streaming.tables import BatchFolders, BatchTable, sum_by_keys

ONLINE_DESCENT = DescentConfig("squared", iterations=50, step_size=0.1)

_QUARANTINE_SCHEMA = "request_id bigint, status string, raw_record string"


class _RequestJob(StreamJob):
    """Base class for jobs that score deduplicated requests with the model at ``model_path``."""

    table = "rental_requests"
    delivery_key = "request_id"

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output)
        self.model = DemandModel.load(spark, model_path)

    def score(self, batch: DataFrame) -> DataFrame:
        return self.model.score(validate_requests(batch))


class RentalScoring(_RequestJob):
    """Writes scored requests to ``<output>/scores`` and all others to ``<output>/quarantine``."""

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output, model_path)
        schema = "request_id bigint, status string, actual double, prediction double"
        self.scores = BatchTable(spark, f"{output}/scores", schema)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = self.score(batch)
        self.scores.commit(batch_id, scored.filter("status = 'ok'"))
        self.quarantine.commit(batch_id, scored.filter("status != 'ok'"))

    def result(self) -> DataFrame:
        quarantined = self.quarantine.read().drop("raw_record")
        return self.scores.read().unionByName(quarantined, allowMissingColumns=True)


class HourlyErrors(_RequestJob):
    """Aggregates prediction errors by UTC hour of ``sent_at`` in ``<output>/hours``.

    Stores sums rather than means, so hourly metrics stay exact when requests arrive late.
    """

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output, model_path)
        schema = (
            f"sent_date date, sent_hour int, n_requests bigint, {ERROR_SUMS_SCHEMA}"
        )
        self.hours = BatchTable(
            spark, f"{output}/hours", schema, sum_by_keys("sent_date", "sent_hour")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        by_hour = self.score(batch.filter("sent_at is not null")).groupBy(
            F.col("sent_at").cast("date").alias("sent_date"),
            F.hour("sent_at").alias("sent_hour"),
        )
        self.hours.commit(
            batch_id, by_hour.agg(F.count("*").alias("n_requests"), *error_sums())
        )

    def result(self) -> DataFrame:
        metrics = self.hours.read().select(
            "sent_date", "sent_hour", "n_requests", *error_metrics()
        )
        return metrics.withColumnRenamed("n_test", "n_scored").drop("mse")


class OnlineRegression(_RequestJob):
    """Scores each batch before training on it, so all errors are out-of-sample.

    Weights are saved to ``<output>/weights`` after each batch. Errors for the online model and
    the static baseline are written to ``<output>/errors``. Every request is either scored,
    regardless of its values, or written with its status to ``<output>/quarantine``.
    """

    def __init__(self, spark: SparkSession, output: str, model_path: str) -> None:
        super().__init__(spark, output, model_path)
        self.weights = BatchFolders(spark, f"{output}/weights")
        schema = (
            f"batch_id bigint, model string, n_quarantined bigint, {ERROR_SUMS_SCHEMA}"
        )
        self.errors = BatchTable(spark, f"{output}/errors", schema)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)

    def current_model(self, before: int | None = None) -> DemandModel:
        """Return the latest model, or the version preceding batch ``before`` if given."""
        folder = self.weights.latest(before)
        if folder is None:
            return self.model
        return replace(self.model, linear=LinearModel.load(self.spark, folder))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = self.score(batch)
        is_valid = F.col("status") == "ok"
        self.quarantine.commit(batch_id, requests.filter(~is_valid))
        online_model = self.current_model(before=batch_id).linear
        models = {
            (batch_id, "online"): online_model,
            (batch_id, "unchanged"): self.model.linear,
        }
        scored = with_margins(requests, models, "batch_id bigint, model string")
        scored = scored.withColumn("prediction", F.when(is_valid, scored.margin))
        agg_exprs = [F.count_if(~is_valid).alias("n_quarantined"), *error_sums()]
        self.errors.commit(
            batch_id, scored.groupBy("batch_id", "model").agg(*agg_exprs)
        )

        updated_model = self._learn(online_model, requests.filter(is_valid))
        self.weights.publish(
            batch_id, lambda folder: updated_model.save(self.spark, folder)
        )

    def result(self) -> DataFrame:
        metrics = self.errors.read().select(
            "batch_id", "model", "n_quarantined", *error_metrics()
        )
        return metrics.withColumnRenamed("n_test", "n_scored")

    def _learn(self, model: LinearModel, points: DataFrame) -> LinearModel:
        """Update the model by gradient descent, warm-starting from its current weights.

        The step size is capped at the inverse mean squared feature norm to prevent divergence.
        """
        squared_norm = F.size("indicators") + dot(points.features, points.features)
        mean_squared_norm = points.agg(F.avg(squared_norm)).first()[0] or 1
        step_size = min(ONLINE_DESCENT.step_size, 1 / mean_squared_norm)
        config = replace(
            ONLINE_DESCENT, step_size=step_size, initial_weights=model.weights
        )
        fitted = config.fit(points, build_feature_layout(self.model.categories))
        return fitted if fitted and all(map(math.isfinite, fitted.weights)) else model


def stream_rental_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the request stream and return each distinct request's status and prediction."""
    return train_and_replay(train_demand_model, RentalScoring, spark, folder, output)


def stream_rental_hourly_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the request stream and return the demand model's hourly error metrics."""
    return train_and_replay(train_demand_model, HourlyErrors, spark, folder, output)


def stream_online_regression(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return per-batch error metrics for the online demand model and the static baseline."""
    return train_and_replay(train_demand_model, OnlineRegression, spark, folder, output)
