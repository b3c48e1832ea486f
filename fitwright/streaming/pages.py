"""Incremental updates to the page scaler's feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from fitwright.operators.frames import create_local_df
from fitwright.operators.scaling import (
    SUMMARY_SCHEMA,
    Scaler,
    merge_summaries,
    summarize_features,
)
from fitwright.sources.pages import N_FEATURES, validate_pages
from fitwright.sources.quarantine import filter_valid
from fitwright.storage import new_output_path
from fitwright.streaming.jobs import StreamJob
from fitwright.streaming.tables import BatchFolders


class ScalerRefresh(StreamJob):
    """Merges the feature summary of each batch of crawled lines into ``<output>/summary``."""

    table = "page_lines"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.summary = BatchFolders(spark, f"{output}/summary")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        summaries = self.result().unionByName(
            summarize_features(filter_valid(validate_pages(batch)))
        )
        self.summary.publish(batch_id, merge_summaries(summaries).write.parquet)

    def result(self) -> DataFrame:
        if folder := self.summary.latest():
            return self.spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
        return create_local_df(self.spark, [], SUMMARY_SCHEMA)

    def scaler(self) -> Scaler:
        """Return a scaler fitted to all points processed so far."""
        return Scaler.from_summary(self.result().collect(), N_FEATURES)


def stream_scaler_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the page lines as a stream and return the final feature summary."""
    return ScalerRefresh(
        spark, output or new_output_path(spark, "scaler-refresh")
    ).replay(folder)
