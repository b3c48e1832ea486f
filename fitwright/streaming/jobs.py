"""Shared streaming job infrastructure: file source, deduplication, checkpointing and replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitwright.operators.frames import cached
from fitwright.session import is_local
from fitwright.sources.tables import SCHEMAS, scan_table
from fitwright.storage import escape_glob, new_output_path
from fitwright.streaming.tables import BatchFolders

N_DELIVERIES = 3

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# Deduplication state never expires, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a folder and write under ``output``.

    A job recreated with the same ``output`` resumes from its checkpoint.
    """

    table: ClassVar[str]
    """Name of the table whose declared schema is used to read the input files."""

    delivery_key: ClassVar[str | None] = None
    """Deduplication key column. If set, only the first row to arrive per key is processed."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, input_path: str, interval: str | None = None) -> StreamingQuery:
        """Process the files available in ``input_path`` and stop, or poll every ``interval``."""
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
        )
        stream = reader.parquet(input_path)
        process = self.process
        if self.delivery_key:
            stream = deduplicate_stream(stream, self.delivery_key)
            process = self._process_new_rows
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process).trigger(**trigger)
        with _state_settings(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def replay(self, folder: str, n_batches: int = N_DELIVERIES) -> DataFrame:
        """Backfill from a stored table and return the result.

        Rows are written to ``<output>/inbox`` in ``n_batches`` input batches, and the stream runs
        to completion after each. Batches cover equal ranges of the ID in the first column, which
        increases in arrival order, so they do not depend on the table's physical layout. Only
        fully written batches are visible to the stream, so a failed replay is safe to retry.
        """
        df = scan_table(self.spark, folder, self.table)
        key = F.col(df.columns[0])
        inbox = BatchFolders(self.spark, f"{self.output}/inbox")
        min_id, max_id = (
            bound or 0 for bound in df.agg(F.min(key), F.max(key)).first()
        )
        boundaries = [
            min_id + (max_id + 1 - min_id) * n // n_batches for n in range(1, n_batches)
        ]
        batch_index = sum(
            ((key >= boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        committed_dirs = []
        for index in range(n_batches):
            committed_path = inbox.publish(
                index, df.filter(batch_index == index).write.parquet
            )
            committed_dirs.append("/".join(committed_path.split("/")[-2:]))
            self.start(
                f"{escape_glob(inbox.path)}/{{{','.join(committed_dirs)}}}"
            ).awaitTermination()
        return self.result()

    def _process_new_rows(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Spark commits deduplication state only after the whole batch is read, even on a retry.
            batch.count()
            self.process(batch, batch_id)


def train_and_replay(
    train_fn: Callable[[SparkSession, str, str], object],
    job_factory: Callable[[SparkSession, str, str], StreamJob],
    spark: SparkSession,
    folder: str,
    output: str | None,
) -> DataFrame:
    """Train and save a model under ``<output>/model`` if none exists, then replay a job with it."""
    output = output or new_output_path(spark, "stream")
    model_store = BatchFolders(spark, f"{output}/model")
    model_store.publish(0, lambda model_path: train_fn(spark, folder, model_path))
    return job_factory(spark, output, model_store.latest()).replay(folder)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by ``key`` across the stream's entire history.

    No watermark is used, because it would drop late rows or let late duplicates through. State
    grows by one entry per distinct key. Duplicates are pre-filtered before the shuffle, so that
    heavy redelivery of a single record does not skew one task.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        key_indices = keys.dictionary_encode("encode").indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(key_indices), prepend=-1) > 0)

    # Only the key column is sent to Python. The UDF's result depends on other rows, so mark it
    # nondeterministic to stop the optimizer from moving it.
    return stream.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for settings the user has not configured.

    A streaming query retains the settings it started with.
    """
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
