"""Exactly-once streaming sinks on plain Parquet.

Spark retries a batch if it stopped before committing it. Each attempt therefore writes to a
unique folder and adds a commit marker on completion. Readers see one committed folder per
batch, and already committed batches are skipped. Nothing is overwritten, renamed or deleted,
so the guarantee also holds on object stores and for concurrent readers.

Batch IDs are contiguous from 0, so batches are looked up by ID without listing the table root.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.operators.frames import create_local_df
from fitwright.storage import glob, write_json

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class BatchFolders:
    """Tracks at most one committed output folder per micro-batch."""

    spark: SparkSession
    path: str

    def publish(self, batch_id: int, write: Callable[[str], None]) -> str:
        """Return the batch's committed folder, calling ``write`` to create it if needed."""
        if not (folder := self.find(batch_id)):
            folder = f"{self.path}/batch-{batch_id:08d}/{uuid.uuid4().hex}"
            write(folder)
            write_json(self.spark, f"{folder}/{_COMMIT_MARKER}", batch_id)
        return folder

    def find(self, batch_id: int) -> str | None:
        """Return the batch's committed folder, or None if it has not been committed."""
        markers = glob(
            self.spark, f"{self.path}/batch-{batch_id:08d}", f"*/{_COMMIT_MARKER}"
        )
        return markers[0].removesuffix(f"/{_COMMIT_MARKER}") if markers else None

    def count(self) -> int:
        """Count committed batches by exponential search, using O(log n) lookups."""
        bound = 1
        while self.find(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1), True, bound // 2, key=lambda i: not self.find(i)
        )

    def latest(self, before: int | None = None) -> str | None:
        """Return the latest committed folder, or the one preceding batch ``before`` if given."""
        return self.find((self.count() if before is None else before) - 1)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table written as one part per micro-batch.

    Without ``merge`` the table is append-only. With it the table is keyed: ``merge`` reduces
    rows to one per key, by summing them or keeping the latest. Each batch writes only its own
    rows, except that every ``fan_in`` parts at the same level are compacted into one, so reads
    touch few parts as the table grows. Parquet files superseded by compaction may be expired.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 16

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Append or upsert a batch's rows. Recommitting the same batch is a no-op."""

        def write_part(folder: str) -> None:
            part = df.to(self._parts(0, 0).schema)
            if (start := self._first_covered(batch_id)) < batch_id:
                part = self._parts(start, batch_id).union(part)
                part = self.merge(part) if self.merge else part
            part.write.parquet(folder)

        BatchFolders(self.spark, self.path).publish(batch_id, write_part)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._parts(0, BatchFolders(self.spark, self.path).count())
        return self.merge(parts) if self.merge else parts

    def _first_covered(self, batch_id: int) -> int:
        """Return the ID of the earliest batch included in this batch's part."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id + 1 - span

    def _parts(self, start: int, end: int) -> DataFrame:
        """Read the batches from ``start`` (inclusive) to ``end`` (exclusive)."""
        folders = []
        while end > start:
            folders.append(BatchFolders(self.spark, self.path).find(end - 1))
            end = self._first_covered(end - 1)
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*agg_exprs)

    return merge
