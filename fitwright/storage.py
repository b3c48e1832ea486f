"""Shared storage: working folders, checkpoints and small files on any Hadoop file system."""

import json
import logging
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitwright.session import is_local

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would be
    lost with its machine, so the setting is required there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="fitwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder, for use when no output path is given."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def record_findings(spark: SparkSession, output: str, findings: dict[str, Any]) -> None:
    """Log a job's small side results, and keep them in ``<output>/findings.json``."""
    for name, finding in findings.items():
        for item in finding if isinstance(finding, list) else [finding]:
            log.info("%s: %r", name, item)
    write_json(spark, f"{output}/findings.json", findings)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark would resolve it, including the scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a scan in bytes, based on its existing file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
