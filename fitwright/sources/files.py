"""Lossless readers and writers for text and CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.storage import estimate_input_bytes

MALFORMED_ROW = "malformed_row"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MIN_TASK_BYTES = 64 * 1024
_REPARTITION_THRESHOLD_BYTES = 16 * 1024 * 1024
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores by the ID in its first column.

    Small inputs are often a single row group or file. Large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_input_bytes(df)
    if not _MIN_TASK_BYTES < n_bytes < cores * _REPARTITION_THRESHOLD_BYTES:
        return df
    return df.repartition(min(cores, n_bytes // _MIN_TASK_BYTES + 1), df.columns[0])


def source_position() -> Column:
    """Return a scanned row's source location as a struct that sorts by file, then position."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files as one row per ``line``, with :func:`source_position` as ``line_id``."""
    return (
        spark.read.text(path).select(source_position(), "value").toDF("line_id", "line")
    )


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column, which must hold no line breaks, to a new folder of text files."""
    line = F.col("line")
    # Readers strip a file's leading BOM, so prepend another if the first line starts with one.
    is_first_row = (
        F.monotonically_increasing_id() == F.spark_partition_id().cast("bigint") * 2**33
    )
    extra_bom = F.when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines.select(F.concat_ws("", extra_bom, line)).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def read_header_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read CSV files with all fields as strings. Headers must match ``columns``.

    Rows with the wrong field count are kept, with their raw text in ``malformed_row``. Set
    ``multi_line`` if quoted fields may contain line breaks; each file is then read by one task.
    """
    schema = ", ".join(f"`{name}` string" for name in [*columns, MALFORMED_ROW])
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT,
        enforceSchema=False,
        multiLine=multi_line,
        columnNameOfCorruptRecord=MALFORMED_ROW,
    )
    return reader.csv(path)


def write_header_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files with headers, quoting fields where needed."""
    df.write.options(**_CSV_DIALECT).csv(path)
