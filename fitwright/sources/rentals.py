"""Parsing and validation of hourly bicycle rentals: 17-field rows or comma-separated requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.arrays import first_null_index, array_literal
from fitwright.functions.numbers import parse_number, parse_numbers
from fitwright.functions.text import select_fields, split_fields
from fitwright.operators.frames import with_columns_once
from fitwright.sources.files import MALFORMED_ROW, source_position, read_header_csv

# Record fields, in file order. The label, cnt, is the sum of casual and registered.
CATEGORIES = (
    "season",
    "yr",
    "mnth",
    "hr",
    "holiday",
    "weekday",
    "workingday",
    "weathersit",
)
MEASURES = ("temp", "atemp", "hum", "windspeed")
LABEL = "cnt"
TEXT_COLUMNS = ("dteday", *CATEGORIES, *MEASURES, "casual", "registered", LABEL)
COLUMNS = ("instant", *TEXT_COLUMNS)


def read_rental_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read rental CSV files with headers. All columns except ``instant`` remain strings."""
    raw_df = read_header_csv(spark, path, COLUMNS, multi_line)
    return raw_df.withColumn("instant", F.col("instant").try_cast("bigint"))


def first_records(records: DataFrame, n_records: int) -> DataFrame:
    """Return the first ``n_records``, by source position for CSV or by ``instant`` for tables."""
    sort_key = (
        source_position() if MALFORMED_ROW in records.columns else F.col("instant")
    )
    return (
        records.withColumn("place", sort_key)
        .orderBy("place")
        .limit(n_records)
        .drop("place")
    )


def validate_rentals(records: DataFrame) -> DataFrame:
    """Add ``raw_features`` (categories and measures as numbers), ``measures`` and ``label``.

    Invalid records get a rejection ``reason``: ``malformed`` for a CSV row with the wrong field
    count, or ``bad_<column>`` for the first numeric field that fails to parse.
    """
    numeric_cols = (*CATEGORIES, *MEASURES, LABEL)
    parsed_df = with_columns_once(
        records, numbers=parse_numbers(F.array(*numeric_cols))
    )
    numbers = F.col("numbers")
    from_csv = MALFORMED_ROW in records.columns
    parse_error = array_literal(
        [f"bad_{name}" for name in numeric_cols], "array<string>"
    )[first_null_index(numbers)]
    reason = (
        F.when(
            F.col(MALFORMED_ROW).isNotNull() if from_csv else F.lit(False), "malformed"
        )
        .when(F.col("instant").isNull(), "bad_instant")
        .when(F.exists(numbers, F.isnull), parse_error)
    )
    return parsed_df.withColumns(
        {
            "raw_features": select_fields(numbers, 0, len(numeric_cols) - 1),
            "measures": select_fields(numbers, len(CATEGORIES), len(numeric_cols) - 1),
            "label": F.element_at(numbers, -1),
            "reason": reason,
        }
    ).drop("numbers")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each ``raw_record`` into categorical string columns, ``measures`` and ``label``.

    ``reason`` is ``malformed`` for a null record or one without exactly 17 fields, and
    ``bad_number`` if a measure or the label is not numeric.
    """
    split_df = with_columns_once(
        requests, fields=split_fields(F.col("raw_record"), ",")
    )
    field_by_name = {
        name: F.get("fields", position) for position, name in enumerate(COLUMNS)
    }
    measure_texts = F.array(*[field_by_name[name] for name in MEASURES])
    parsed_df = with_columns_once(
        split_df,
        measures=parse_numbers(measure_texts),
        label=parse_number(field_by_name[LABEL]),
    )
    reason = F.when(~F.array_size("fields").eqNullSafe(len(COLUMNS)), "malformed").when(
        F.exists("measures", F.isnull) | F.col("label").isNull(), "bad_number"
    )
    columns = {name: field_by_name[name] for name in CATEGORIES} | {"reason": reason}
    return parsed_df.withColumns(columns).drop("fields")
