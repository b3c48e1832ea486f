"""Parsing and validation of crawled pages: lines of 27 tab-separated, usually double-quoted fields.

The fields are URL, page key, content and topic, then 22 numeric features, then the label: 0 for
an ephemeral page and 1 for an evergreen one. A question mark denotes a missing value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.functions.arrays import first_null_index
from fitwright.functions.numbers import impute_missing, parse_number, parse_numbers
from fitwright.functions.text import select_fields, strip_quotes, trim_controls
from fitwright.operators.frames import with_columns_once

TEXT_FIELDS = ("url", "page_key", "content", "topic")
N_FEATURES = 22
FIRST_FEATURE = len(TEXT_FIELDS)
LABEL_FIELD = FIRST_FEATURE + N_FEATURES
N_FIELDS = LABEL_FIELD + 1
MISSING = "?"


def parse_page_records(lines: DataFrame) -> DataFrame:
    """Return the unquoted fields of lines with exactly 27 fields. Values are not validated."""
    fields = F.col("fields")
    return (
        _with_fields(lines)
        .filter(F.size(fields) == N_FIELDS)
        .select(
            *[
                fields[position].alias(name)
                for position, name in enumerate(TEXT_FIELDS)
            ],
            select_fields(fields, FIRST_FEATURE, LABEL_FIELD).alias("feature_texts"),
            fields[LABEL_FIELD].alias("label_text"),
        )
    )


def validate_pages(lines: DataFrame) -> DataFrame:
    """Parse every line into ``page_key``, ``topic``, ``features`` and ``label``.

    Missing features are imputed with 0. Lines that are invalid for training get the first matching
    rejection ``reason``: ``blank``, ``field_count``, ``bad_feature``, ``unlabelled`` or
    ``bad_label``. ``bad_field`` holds the index of the first invalid field, if any.
    """
    fields = F.col("fields")
    feature_texts = impute_missing(
        select_fields(fields, FIRST_FEATURE, LABEL_FIELD), MISSING
    )
    parsed_df = with_columns_once(
        _with_fields(lines).withColumn("feature_texts", feature_texts),
        n_fields=F.when(F.col("line").rlike(r"[^\x00-\x20]"), F.size(fields)).otherwise(
            0
        ),
        features=parse_numbers(F.col("feature_texts")),
        label=parse_number(F.get(fields, LABEL_FIELD)) + 0.0,
    )
    n_fields = F.col("n_fields")
    is_bad_label = ~F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    reason = (
        F.when(n_fields == 0, "blank")
        .when(n_fields != N_FIELDS, "field_count")
        .when(F.exists("features", F.isnull), "bad_feature")
        .when(F.get(fields, LABEL_FIELD) == MISSING, "unlabelled")
        .when(is_bad_label, "bad_label")
    )
    bad_field_index = F.coalesce(
        first_null_index(F.col("features")) + FIRST_FEATURE,
        F.when(is_bad_label, LABEL_FIELD),
    )
    return parsed_df.withColumns(
        {
            "page_key": F.get(fields, TEXT_FIELDS.index("page_key")),
            "topic": F.get(fields, TEXT_FIELDS.index("topic")),
            "reason": reason,
            "bad_field": F.when(n_fields == N_FIELDS, bad_field_index),
        }
    ).drop("fields", "feature_texts")


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(strip_quotes(trim_controls(F.col("line"))), "\t")
    return with_columns_once(lines, fields=fields)
