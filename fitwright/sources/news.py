"""Parsing and validation of news articles: tab-separated lines without a header or quoting.

The fields are article key, title, URL, publisher, category, story code, host and time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.labels import decode_label, encode_label
from fitwright.functions.text import split_fields
from fitwright.operators.frames import with_columns_once

# Category codes and their display names, ordered by label index.
CLASSES = {
    "b": "business",
    "t": "science and technology",
    "e": "entertainment",
    "m": "health",
}

_KEY_FIELD = 0
_TITLE_FIELD = 1
_CATEGORY_FIELD = 4
_STORY_FIELD = 5


def validate_news(lines: DataFrame) -> DataFrame:
    """Parse every line into ``article_key``, ``title``, ``label`` and ``story``.

    Unknown categories get the label -1, and empty story codes become null. Lines that end before
    the category field get the rejection ``reason`` ``too_few_fields``.
    """
    split_df = with_columns_once(lines, fields=split_fields(F.col("line"), "\t"))
    category = F.get("fields", _CATEGORY_FIELD)
    return split_df.withColumns(
        {
            "article_key": F.get("fields", _KEY_FIELD),
            "title": F.get("fields", _TITLE_FIELD),
            "label": encode_label(category, list(CLASSES)),
            "story": F.nullif(F.get("fields", _STORY_FIELD), F.lit("")),
            "reason": F.when(category.isNull(), "too_few_fields"),
        }
    ).drop("fields")


def class_name(label: Column) -> Column:
    """Return the display name for a label index, or ``unknown`` for -1."""
    return decode_label(label, list(CLASSES.values()))
