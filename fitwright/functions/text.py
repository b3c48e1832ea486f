"""Splitting, cleaning and hashing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def trim_controls(text: Column) -> Column:
    """Remove the characters U+0000 to U+0020, which include tab and space, from both ends."""
    return F.btrim(text, F.lit(_CONTROLS_AND_SPACE))


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes, including embedded ones."""
    return F.replace(text, F.lit('"'))


def trim_trailing_hyphen(text: Column) -> Column:
    """Remove a single trailing hyphen, if present."""
    return F.when(text.endswith("-"), F.left(text, F.length(text) - 1)).otherwise(text)


def split_fields(text: Column, separator: str) -> Column:
    """Split on a single-character ``separator``, with no quote handling.

    Trailing empty fields are dropped, so a string containing only separators yields no fields.
    An empty string yields one empty field.
    """
    if len(separator) != 1:
        raise ValueError(f"The separator must be one character, not {separator!r}.")
    pattern = (
        separator if separator.isalnum() or separator in " \t,;" else "\\" + separator
    )
    has_fields = (text == "") | text.rlike(f"[^{pattern}]")
    fields = F.split(F.rtrim(text, F.lit(separator)), pattern)
    return F.when(~has_fields, F.array().cast("array<string>")).otherwise(fields)


def select_fields(fields: Column, start: int, stop: int) -> Column:
    """Return the fields in the zero-based range ``[start, stop)``."""
    return F.slice(fields, start + 1, stop - start)


def tokenize(text: Column) -> Column:
    """Lowercase the text, remove commas and apostrophes, and split on single spaces.

    Trailing spaces produce no tokens. Other empty tokens are preserved, including those left
    empty by character removal. All other punctuation and whitespace is also preserved.
    """
    cleaned = F.lower(F.rtrim(text))
    for char in ",'":
        cleaned = F.replace(cleaned, F.lit(char))
    only_spaces = (text != "") & (F.rtrim(text) == "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(cleaned, " ")
    )


def hash_buckets(tokens: Column, n_buckets: int | Column) -> Column:
    """Hash tokens with Spark's Murmur3 and return sorted bucket indices, including duplicates."""
    return F.sort_array(
        F.transform(tokens, lambda token: F.pmod(F.hash(token), n_buckets))
    )
