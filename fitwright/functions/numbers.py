"""Numeric string parsing with stricter validation than a cast."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Without an exponent, it takes more than 300 digits to overflow a double.
_SIMPLE_NUMBER_PATTERN = r"\A[-.0-9]{0,300}+\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null for invalid input.

    The sign, decimal point, exponent and surrounding spaces are optional. A plain cast would also
    let ``NaN``, ``Infinity``, ``1d`` and hexadecimal values reach a model.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_numbers(texts: Column) -> Column:
    """Apply :func:`parse_number` to each element of an array.

    Most records contain only simple numbers. A single regex match on the concatenated elements
    detects this case, where a cast is strict enough and much cheaper than per-element validation.
    """
    is_simple = F.array_join(texts, "").rlike(_SIMPLE_NUMBER_PATTERN)
    return F.when(is_simple, texts.try_cast("array<double>")).otherwise(
        F.transform(texts, parse_number)
    )


def impute_missing(texts: Column, marker: str = "?", fill: float = 0) -> Column:
    """Replace the missing-value ``marker`` with ``fill`` in an array of numeric strings."""
    return F.transform(
        texts, lambda text: F.when(text == marker, str(fill)).otherwise(text)
    )


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(number) < math.inf
