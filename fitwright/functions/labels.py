"""Encode category codes as class indices and decode class indices to names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_NAME = "unknown"


def encode_label(code: Column, codes: Sequence[str]) -> Column:
    """Return the index of ``code`` in ``codes`` by exact string match, or -1 if not found."""
    return (F.array_position(F.lit(list(codes)), code) - 1).cast("int")


def decode_label(label: Column, names: Sequence[str]) -> Column:
    """Return the name at index ``label``, or ``unknown`` if out of range. Nulls are preserved."""
    name = F.coalesce(F.get(F.lit(list(names)), label), F.lit(UNKNOWN_NAME))
    return F.when(label.isNotNull(), name)
