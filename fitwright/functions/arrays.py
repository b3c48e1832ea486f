"""Array literals and vector arithmetic."""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def array_literal(value: Any, data_type: str | ArrayType) -> Column:
    """Create an array literal with any nesting depth.

    ``lit`` makes one JVM call per element. This passes the whole array in one call, and Catalyst
    constant-folds the result before any rows are read.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def inline_rows(rows: Iterable[Sequence[Any]], schema: str) -> Column:
    """Return a generator expression that cross joins each input row with a few literal ``rows``."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return F.inline(array_literal(records, ArrayType(struct)))


def first_null_index(values: Column) -> Column:
    """Return the zero-based index of the first null element, or null if there is none."""
    return (
        F.nullif(F.array_position(F.transform(values, F.isnull), True), F.lit(0)).cast(
            "int"
        )
        - 1
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays in double precision, with a fixed summation order."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def one_hot(index: Column, size: int) -> Column:
    """Return a one-hot array of length ``size`` with a 1 at ``index``."""
    index = index.cast("int")
    zero = F.lit(0.0)
    prefix = F.array_repeat(zero, index)
    suffix = F.array_repeat(zero, size - 1 - index)
    return F.concat(prefix, F.array(F.lit(1.0)), suffix)
