"""Helpers for building document-level column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitwright.functions.arrays import let

_SCAN_BLOCK_SIZE = 256


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan with initial value 0, followed by the overall total.

    ``combine`` must be associative. Appending copies the array, so a single fold would take
    quadratic time. Values are instead scanned in blocks, each seeded with the preceding total.
    """
    zero = F.lit(0).cast("bigint")

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start + 1, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        offsets = F.slice(scan(totals, zero), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            offsets,
            lambda b, offset: F.slice(scan(b, offset), 1, _SCAN_BLOCK_SIZE),
        )
        return F.flatten(scanned)

    return let(let(values, split_into_blocks), scan_blocks)


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``predicate``."""
    return F.size(F.filter(items, predicate)).cast("bigint")
