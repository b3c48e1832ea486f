"""Category dictionaries and one-hot encoding."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.arrays import array_literal, one_hot
from fitwright.operators.frames import create_local_df
from fitwright.operators.lookup import lookup_join, size_in_bytes
from fitwright.operators.ranking import add_row_numbers
from fitwright.session import fits_broadcast
from fitwright.storage import materialize, read_json, write_json

# Dictionaries up to this size (about 100 short values) are inlined as array literals.
INLINE_BYTES = 8192


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(feature, value)`` row per input row and categorical column."""
    return df.unpivot(list(id_columns), list(columns), "feature", "value")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null ``(feature, value)`` pairs of ``columns`` in a single scan."""
    return unpivot_categories(df, columns).distinct().dropna()


@dataclass(frozen=True)
class CategoryIndex:
    """Maps the values of string columns to 0-based indices in code point order.

    ``table`` has the columns ``feature``, ``value`` and ``idx``. It stays distributed, so a
    dictionary need not fit on one machine. Only ``inline`` dictionaries are held on the driver.
    """

    table: DataFrame
    sizes: dict[str, int]
    n_bytes: dict[str, int]
    inline: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Build a dictionary for each of ``columns``. Nulls are not indexed."""
        values = materialize(distinct_values(df, columns))
        sizes, n_bytes, inline = _collect_dictionary_stats(values, columns)
        all_inline = len(inline) == len(columns)
        table = add_row_numbers(
            values, ["feature"], F.col("value"), "idx", bounded=all_inline
        )
        return cls(table if all_inline else materialize(table), sizes, n_bytes, inline)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load dictionaries written by :meth:`save`."""
        reader = spark.read.schema("feature string, value string, idx bigint")
        table = reader.parquet(f"{path}/values")
        return cls(
            table,
            *_collect_dictionary_stats(table, read_json(spark, f"{path}/columns.json")),
        )

    def save(self, path: str) -> None:
        """Write the dictionaries to a new directory."""
        self.table.write.parquet(f"{path}/values")
        write_json(self.table.sparkSession, f"{path}/columns.json", list(self.sizes))

    @property
    def width(self) -> int:
        """The total length of the one-hot vector. No category is dropped."""
        return sum(self.sizes.values())

    @property
    def offsets(self) -> dict[str, int]:
        """The start offset of each column's one-hot block."""
        return dict(
            zip(self.sizes, accumulate(self.sizes.values(), initial=0), strict=False)
        )

    def layout(self) -> DataFrame:
        """Return ``feature``, ``n_values`` and ``first_position`` for each non-empty block."""
        blocks = [
            (name, size, self.offsets[name])
            for name, size in self.sizes.items()
            if size
        ]
        schema = "feature string, n_values int, first_position int"
        return create_local_df(self.table.sparkSession, blocks, schema)

    def positions(self) -> DataFrame:
        """Return ``position``, ``feature`` and ``value`` for each one-hot vector element."""
        offset = array_literal(self.offsets, "map<string, int>")[F.col("feature")]
        position = (offset + F.col("idx")).cast("int").alias("position")
        return self.table.select(position, "feature", "value")

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``<column>_idx`` for each indexed column.

        Unseen values are encoded as null, or fail the job if ``strict`` is set.
        """
        index_columns = {}
        for name in self.sizes:
            if name in self.inline:
                position = F.array_position(
                    array_literal(self.inline[name], "array<string>"), F.col(name)
                )
                index = F.nullif(position, F.lit(0)) - 1
            else:
                lookup_df = self.table.filter(F.col("feature") == name).select(
                    F.col("value").alias(name), F.col("idx").alias(f"{name}_idx")
                )
                df = lookup_join(df, lookup_df, [name], n_bytes=self.n_bytes[name])
                index = F.col(f"{name}_idx")
            index_columns[f"{name}_idx"] = (
                _index_or_raise(index, name) if strict else index
            )
        return df.withColumns(index_columns)

    def indicators(self) -> Column:
        """Return an encoded row's sparse one-hot vector: the position of each block's 1."""
        positions = [
            F.col(f"{name}_idx") + offset for name, offset in self.offsets.items()
        ]
        return F.array(*positions).cast("array<int>")

    def one_hot(self) -> Column:
        """Return an encoded row's dense one-hot vector."""
        return F.concat(
            *[one_hot(F.col(f"{name}_idx"), n) for name, n in self.sizes.items()]
        )


def _collect_dictionary_stats(
    values: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], dict[str, int], dict[str, list[str]]]:
    """Collect each dictionary's cardinality, byte size and, if small enough to inline, values."""
    sizes = dict.fromkeys(columns, 0)
    n_bytes = dict.fromkeys(columns, 0)
    stats = values.groupBy("feature").agg(F.count("*"), size_in_bytes(values))
    for name, size, size_bytes in stats.collect():
        sizes[name], n_bytes[name] = size, size_bytes
    inline = {
        name: []
        for name in columns
        if n_bytes[name] <= INLINE_BYTES
        and fits_broadcast(values.sparkSession, n_bytes[name])
    }
    inline_values = values.filter(F.col("feature").isin(list(inline))).select(
        "feature", "value"
    )
    for name, value in sorted(inline_values.collect()):
        inline[name].append(value)
    return sizes, n_bytes, inline


def _index_or_raise(index: Column, name: str) -> Column:
    message = F.format_string(
        "Unseen value '%s' in category %s", F.col(name), F.lit(name)
    )
    return F.coalesce(index, F.raise_error(message))
