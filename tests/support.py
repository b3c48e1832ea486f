"""Helpers for comparing results."""

import math
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from fitwright.session import BROADCAST_BYTES


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_broadcast(spark):
    """Return a context manager that disables size-based broadcasting of tables and models."""
    return settings(
        spark, {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def simulate_executor_loss(spark):
    """Simulate executor loss by unregistering all shuffle output and evicting cached blocks."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the bytes in new shuffle files still on disk."""
    disk_manager = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
    )

    def list_shuffle_files():
        local_dirs = map(Path, disk_manager.localDirsString())
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    n_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            n_bytes += path.stat().st_size
    return result, n_bytes


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_neighbours(ids, matrix, k):
    """Return each vector's exact top-k cosine neighbours as (id, rank, neighbour, similarity)."""
    order = sorted(range(len(ids)), key=ids.__getitem__)
    ids, matrix = [ids[i] for i in order], matrix[order].astype(float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = []
    for i, query_vector in enumerate(unit_vectors):
        similarities = np.clip((unit_vectors * query_vector).sum(axis=1), -1, 1)
        neighbours = [
            j for j in np.argsort(-similarities, kind="stable")[: k + 1] if j != i
        ]
        rows += [
            (ids[i], rank, ids[j], float(similarities[j]))
            for rank, j in enumerate(neighbours[:k], 1)
        ]
    return rows


def run_sql(sql, tables_dir):
    """Run a DuckDB query over the Parquet tables in ``tables_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, tables_dir):
    """Assert that ``df`` matches the query's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _get_column_types(table):
    def format_type(dtype):
        return (
            f"array<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_tuples(table):
    return list(zip(*table.to_pydict().values(), strict=True))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    list_values = [repr(value) for value in row if isinstance(value, list)]
    return (
        exact_values,
        list_values,
        [value for value in row if isinstance(value, float)],
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
