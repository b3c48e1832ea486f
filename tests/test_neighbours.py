import numpy as np
import pyarrow as pa
import pytest

from fitwright.operators import neighbours
from fitwright.operators.neighbours import (
    exact_neighbours,
    approximate_neighbours,
    find_nearest_neighbours,
)
from fitwright.plans import vectors
from tests.support import assert_same_rows, brute_force_neighbours, collect_sorted_rows


def make_items_df(spark, ids, matrix):
    table = pa.table(
        {"id": ids, "vector": pa.array(list(matrix), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(3)


def make_clustered_vectors(n_items):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8))
    return centres[rng.integers(0, 6, n_items)] + 0.2 * rng.normal(size=(n_items, 8))


def test_exact_search_matches_brute_force_across_tiles_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_MEMBERS", 40)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", (70, 70))
    matrix = make_clustered_vectors(600)
    ids = list(range(600))
    matrix[::3] = matrix[0]
    actual_df = exact_neighbours(make_items_df(spark, ids, matrix), 5)
    assert_same_rows(
        collect_sorted_rows(actual_df), brute_force_neighbours(ids, matrix, 5)
    )


def test_string_ids_break_ties_by_code_point(spark, no_broadcast):
    ids = ["", "b", "B", "𠀥", "￮"]
    matrix = np.array([[1, 0], [0, 1], [0, -2], [4, 0], [2, 0]])
    actual_df = exact_neighbours(make_items_df(spark, ids, matrix.astype(float)), 3)
    assert_same_rows(
        collect_sorted_rows(actual_df), brute_force_neighbours(ids, matrix, 3)
    )


@pytest.mark.parametrize("n_items", [0, 1, 4, 20])
def test_approximate_search_returns_k_or_all_available_neighbours(spark, n_items):
    items_df = make_items_df(spark, list(range(20)), make_clustered_vectors(20)).where(
        f"id < {n_items}"
    )
    edges = collect_sorted_rows(
        approximate_neighbours(items_df, 15, tolerance=1.0).edges
    )
    assert len({(src, dst) for src, _, dst, _ in edges if src != dst}) == len(edges)
    assert len(edges) == n_items * min(15, n_items - 1)


def test_approximate_search_is_within_tolerance(spark, large_tables):
    embeddings = spark.read.parquet(f"{large_tables}/embeddings.parquet").toPandas()
    matrix = np.stack(embeddings.embedding).astype(float)
    exact = brute_force_neighbours(list(embeddings.vec_id), matrix, 10)
    actual = (
        vectors.approx_vector_neighbours(spark, large_tables).orderBy("rank").toPandas()
    )
    assert len(actual) == len(exact)
    assert 0 < np.mean([row[3] for row in exact]) - actual.similarity.mean() < 0.03
    assert actual.groupby("vec_id").similarity.is_monotonic_decreasing.all()
    unit_vectors = dict(
        zip(
            embeddings.vec_id,
            matrix / np.linalg.norm(matrix, axis=1)[:, None],
            strict=True,
        )
    )
    cosines = [
        unit_vectors[a] @ unit_vectors[b]
        for a, b in zip(actual.vec_id, actual.neighbour_id, strict=True)
    ]
    assert list(actual.similarity) == pytest.approx(cosines)


def test_comparisons_per_item_scale_sublinearly(spark):
    comparisons_per_item = []
    for n_items in (1000, 16_000):
        matrix = np.random.default_rng(3).normal(size=(n_items, 24))
        graph = approximate_neighbours(
            make_items_df(spark, range(n_items), matrix), 10, 0.03
        )
        comparisons_per_item.append(graph.n_comparisons / n_items)
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        exact_mean = np.sort(unit_vectors[:1000] @ unit_vectors.T)[:, -11:-1].mean()
        assert (
            exact_mean - graph.edges.where("id < 1000").toPandas().similarity.mean()
            < 0.03
        )
    assert comparisons_per_item[1] < 3 * comparisons_per_item[0]


def test_approximate_search_is_partition_invariant_and_splits_duplicate_vectors(spark):
    matrix = np.random.default_rng(5).normal(size=(3000, 16))
    matrix[::3] = matrix[0]
    items_df = make_items_df(spark, range(3000), matrix)
    graph_a, graph_b = (
        approximate_neighbours(items_df.repartition(n), 5, 0.03) for n in (2, 7)
    )
    assert collect_sorted_rows(graph_a.edges) == collect_sorted_rows(graph_b.edges)
    assert graph_a.n_comparisons < 3000 * 1000


def test_finds_nearest_neighbours_for_single_item(spark):
    matrix = make_clustered_vectors(100)
    ids = list(range(100))
    matrix[[7, 9]] = matrix[8]
    items_df = make_items_df(spark, ids, matrix)
    expected = [
        row[1:] for row in brute_force_neighbours(ids, matrix, 4) if row[0] == 8
    ]
    assert_same_rows(
        collect_sorted_rows(find_nearest_neighbours(items_df, 8, 4)), expected
    )
    assert collect_sorted_rows(find_nearest_neighbours(items_df, 1000, 4)) == []
