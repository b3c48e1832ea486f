"""Tests for the posting-list vector index against brute-force nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitwright.llm import queries
from fitwright.llm.centroid_graph import CentroidGraph
from fitwright.llm.vector_index import VectorIndex
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, brute_force_neighbours, collect_sorted_rows


def make_vectors_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def make_clustered_vectors(n_vectors):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(0, 40, n_vectors)] + 0.4 * rng.normal(
        size=(n_vectors, 16)
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def check_scores_and_compute_recall(neighbours_df, matrix):
    expected = [
        row
        for row in brute_force_neighbours(range(len(matrix)), matrix, 5)
        if row[0] % 50 == 0
    ]
    rows = sorted(neighbours_df.collect())
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    similarities = [
        unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(similarities, abs=1e-14)
    return len({(r[0], r[2]) for r in rows} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def test_recall_on_stored_embeddings(spark, large_tables):
    embeddings_pdf = (
        spark.read.parquet(f"{large_tables}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    neighbours_df = queries.embedding_neighbours(spark, large_tables)
    assert (
        check_scores_and_compute_recall(
            neighbours_df, np.stack(embeddings_pdf.embedding)
        )
        >= 0.95
    )


def test_recall_with_small_blocks_and_duplicate_vectors(spark, no_broadcast):
    matrix = make_clustered_vectors(3000)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, range(3000), list(matrix))
    index = VectorIndex.build(vectors_df, list_size=32, max_sample=1500)
    neighbours_df = index.search(
        vectors_df.where("vec_id % 50 = 0"), max_calibration_queries=30, block_rows=100
    )
    assert check_scores_and_compute_recall(neighbours_df, matrix) >= 0.9
    assert [
        row.vec_id for row in sorted(neighbours_df.where("query_id = 0").collect())
    ] == [3, 6, 9, 12, 15]


def test_indexes_all_vectors_in_balanced_posting_lists(spark):
    index = VectorIndex.build(
        make_vectors_df(spark, range(6000), list(make_clustered_vectors(6000))),
        max_replicas=4,
    )
    replica_counts = (
        index.postings.groupBy("vec_id")
        .agg(F.sum(F.bit_count("lists")).alias("n"))
        .toPandas()
        .n
    )
    assert (
        len(replica_counts) == 6000
        and replica_counts.min() == 1
        and 1 < replica_counts.max() <= 4
    )
    exploded_df = index.postings.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(7)))
    )
    list_sizes = (
        exploded_df.where("getbit(lists, bit) = 1")
        .groupBy("tile", "bit")
        .count()
        .toPandas()["count"]
    )
    assert list_sizes.max() < 3 * list_sizes.mean()


def test_graph_search_finds_nearest_centroids():
    unit_vectors = make_clustered_vectors(8000)
    graph = CentroidGraph.fit(unit_vectors, 700)
    nearest = (unit_vectors[:500] @ graph.centroids.T).argmax(axis=1)
    assert (graph.search(unit_vectors[:500], 16)[0][:, 0] == nearest).mean() > 0.97
    assert sorted(graph.search(unit_vectors[:1], 1000)[0][0]) == list(range(700))


def test_search_handles_invalid_vectors_duplicates_and_ties(spark):
    valid = {0: [1, 0], 7: [2, 0], 3: [4, 0], 9: [0, -1]}
    invalid = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 0, 0]]
    ids = [*valid, 7, 0, None, *range(50, 57)]
    vectors_df = make_vectors_df(
        spark, ids, [*valid.values(), [2, 0], [1, 0], [1, 0], *invalid]
    )
    neighbours_df = (
        VectorIndex.build(vectors_df).search(vectors_df).drop("sampled_recall")
    )
    assert_same_rows(
        collect_sorted_rows(neighbours_df),
        brute_force_neighbours(list(valid), np.array([*valid.values()]), 5),
    )


@pytest.mark.parametrize("ids", [[], [0], [1, 2]])
def test_search_returns_no_rows_without_candidates_or_queries(spark, ids):
    vectors_df = make_vectors_df(spark, ids, [[1, 2]] * len(ids))
    assert (
        VectorIndex.build(vectors_df).search(vectors_df.where("vec_id = 0")).collect()
        == []
    )
