"""Nearest neighbours by cosine similarity.

An item is a row with a unique ``id`` of any orderable type and a ``vector``. Results have a
1-based ``rank`` and a ``similarity``, with ties broken by the lower id.

All work is done in *tiles*: bounded sets of queries and candidates that one task compares by
matrix multiplication, emitting at most ``k`` rows per query.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fitwright.functions.arrays import dot, array_literal
from fitwright.functions.numbers import is_finite
from fitwright.operators.batches import to_lists
from fitwright.operators.cosines import row_cosines, row_slices, to_unit_vectors
from fitwright.operators.frames import create_local_df
from fitwright.operators.lookup import lookup_join
from fitwright.operators.ranking import top_k_per_group
from fitwright.operators.sampling import sample_exactly
from fitwright.session import tasks_for
from fitwright.storage import materialize

TILE_MEMBERS = 32_768
TILE_QUERIES = (1024, 32_768)
BUCKET_MEMBERS = 64

_BUCKETED_ROWS_PER_TASK = (2048, 1_000_000)
_INITIAL_HASH_TABLES = 4
_TABLE_GROWTH_FACTOR = 1.4
_BUCKET_SKEW_FACTOR = 1.5
_CELLS_PER_PROJECTION = 256
_CALIBRATION_QUERIES = 128

# Matrix products may differ from the final, row-wise similarity by floating-point error.
_EPSILON = 1e-9


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check that a vector has exactly ``width`` finite elements that are not all 0."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & is_finite(x))
    return (
        (F.array_size(vector) == width)
        & all_finite
        & F.exists(vector, lambda x: x != 0)
    )


def find_nearest_neighbours(items: DataFrame, query_id: object, k: int) -> DataFrame:
    """Return one item's ``k`` nearest neighbours in a single scan, or no rows for an unknown id."""
    query = items.filter(items.id == F.lit(query_id)).first()
    if query is None:
        return items.limit(0).selectExpr("0 as rank", "id", "0D as similarity")
    dot_product = dot(items.vector, array_literal(query.vector, "array<double>"))
    norm_product = F.sqrt(
        dot(items.vector, items.vector) * math.sumprod(query.vector, query.vector)
    )
    cosine = F.least(F.greatest(dot_product / norm_product, F.lit(-1.0)), F.lit(1.0))
    candidates = items.filter(items.id != F.lit(query_id))
    order_by = [F.desc("similarity"), F.col("id")]
    top_k = (
        candidates.select("id", cosine.alias("similarity")).orderBy(*order_by).limit(k)
    )
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def exact_neighbours(items: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each ``id`` as ``neighbour``, or all if fewer.

    In a hundred dimensions, exact bounds prune very few pairs, so this uses blocked matrix
    multiplication at quadratic cost. See :func:`approximate_neighbours` for large tables.
    """
    items = materialize(items.select("id", "vector"))
    n_items = items.count()
    return _exact_search(items, n_items, items, n_items, k)


@dataclass(frozen=True)
class NeighbourGraph:
    """Edges in the schema of :func:`exact_neighbours`, and the number of comparisons made."""

    edges: DataFrame
    n_comparisons: int


def approximate_neighbours(
    items: DataFrame, k: int, tolerance: float
) -> NeighbourGraph:
    """Find every item's approximate ``k`` nearest neighbours by comparing within small buckets.

    Each round buckets the items by new random projections (LSH) and by their current neighbours,
    so that neighbours of neighbours are compared. Iteration stops once the mean similarity of a
    sample is confidently within ``tolerance`` of its exact value. The result depends only on the
    ids and vectors, not on partitioning.
    """
    items = materialize(items.select("id", "vector"))
    n_items = items.count()
    bucket_size = max(BUCKET_MEMBERS, 6 * k)
    sample = materialize(
        sample_exactly(items, "id", _CALIBRATION_QUERIES, n_items or 1, seed=2)
    )
    exact_edges = materialize(
        _exact_search(sample, _CALIBRATION_QUERIES, items, n_items, k)
    )
    n_comparisons = min(_CALIBRATION_QUERIES, n_items) * n_items

    edges = _best(create_local_df(items.sparkSession, [], _neighbour_schema(items)), k)
    # Hash ids into evenly sized buckets to give every item enough initial neighbours.
    initial_bucket = F.pmod(F.xxhash64("id"), max(n_items // bucket_size, 1))
    groups = items.select(
        "id", F.array(initial_bucket).alias("groups"), F.lit(-1.0).alias("floor")
    )
    for iteration in count():
        n_tables = math.ceil(_INITIAL_HASH_TABLES * _TABLE_GROWTH_FACTOR**iteration)
        lsh_buckets = _projection_buckets(n_items / bucket_size, n_tables, iteration)
        bucketed_items = items.join(groups.hint("merge"), "id").withColumn(
            "projected", lsh_buckets
        )
        new_edges, n_compared = _search_buckets(
            materialize(bucketed_items), bucket_size, k
        )
        edges = materialize(_best(edges.drop("rank").union(new_edges).distinct(), k))
        n_comparisons += n_compared
        if _estimate_loss_upper_bound(edges, exact_edges) <= tolerance:
            return NeighbourGraph(edges, n_comparisons)
        neighbour_buckets = F.array_append(
            F.collect_list(F.xxhash64("neighbour")), F.xxhash64("id")
        )
        groups = edges.groupBy("id").agg(
            neighbour_buckets.alias("groups"),
            F.when(F.count("*") == k, F.min("similarity"))
            .otherwise(-1.0)
            .alias("floor"),
        )


def _exact_search(
    queries: DataFrame, n_queries: int, items: DataFrame, n_items: int, k: int
) -> DataFrame:
    """Search a grid of tiles, with queries partitioned by grid row and candidates by column."""
    n_blocks = {
        "row": tasks_for(items.sparkSession, n_queries, *TILE_QUERIES),
        "column": max(math.ceil(n_items / TILE_MEMBERS), 1),
    }

    def group_by_tile(
        df: DataFrame, partition_axis: str, replicate_axis: str
    ) -> GroupedData:
        n_tasks = tasks_for(items.sparkSession, math.prod(n_blocks.values()), 1, 16)
        all_blocks = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[replicate_axis] - 1))
        )
        return (
            # Both sides share lineage, so Spark needs new aliases to disambiguate their columns.
            df.selectExpr("id as id", "vector as vector", "-1D as floor")
            .withColumn(partition_axis, F.pmod(F.hash("id"), n_blocks[partition_axis]))
            .withColumn(replicate_axis, all_blocks)
            .repartition(n_tasks, *n_blocks)
            .groupBy(*n_blocks)
        )

    # Among duplicate vectors, only those with the k + 1 lowest ids can be selected as neighbours.
    candidates = top_k_per_group(items, ["vector"], [F.col("id")], k + 1)
    tiles = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    return _best(
        tiles.applyInArrow(
            lambda a, b: _search_tile(a, b, k), _neighbour_schema(items)
        ),
        k,
    )


def _projection_buckets(n_buckets: float, n_tables: int, seed: int) -> Column:
    """Assign ``vector`` to one bucket per hash table, based on its closest random directions."""
    n_projections = max(math.ceil(math.log(n_buckets + 1, _CELLS_PER_PROJECTION)), 1)
    n_cells = max(round(n_buckets ** (1 / n_projections)), 1)

    @F.arrow_udf("array<bigint>")
    def project(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(vectors)
        rng = np.random.default_rng(seed)
        buckets = np.tile(rng.integers(2**61, 2**62, n_tables), (len(unit_vectors), 1))
        for table_idx, projection_idx in np.ndindex(n_tables, n_projections):
            directions = rng.normal(size=(unit_vectors.shape[1], n_cells))
            cells = (
                unit_vectors @ (directions / np.linalg.norm(directions, axis=0))
            ).argmax(axis=1)
            buckets[:, table_idx] += cells * n_cells**projection_idx
        return to_lists(buckets)

    return project("vector")


def _search_buckets(
    bucketed_items: DataFrame, bucket_size: int, k: int
) -> tuple[DataFrame, int]:
    """Search each bucket, splitting oversized ones. Return the edges and the comparison count."""
    bucket = F.explode(F.concat("groups", "projected")).alias("bucket")
    # The projections change every round, so oversized buckets are split differently each time.
    exploded_df = bucketed_items.select(
        "id", "vector", "floor", F.xxhash64("id", "projected").alias("lot"), bucket
    )
    size = F.col("count")
    n_splits = F.greatest(F.floor(size / bucket_size / _BUCKET_SKEW_FACTOR), F.lit(1))
    bucket_stats = materialize(
        exploded_df.groupBy("bucket").count().withColumn("n_parts", n_splits)
    )
    n_rows, n_pairs = bucket_stats.agg(
        F.sum(size), F.sum(size * (size - 1) / n_splits)
    ).first()

    tiled_df = lookup_join(
        exploded_df, bucket_stats.filter("n_parts > 1").drop("count"), ["bucket"]
    )
    salt = F.pmod(F.xxhash64("lot", "bucket"), F.coalesce("n_parts", F.lit(1)))
    tiled_df = tiled_df.select(
        F.xxhash64("bucket", salt).alias("tile"), "id", "vector", "floor"
    )
    n_tasks = tasks_for(
        bucketed_items.sparkSession, n_rows or 0, *_BUCKETED_ROWS_PER_TASK
    )
    tiles = tiled_df.repartition(n_tasks, "tile").groupBy("tile")
    edges = tiles.applyInArrow(
        lambda tile: _search_tile(tile, tile, k), _neighbour_schema(bucketed_items)
    )
    return edges, round(n_pairs or 0)


def _estimate_loss_upper_bound(edges: DataFrame, exact_edges: DataFrame) -> float:
    """Return the mean similarity loss against the exact sample, plus three standard errors."""
    approx_edges = edges.select("id", "rank", F.col("similarity").alias("found"))
    losses = approx_edges.join(F.broadcast(exact_edges), ["id", "rank"]).groupBy("id")
    losses = losses.agg(F.avg(F.col("similarity") - F.col("found")).alias("loss"))
    margin = 3 * F.stddev_pop("loss") / F.sqrt(F.count("*"))
    return (
        losses.agg(F.avg("loss") + F.when(F.count("*") > 0, margin)).first()[0] or 0.0
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates with similarity >= ``floor``, excluding itself."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        query_vectors = to_unit_vectors(queries["vector"])
        candidate_vectors = to_unit_vectors(candidates["vector"])
        self_idx = (
            pc.index_in(queries["id"], candidates["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        for chunk in row_slices(len(query_vectors), len(candidate_vectors)):
            scores = query_vectors[chunk] @ candidate_vectors.T
            self_match_rows = np.flatnonzero(self_idx[chunk] >= 0)
            scores[self_match_rows, self_idx[chunk][self_match_rows]] = -np.inf
            threshold = queries["floor"].to_numpy()[chunk]
            if len(candidate_vectors) > k:
                threshold = np.maximum(
                    threshold, np.partition(scores, -k, axis=1)[:, -k]
                )
            query_idx, candidate_idx = np.nonzero(
                scores >= threshold[:, None] - _EPSILON
            )
            query_idx += chunk.start
            similarity = row_cosines(
                query_vectors[query_idx], candidate_vectors[candidate_idx]
            )
            order = np.lexsort((candidate_idx, -similarity, query_idx))
            order = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            matches.append((query_idx[order], candidate_idx[order], similarity[order]))
    query_idx, candidate_idx, similarity = map(
        np.concatenate, zip(*matches, strict=True)
    )
    edges = queries.select(["id"]).take(query_idx)
    edges = edges.append_column("neighbour", candidates["id"].take(candidate_idx))
    return edges.append_column("similarity", pa.array(similarity))


def _best(edges: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        edges, ["id"], [F.desc("similarity"), F.col("neighbour")], k
    )
    return ranked.select("id", "rank", "neighbour", "similarity")


def _neighbour_schema(items: DataFrame) -> str:
    id_type = items.schema["id"].dataType.simpleString()
    return f"id {id_type}, neighbour {id_type}, similarity double"
