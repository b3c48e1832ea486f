"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Follows Chen et al., "SPANN" (2021). Only the centroids and their graph are held in memory.
Vectors near a cluster boundary are replicated to several lists. A query probes the lists whose
centroid distance is within a ratio of the nearest centroid's, calibrated by measuring recall.

Neighbouring lists are grouped into a *tile*, which stores each vector once with a bitmask of the
lists it belongs to.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.draws import draw
from fitwright.llm.centroid_graph import CentroidGraph
from fitwright.llm.joins import broadcast_if_small
from fitwright.llm.texts import cache_per_worker
from fitwright.operators.batches import to_matrix
from fitwright.operators.cosines import row_slices, to_unit_vectors
from fitwright.operators.frames import create_local_df
from fitwright.operators.ranking import top_k_per_group
from fitwright.storage import materialize

log = logging.getLogger(__name__)

_LISTS_PER_TILE = 8
_MIN_PROBES = 4
_INITIAL_BEAM_WIDTH = 16
_MIN_DISTANCE = 1e-6
_ROUNDING_ERROR = 1e-12
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Returns the candidate list ids for each vector and a mask of the selected ones.
ListSelector = Callable[[CentroidGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``vectors`` with their ``postings`` and centroid ``graph`` (both None if empty)."""

    vectors: DataFrame
    dimension: int
    graph: Callable[[], CentroidGraph] | None = None
    postings: DataFrame | None = None

    @classmethod
    def build(
        cls,
        df: DataFrame,
        list_size: int = 64,
        max_replicas: int = 8,
        boundary_ratio: float = 1.2,
        max_sample: int = 100_000,
    ) -> Self:
        """Index every valid ``embedding`` by its ``vec_id``.

        Centroids are fitted on at most ``max_sample`` vectors and capped at a quarter of the sample
        size; beyond that, lists grow past ``list_size`` and are searched in blocks. Rows are
        dropped if the id is null, or if the vector is null, is zero, differs from the most common
        length, or contains a null or non-finite value.
        """
        length_counts = (
            _filter_valid_vectors(df)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimension, n_vectors = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        vectors = _filter_valid_vectors(df).where(F.size("embedding") == dimension)
        if not n_vectors:
            return cls(vectors, dimension)

        units = np.unique(
            to_unit_vectors(
                _sample_vectors(vectors, n_vectors, max_sample)["embedding"]
            ),
            axis=0,
        )
        n_lists = max(min(n_vectors // list_size, len(units) // 4), 1)
        graph_fields = vars(CentroidGraph.fit(units, n_lists))
        graph = cache_per_worker(
            df.sparkSession, lambda fields: CentroidGraph(**fields), graph_fields
        )
        selector = partial(
            _assign_posting_lists,
            max_replicas=max_replicas,
            boundary_ratio=boundary_ratio,
        )
        return cls(
            vectors,
            dimension,
            graph,
            materialize(_route_to_tiles(vectors, graph, selector)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        target_recall: float = 0.97,
        max_calibration_queries: int = 256,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as
        ``score``. Ties go to the smaller id, and a query never matches its own id. Duplicate ids
        keep only their best score. Invalid queries produce no rows. ``sampled_recall`` is the
        recall against brute force on the queries used to calibrate the distance ratio.
        """
        valid_queries = _filter_valid_vectors(queries).where(
            F.size("embedding") == self.dimension
        )
        queries = materialize(valid_queries.distinct())
        if self.graph is None or not (n_queries := queries.count()):
            pairs = create_local_df(queries.sparkSession, [], _PAIR_SCHEMA)
            recall = 1.0
        else:
            sample = _sample_vectors(queries, n_queries, max_calibration_queries)
            selector, recall = self._calibrate(sample, k, target_recall)
            probes = materialize(_route_to_tiles(queries, self.graph, selector))
            pairs = _search_tiles(probes, self.postings, k, block_rows)
        return _rank_neighbours(pairs, k).withColumn("sampled_recall", F.lit(recall))

    def _calibrate(
        self, sample: pa.Table, k: int, target_recall: float
    ) -> tuple[ListSelector, float]:
        """Find the smallest beam width and distance ratio that reach ``target_recall``."""

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _top_k_candidates(sample, batch, k)
                for batch in batches
                if batch.num_rows
            )

        ground_truth = _rank_neighbours(
            self.vectors.mapInArrow(brute_force, _PAIR_SCHEMA), k
        )
        true_postings = self.postings.join(F.broadcast(ground_truth), "vec_id")
        true_postings = (
            true_postings.select("query_id", "rank", "tile", "lists")
            .distinct()
            .toPandas()
        )
        row_by_id = {
            vec_id: row for row, vec_id in enumerate(sample["vec_id"].to_pylist())
        }
        query_rows = true_postings["query_id"].map(row_by_id)
        graph, units, width = (
            self.graph(),
            to_unit_vectors(sample["embedding"]),
            _INITIAL_BEAM_WIDTH,
        )
        if true_postings.empty:
            return partial(_select_probe_lists, width=width, ratio=1.0), 1.0
        while True:
            list_ids, ratios = (
                array[query_rows] for array in _distance_ratios(graph, units, width)
            )
            tiles, bits = np.divmod(list_ids, _LISTS_PER_TILE)
            is_hit = (tiles == true_postings[["tile"]].values) & (
                true_postings[["lists"]].values >> bits & 1 > 0
            )
            true_postings["ratio"] = np.where(is_hit, ratios, np.inf).min(axis=1)
            min_ratios = (
                true_postings.groupby(["query_id", "rank"])["ratio"].min().to_numpy()
            )
            if np.isfinite(min_ratios).mean() >= (
                1 + target_recall
            ) / 2 or width >= len(graph.centroids):
                break
            width *= 2
        ratio = float(np.quantile(min_ratios, target_recall, method="higher"))
        recall = float((min_ratios <= ratio).mean())
        log.info(
            "Search width %d and distance ratio %.3f give recall %.3f",
            width,
            ratio,
            recall,
        )
        return partial(_select_probe_lists, width=width, ratio=ratio), recall


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("bigint"), "embedding")


def _sample_vectors(vectors: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Sample between 1 and ``max_rows`` rows by id hash, filtering before collecting them."""
    sample_key = draw(F.col("vec_id"))
    threshold = F.greatest(
        F.lit(max_rows / n_rows), vectors.agg(F.min(sample_key)).scalar()
    )
    return (
        vectors.where(sample_key <= threshold)
        .orderBy(sample_key, *vectors.columns)
        .limit(max_rows)
        .toArrow()
    )


def _assign_posting_lists(
    graph: CentroidGraph, units: np.ndarray, max_replicas: int, boundary_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each vector to lists within ``boundary_ratio`` of its nearest centroid's distance.

    A list is pruned if its centroid is closer to an already selected centroid than to the vector.
    """
    list_ids, distances = graph.search(units, 2 * max_replicas)
    selected = distances <= boundary_ratio * distances[:, :1]
    for rows in row_slices(len(units), list_ids.shape[1] * units.shape[1]):
        centroids = graph.centroids[list_ids[rows]]
        mask = selected[rows]
        is_occluded = (
            1 - centroids @ centroids.transpose(0, 2, 1) < distances[rows, :, None]
        )
        for i in range(1, list_ids.shape[1]):
            under_limit = mask[:, :i].sum(axis=1) < max_replicas
            mask[:, i] &= under_limit & ~(mask[:, :i] & is_occluded[:, i, :i]).any(
                axis=1
            )
    return list_ids, selected


def _distance_ratios(
    graph: CentroidGraph, units: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    list_ids, distances = graph.search(units, width)
    ratios = distances / distances[:, :1].clip(_MIN_DISTANCE)
    ratios[:, :_MIN_PROBES] = 1
    return list_ids, ratios.clip(1)


def _select_probe_lists(
    graph: CentroidGraph, units: np.ndarray, width: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    list_ids, ratios = _distance_ratios(graph, units, width)
    return list_ids, ratios <= ratio


def _route_to_tiles(
    vectors: DataFrame, graph: Callable[[], CentroidGraph], selector: ListSelector
) -> DataFrame:
    """Emit one row per vector and selected ``tile``, with its selected ``lists`` as a bitmask."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_lists = len(graph().centroids)
        for batch in batches:
            for rows in row_slices(batch.num_rows, n_lists):
                list_ids, selected = selector(
                    graph(), to_unit_vectors(batch[rows]["embedding"])
                )
                tiles, bits = np.divmod(list_ids[selected], _LISTS_PER_TILE)
                keys, inverse = np.unique(
                    np.nonzero(selected)[0] * n_lists + tiles, return_inverse=True
                )
                routed = (
                    batch[rows]
                    .take(keys // n_lists)
                    .append_column("tile", keys % n_lists)
                )
                yield routed.append_column(
                    "lists", np.bincount(inverse, 1 << bits).astype(np.int64)
                )

    return vectors.mapInArrow(
        route_partition, f"{vectors.schema.toDDL()}, tile bigint, lists bigint"
    )


def _search_tiles(
    probes: DataFrame, postings: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Search each tile, salting both sides of large tiles and cogrouping every pair of blocks."""

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("tile").agg(
            F.ceil(F.count("*") / block_rows).alias(count_col)
        )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))

    def search_block_pair(probe_block: pa.Table, posting_block: pa.Table) -> pa.Table:
        list_pairs = (
            [
                side.filter(side["lists"].to_numpy() >> bit & 1 > 0)
                for side in (probe_block, posting_block)
            ]
            for bit in range(_LISTS_PER_TILE)
        )
        candidates = pa.Table.from_batches(
            [_top_k_candidates(*pair, k) for pair in list_pairs]
        )
        return pa.table(
            _top_k_per_query(*(column.to_numpy() for column in candidates.columns), k)
        )

    # Identical vectors tie for every query, so only their k + 1 smallest ids can be in the results.
    postings = top_k_per_group(
        postings.distinct(), ["tile", "embedding"], [F.col("vec_id")], k + 1
    )
    postings = materialize(postings.drop("rank"))
    block_counts = broadcast_if_small(
        count_blocks(probes, "n_asking").join(
            count_blocks(postings, "n_stored"), "tile"
        )
    )
    probe_df = probes.join(block_counts, "tile")
    posting_df = postings.join(block_counts, "tile")
    probe_df = probe_df.withColumns(
        {"a": hash_to_block("n_asking"), "b": explode_blocks("n_stored")}
    )
    posting_df = posting_df.withColumns(
        {"a": explode_blocks("n_asking"), "b": hash_to_block("n_stored")}
    )
    cogrouped = probe_df.groupBy("tile", "a", "b").cogroup(
        posting_df.groupBy("tile", "a", "b")
    )
    return cogrouped.applyInArrow(search_block_pair, _PAIR_SCHEMA)


def _top_k_candidates(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` candidates for each query.

    A matrix product selects a shortlist, which is then rescored pair by pair so that a pair gets
    exactly the same score in every list it appears in.
    """
    results = [
        _top_k_per_query(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), k)
    ]
    if queries.num_rows and candidates.num_rows:
        query_ids, ids = (side["vec_id"].to_numpy() for side in (queries, candidates))
        left, right = (
            to_matrix(side["embedding"]).astype(float) for side in (queries, candidates)
        )
        left_norms = np.linalg.norm(left, axis=1)
        right_norms = np.linalg.norm(right, axis=1)
        shortlist_size = min(k + len(ids) - len(np.unique(ids)), len(ids))
        for rows in row_slices(len(left), right.size // 4 + 1):
            approx_scores = left[rows] @ right.T / right_norms / left_norms[rows, None]
            approx_scores[query_ids[rows, None] == ids] = -np.inf
            threshold = (
                np.partition(approx_scores, -shortlist_size)[:, [-shortlist_size]]
                - _ROUNDING_ERROR
            )
            left_idx, right_idx = np.nonzero(approx_scores > threshold)
            left_idx += rows.start
            scores = (left[left_idx] * right[right_idx]).sum(axis=1) / (
                left_norms[left_idx] * right_norms[right_idx]
            )
            results.append(
                _top_k_per_query(query_ids[left_idx], ids[right_idx], scores, k)
            )
    return pa.concat_batches(results)


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    pair_order = np.lexsort((-scores, ids, query_ids))
    is_new_pair = (np.diff(query_ids[pair_order]) != 0) | (
        np.diff(ids[pair_order]) != 0
    )
    unique_idx = np.concatenate([pair_order[:1], pair_order[1:][is_new_pair]])
    order = unique_idx[np.lexsort((-scores[unique_idx], query_ids[unique_idx]))]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[top_idx],
            "vec_id": ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    unique_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k_per_group(
        unique_pairs, ["query_id"], [F.desc("score"), F.col("vec_id")], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
