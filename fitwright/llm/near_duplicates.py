"""Near-duplicate document detection with MinHash LSH.

1. Documents with identical shingle sets are linked up front, and only one is processed further.
2. LSH banding assigns each set to buckets. Buckets with the same first member form a *group*, so
   a near-duplicate pair is compared once rather than once per band.
3. Groups are hash-partitioned into blocks of bounded size. Each task compares a block by signature
   and then by full shingle set, and returns a spanning forest instead of all matching pairs.
4. In multi-block groups, members that are still disconnected are compared across blocks. This
   skips pairs within the group's largest component, and sets with too many unique shingles.

The cost therefore stays linear for large numbers of near-duplicates or of documents that share a
passage, and a candidate pair is skipped only if it cannot affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.components import connected_components
from fitwright.llm.joins import (
    skew_aware_join,
    materialize_and_coalesce,
    broadcast_if_small,
    exclude_doc_ids,
)
from fitwright.llm.minhash import SIGNATURE_DTYPE, MinHash
from fitwright.llm.texts import map_chunks, sanitized_text
from fitwright.operators.batches import map_runs, to_lists

BLOCK_SHINGLES = 2**20

# Fixed cost added to each set's shingle count when sizing blocks. Bounds the sets per block.
_SET_OVERHEAD = 512


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts without words are never linked. Rows with a null id are never linked either, and are kept
    with a null component. Rows that share an id count as one document with the edges of all their
    texts. ``block_shingles`` bounds memory per task and does not affect the result.
    """
    sketches = materialize_and_coalesce(_compute_sketches(docs, minhash))
    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    with_min_id = skew_aware_join(
        eligible, _find_shared_keys(eligible, "digest", "doc_id"), "digest", "left"
    )
    is_duplicate = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))

    members = materialize_and_coalesce(
        _group_members(with_min_id.filter(~is_duplicate))
    )
    sets = materialize_and_coalesce(_compute_shingle_sets(docs, members, minhash))
    block_counts = members.groupBy("group").agg(
        _n_blocks(F.lit(True), block_shingles).alias("n_blocks")
    )
    members = skew_aware_join(
        members, block_counts.filter(F.col("n_blocks") > 1), "group", "left"
    )

    duplicate_edges = with_min_id.filter(is_duplicate).select("doc_id", "first")
    roots = connected_components(
        _link_tiles(_assign_initial_blocks(members), sets, minhash).union(
            duplicate_edges
        )
    )
    multi_block_members = materialize_and_coalesce(
        members.filter(F.col("n_blocks").isNotNull())
    )
    if multi_block_members.count():
        assignments = _assign_block_pairs(
            _filter_candidate_members(multi_block_members, sets, minhash),
            roots,
            block_shingles,
        )
        cross_block_edges = materialize_and_coalesce(
            _link_tiles(assignments, sets, minhash)
        )
        if cross_block_edges.count():
            roots = connected_components(roots.union(cross_block_edges))

    with_roots = skew_aware_join(
        sketches, roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return with_roots.select(
        "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each component.

    If a kept id has multiple rows, one whose text sorts first is retained. All rows with a null id
    are retained.
    """
    results = find_near_duplicates(docs, minhash).filter(F.col("doc_id").isNotNull())
    id_counts = results.groupBy("doc_id", "kept").count()
    excluded_ids = materialize_and_coalesce(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = exclude_doc_ids(docs, excluded_ids)
    repeated_ids = excluded_ids.filter("kept").select("doc_id")
    if not repeated_ids.count():
        return unique_docs
    repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), sanitized_text()).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_chunk(doc_ids: pa.Array, texts: pa.Array) -> dict:
        sets = minhash.shingle_sets(texts)
        return {
            "doc_id": doc_ids,
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": to_lists(minhash.buckets(minhash.signatures(sets))),
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_chunks(docs, sanitized_text(), sketch_chunk, schema)


def _compute_shingle_sets(
    docs: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute full shingle sets for the few candidate documents to avoid storing them for all."""

    def shingle_chunk(_: pa.Array, texts: pa.Array) -> dict:
        sets = minhash.shingle_sets(texts)
        return {
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": [
                signature.tobytes() for signature in minhash.signatures(sets)
            ],
            "shingles": pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            ),
        }

    ids = broadcast_if_small(members.select("doc_id").distinct())
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").distinct()
    schema = "digest binary, signature binary, shingles array<bigint>"
    return map_chunks(texts, sanitized_text(), shingle_chunk, schema)


def _find_shared_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return keys with multiple distinct values, along with the minimum value as ``first``."""
    ranges = df.groupBy(key_col).agg(
        F.min(value_col).alias("first"), F.max(value_col).alias("last")
    )
    return ranges.filter(F.col("first") < F.col("last")).drop("last")


def _group_members(sketches: DataFrame) -> DataFrame:
    member_cols = ["doc_id", "digest", "n_shingles"]
    banded = sketches.select(
        *member_cols,
        _digest_sort_key().alias("rank"),
        F.explode("buckets").alias("bucket")
    )
    collisions = skew_aware_join(
        banded, _find_shared_keys(banded, "bucket", "rank"), "bucket"
    )
    return collisions.select(F.col("first").alias("group"), *member_cols).distinct()


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, replicating the first member to every block."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    all_blocks = F.sequence(F.lit(0), n_blocks - 1)
    hashed_block = F.array(_hash_block_id(n_blocks))
    blocks = F.when(_digest_sort_key() == F.col("group"), all_blocks).otherwise(
        hashed_block
    )
    assignments = members.withColumn("block", F.explode(blocks))
    return assignments.select(F.xxhash64("group", "block"), "doc_id", "digest")


def _filter_candidate_members(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with all others combined to reach the threshold."""
    member_sets = sets.join(
        broadcast_if_small(members.select("digest").distinct()), "digest"
    )
    exploded = member_sets.select(
        _digest_sort_key().alias("rank"), F.explode("shingles").alias("shingle")
    )
    shingle_counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("rank").alias("rank")
    )
    unique_counts = (
        shingle_counts.filter(F.col("n") == 1)
        .groupBy("rank")
        .agg(F.count("*").alias("n_own"))
    )
    with_counts = members.join(
        broadcast_if_small(unique_counts), _digest_sort_key() == F.col("rank"), "left"
    )
    size = F.col("n_shingles")
    is_candidate = 100 * (size - F.zeroifnull("n_own")) >= minhash.percent * size
    return with_counts.filter(is_candidate).select(*members.columns)


def _assign_block_pairs(
    members: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign members to tiles covering all pairs in a group, except within its largest component."""
    with_roots = members.join(
        broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
    )
    with_roots = materialize_and_coalesce(
        with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    )
    component_sizes = with_roots.groupBy("group", "root").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    with_roots = skew_aware_join(with_roots, largest, "group")

    outside_largest = F.col("root") != F.col("largest")
    n_outside_blocks = F.col("n_loose")
    n_largest_blocks = F.col("n_rest")
    block_counts = with_roots.groupBy("group").agg(
        _n_blocks(outside_largest, block_shingles).alias("n_loose"),
        _n_blocks(~outside_largest, block_shingles).alias("n_rest"),
    )
    block = F.when(outside_largest, _hash_block_id(n_outside_blocks)).otherwise(
        n_outside_blocks + _hash_block_id(n_largest_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        n_outside_blocks + F.when(outside_largest, n_largest_blocks).otherwise(0) - 1,
    )
    assignments = skew_aware_join(
        with_roots, block_counts.filter(n_outside_blocks > 0), "group"
    )
    assignments = assignments.withColumn("partner", F.explode(paired_blocks))
    tile = F.xxhash64("group", F.least(block, "partner"), F.greatest(block, "partner"))
    return assignments.select(tile, "root", "digest")


def _link_tiles(assignments: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute spanning forest edges within each tile from (tile, node, digest) assignments."""

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        _, nodes, signatures, shingles = zip(*rows, strict=True)
        matrix = np.frombuffer(b"".join(signatures), SIGNATURE_DTYPE).reshape(
            len(nodes), -1
        )
        return minhash.spanning_links(np.array(nodes), matrix, shingles)

    assigned_sets = sets.join(
        broadcast_if_small(assignments.toDF("tile", "node", "digest")), "digest"
    )
    tiles = assigned_sets.select("tile", "node", "signature", "shingles").repartition(
        "tile"
    )
    schema = "tile bigint, node bigint, root bigint"
    return map_runs(tiles.sortWithinPartitions("tile"), find_edges, schema).drop("tile")


def _digest_sort_key() -> Column:
    return F.xxhash64("digest")


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "digest"), n_blocks)


def _n_blocks(condition: Column, block_shingles: int) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("n_shingles") + _SET_OVERHEAD)) / block_shingles
    )
