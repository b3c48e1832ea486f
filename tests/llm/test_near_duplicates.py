"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fitwright.llm import queries, queries_sql
from fitwright.llm.components import connected_components
from fitwright.llm.joins import skew_aware_join
from fitwright.llm.minhash import MinHash
from fitwright.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, simulate_executor_loss, settings


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_clusters(rows, size):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = reference_connected_components(dict(rows), edges)
    return Counter(
        (doc_id, len(ngrams), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, ngrams in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build variants above and below the threshold, a chain, a shared passage and duplicates."""
    rng = random.Random(0)
    base_words = prose(1).split()
    chain_words = prose(2, 400).split()
    texts = []
    for variant in range(150):
        edit_positions = rng.sample(range(len(base_words)), rng.randint(1, 5))
        texts.append(
            " ".join(
                f"new{variant % 40}" if i in edit_positions else w
                for i, w in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose(3, 90)} {prose(100 + n, 6 + n // 2)}" for n in range(80)]
    texts += [prose(4), prose(4).upper(), prose(4).replace(" ", "\t ")] * 30
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    rng.shuffle(texts)
    return make_edge_case_rows(
        [*texts, prose(5, 60_000), prose(5, 50_000), prose(5, 30_000)]
    )


@pytest.mark.parametrize(("size", "block_shingles"), [(5, BLOCK_SHINGLES), (4, 6000)])
def test_components_match_brute_force(spark, size, block_shingles):
    rows = make_near_duplicate_corpus()
    result = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)),
        MinHash(size),
        block_shingles,
    )
    simulate_executor_loss(spark)
    assert Counter(map(tuple, result.collect())) == brute_force_clusters(rows, size)


def test_keeps_one_row_per_cluster_without_broadcast(spark, no_broadcast):
    rows = [
        (5, prose(1)),
        (3, prose(1) + " more"),
        (3, prose(1) + " more"),
        (4, prose(2)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (7, ""), (8, None), (None, prose(1))])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [3, 4, 7, 8, None]
    )


def test_skew_aware_join_spreads_hot_key_across_partitions_without_aqe(
    spark, no_broadcast
):
    df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as group"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_aware_join(
            df, df.groupBy("group").agg(F.count("*").alias("size")), "group"
        )
        by_partition = joined.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("size") == 8000)
        )
        hot_key_counts = [count for _, count in by_partition.collect()]
    assert sum(hot_key_counts) == 8000 and max(hot_key_counts) <= 4000


def test_star_graph_forms_one_component_without_broadcast(spark, no_broadcast):
    edges = spark.range(0, 3000, numPartitions=8).selectExpr("id", "1500L as hub")
    assert sorted(connected_components(edges).collect()) == [
        (n, 0) for n in range(1, 3000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_sql(spark, medium_tables):
    report = queries.near_duplicate_components(spark, medium_tables)
    assert_matches_sql(report, queries_sql.NEAR_DUPLICATE_COMPONENTS, medium_tables)


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    roots = reference_connected_components(range(1000), edges)
    result = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert sorted(result.collect()) == [
        (node, root) for node, root in roots.items() if node != root
    ]
