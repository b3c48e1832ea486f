"""Shuffle volume tests for context models with many bigrams, using a synthetic vocabulary."""

from pyspark.sql import functions as F

from fitwright.operators.analysis import Analyser
from fitwright.operators.frames import create_local_df
from fitwright.operators.lookup import select_most_frequent
from fitwright.operators.word_pairs import context_facts
from fitwright.sources.tables import SCHEMAS
from tests.support import collect_sorted_rows, measure_shuffle_bytes

MODEL_COSTS_SCHEMA = "piece string, fact string, cost bigint"


def decode_best_paths(spark, costs_df, tags, texts):
    tags = create_local_df(spark, tags, "piece string, tag string")
    analyser = Analyser(pairs=None, context=costs_df, names=None, tags=tags)
    paths_df = analyser.analyse(
        create_local_df(spark, texts, SCHEMAS["unspaced_sentences"]), kinds=()
    )
    return collect_sorted_rows(
        paths_df.select("sentence_id", "words", "tags", "cost_micros")
    )


def test_select_most_frequent_does_not_shuffle_lookup_table(spark):
    lookup_df = spark.range(100_000).selectExpr(
        "string(id) as piece", "md5(string(id)) as facts"
    )
    keys_df = spark.range(1000).selectExpr("string(id % 10 - 1) as piece")
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(select_most_frequent(lookup_df, keys_df, "piece")),
    )
    assert rows == collect_sorted_rows(lookup_df.where("int(piece) < 9"))
    assert shuffle_bytes < 100_000


def test_only_entity_bigrams_are_shuffled_for_aggregation(spark):
    words_df = spark.range(300, numPartitions=2).selectExpr(
        "md5(string(id)) as word", "id + 1 freq"
    )
    previous_words_df = words_df.selectExpr("word as previous", "'' as previous_kind")
    non_entity_bigrams_df = previous_words_df.crossJoin(
        F.broadcast(words_df.selectExpr("word", "'' as kind", "freq as n"))
    )
    entity_bigrams = [
        ("to", "", "aville", "place", 1),
        ("to", "", "bville", "place", 2),
        ("to", "", "abank", "organization", 3),
        ("aville", "place", ".", "", 1),
        ("bville", "place", ".", "", 2),
        ("abank", "organization", ".", "", 3),
    ]
    schema = "previous string, previous_kind string, word string, kind string, n bigint"
    bigrams_df = non_entity_bigrams_df.union(
        create_local_df(spark, entity_bigrams, schema)
    )
    costs_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: context_facts(bigrams_df, words_df)
    )
    transitions = costs_df.where("fact like 'pair:%'").toPandas()
    assert len(transitions) == 300**2 + 4
    for word in ("to", "."):
        first_type_cost, second_type_cost = transitions.cost[transitions.piece == word]
        assert first_type_cost == second_type_cost
    assert shuffle_bytes < 500_000


def test_non_entity_bigrams_are_not_shuffled_during_decoding(spark):
    base_costs_df = create_local_df(
        spark, [("", "alone:", 50), ("ab", "pair:1::", 7)], MODEL_COSTS_SCHEMA
    )
    bigram_costs_df = spark.range(100_000).selectExpr(
        "md5(string(id))", "'pair:16::'", "id"
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: decode_best_paths(
            spark, base_costs_df.union(bigram_costs_df), [("a", "noun")], [(1, "ab")]
        ),
    )
    assert rows == [(1, ["a", "b"], ["noun", "other"], 57)]
    assert shuffle_bytes < 200_000


def test_substring_matching_unigram_and_multiple_bigrams_retains_all_costs(
    spark, either_way
):
    costs = [(word, "alone:", 100) for word in ["", "ab", "bc", "abc"]]
    costs += [("abc", "pair:1::", 1), ("abc", "pair:2::", 2), ("ab", "pair:1::", 500)]
    costs += [("xa", "pair:1::", 10), ("yab", "pair:1::", 20), ("abc", "pair:0::", 30)]
    tags = [("abc", "noun"), ("ab", "verb"), ("xa", "noun"), (None, "noun")]
    texts = [
        (1, "xabc"),
        (1, "xabc"),
        (2, "yabc"),
        (3, ""),
        (4, None),
        (None, "abcabc"),
    ]
    assert decode_best_paths(
        spark, create_local_df(spark, costs, MODEL_COSTS_SCHEMA), tags, texts
    ) == [
        (1, ["x", "a", "bc"], ["other", "other", "other"], 111),
        (2, ["y", "ab", "c"], ["other", "verb", "other"], 122),
        (None, ["abc", "abc"], ["noun", "noun"], 130),
    ]
