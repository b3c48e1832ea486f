"""Tests for word segmentation and named entity tagging, using small synthetic lexicons."""

import math
import random

import pytest

from fitwright.operators.frames import create_local_df
from fitwright.operators.segmentation import Dictionary, segment
from fitwright.plans import sentences as plans
from tests.support import get_physical_plan


def make_sentences_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "sentence_id bigint, text string")


def make_lexicon_df(spark, frequencies):
    return create_local_df(spark, frequencies.items(), "word string, freq bigint")


def make_gazetteer_df(spark, entities):
    return create_local_df(spark, entities, "name string, kind string")


def enumerate_segmentations(text, frequencies):
    """Enumerate all segmentations by brute force as (cost, word lengths, words) tuples."""
    if not text:
        return [(0, [], [])]
    lexicon = {word: freq for word, freq in frequencies.items() if word and freq > 0}
    total = max(sum(lexicon.values()), 1)
    prefix_matches = [
        (w, math.log(total / freq)) for w, freq in lexicon.items() if text.startswith(w)
    ]
    return [
        (
            round(cost * 1e6) + suffix_cost,
            [len(word), *suffix_lengths],
            [word, *suffix_words],
        )
        for word, cost in prefix_matches or [(text[0], math.log(total) + 1)]
        for suffix_cost, suffix_lengths, suffix_words in enumerate_segmentations(
            text[len(word) :], frequencies
        )
    ]


def test_paths_match_hand_computed_segmentations(spark):
    lexicon = {"研究": 40, "研究生": 10, "生命": 30, "命": 5, "生": 5, "起源": 10}
    dictionary = Dictionary.build(make_lexicon_df(spark, lexicon))
    paths = (
        segment(make_sentences_df(spark, ["研究生命起源"]), dictionary, 5)
        .orderBy("rank")
        .collect()
    )
    assert [("/".join(path.words), round(path.cost_micros, -2)) for path in paths] == [
        ("研究/生命/起源", 4_422_800),
        ("研究生/命/起源", 7_600_900),
        ("研究/生/命/起源", 9_210_300),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_n_shortest_paths_match_brute_force_with_ties(spark, either_way, seed):
    rng = random.Random(seed)

    def make_random_text(max_length):
        return "".join(rng.choices("aab𠀥 ", k=rng.randint(0, max_length)))

    lexicon = {make_random_text(3): rng.choice([0, 2, 2, 4]) for _ in range(25)}
    texts = [make_random_text(11) for _ in range(200)] + [None]
    expected = {
        (sentence_id, rank): (words, cost)
        for sentence_id, sentence in enumerate(texts)
        if sentence
        for rank, (cost, _, words) in enumerate(
            sorted(enumerate_segmentations(sentence, lexicon))[:4], 1
        )
    }
    dictionary = Dictionary.build(make_lexicon_df(spark, lexicon))
    paths_df = segment(make_sentences_df(spark, texts), dictionary, 4)
    assert {
        (p.sentence_id, p.rank): (p.words, p.cost_micros) for p in paths_df.collect()
    } == expected


def test_segments_long_text_without_truncation(spark):
    dictionary = Dictionary.build(
        make_lexicon_df(spark, {"研究": 4, "研": 1, "究生": 1})
    )
    path = segment(make_sentences_df(spark, ["研究生" * 40_000]), dictionary).first()
    assert "".join(path.words) == "研究生" * 40_000


def test_small_lexicon_avoids_shuffling_sentences(spark, small_tables):
    plan = get_physical_plan(plans.segment_n_shortest(spark, small_tables))
    downstream_plan = plan[: plan.index("FileScan parquet [sentence_id")]
    assert "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    ("switches", "expected"),
    [
        ({}, "北京大学:organization 在:none 北京:place 大学:none 城:organization"),
        (
            {"places": False},
            "北京大学:organization 在:none 北京:none 大学:none 城:organization",
        ),
        (
            {"organizations": False},
            "北京:place 大学在:place 北京:place 大学:none 城:place",
        ),
    ],
)
def test_entity_tagging_uses_leftmost_longest_match_for_enabled_types(
    spark, switches, expected
):
    lexicon_df = make_lexicon_df(spark, {"北京": 5, "大学": 5, "在": 5})
    entities = [
        ("北京", "place"),
        ("北京", "place"),
        ("大学在", "place"),
        ("京大", "place"),
    ]
    entities += [("北京大学", "organization"), ("城", "place"), ("城", "organization")]
    sentences_df = make_sentences_df(spark, ["北京大学在北京，大学城"])
    paths_df = plans.segment_and_tag(
        sentences_df, lexicon_df, make_gazetteer_df(spark, entities), 1, **switches
    )
    tagged_words = zip(*paths_df.select("words", "tags").first(), strict=True)
    assert (
        " ".join(f"{word}:{tag}" for word, tag in tagged_words if word != "，")
        == expected
    )


def test_long_entry_is_extracted_only_where_prefix_matches(spark, either_way):
    lexicon_df = make_lexicon_df(spark, {"ab": 5, "xy" * 1000: 1})
    sentences_df = make_sentences_df(spark, ["ab" + "xy" * 1000 + "ab", "abxy"])
    paths_df = segment(sentences_df, Dictionary.build(lexicon_df)).orderBy(
        "sentence_id"
    )
    assert [row.words for row in paths_df.collect()] == [
        ["ab", "xy" * 1000, "ab"],
        ["ab", "x", "y"],
    ]
    assert ", 2000)" not in get_physical_plan(paths_df)


def test_segments_sentence_with_null_id(spark, either_way):
    sentences_df = create_local_df(
        spark, [(None, "abcab"), (1, "cab")], "sentence_id bigint, text string"
    )
    paths = segment(
        sentences_df, Dictionary.build(make_lexicon_df(spark, {"ab": 5, "c": 1}))
    ).collect()
    assert {p.sentence_id: p.words for p in paths} == {
        None: ["ab", "c", "ab"],
        1: ["c", "ab"],
    }
