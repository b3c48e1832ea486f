"""Tests for the supervised segmenter, using a small synthetic language."""

import json
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from fitwright.operators.analysis import Analyser
from fitwright.operators.frames import create_local_df
from fitwright.operators.word_pairs import count_bigrams, compute_bigram_statistics
from fitwright.plans import analysis, sentences
from fitwright.session import BROADCAST_BYTES
from fitwright.sources.tables import SCHEMAS, scan_table
from tests.odd_tables import is_training_key, make_edge_case_tables, write_tables
from tests.support import collect_sorted_rows, settings, measure_shuffle_bytes

TEXTS = [
    "xabc",
    "dabc",
    "tojgville",
    "toab",
    "dab",
    "atkkkkkkkkkkbank",
    "ehiville",
    "d?e",
]


@pytest.fixture(scope="module")
def toy_analyser(spark, tmp_path_factory):
    """Fit an analyser on a corpus where "ab" follows "x" but unigram counts favour "a" + "bc"."""
    rng = random.Random(0)
    lexicon = dict.fromkeys([*"xacdefghijk", "bc", "to", "at", "gh", "hi"], 10) | {
        "ab": 9
    }
    corpus = [[(first, "noun"), ("x", "verb"), ("ab", "noun")] for first in "efgh" * 4]
    corpus += [
        [(word, "noun") for word in rng.choices([*"defghijk", "a", "bc"], k=6)]
        for _ in range(99)
    ]
    for _ in range(40):
        stem = "".join(rng.choices("defghijk", k=rng.randint(1, 6)))
        corpus.append(
            [("to", "verb"), (rng.choice([f"{stem}ville", "gh", "hi"]), "place")]
        )
        corpus.append([("at", "verb"), (f"{stem}bank", "organization")])
    tables = {
        "tagged_sentences": [
            (key, [{"word": word, "tag": tag} for word, tag in tokens])
            for key, tokens in enumerate(corpus)
        ],
        "lexicon": lexicon.items(),
        "word_tags": [
            ("x", "verb", 5),
            ("x", "noun", 4),
            ("x", "noun", 4),
            ("c", "b", 1),
            ("c", "a", 1),
        ],
        "gazetteer": [("hiville", "place")] * 2,
    }
    input_dfs = [
        create_local_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items()
    ]
    model_dir = str(tmp_path_factory.mktemp("analyser"))
    Analyser.fit(*input_dfs).save(model_dir)
    return Analyser.load(spark, model_dir)


@pytest.fixture(scope="module")
def wordy_folder(tmp_path_factory):
    """Write about 200,000 characters of text drawn from a long-tailed 3,000-word vocabulary."""
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + i) for i in range(299)] + ["𠀥"]
    random_words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(3600)
    )
    words = list(dict.fromkeys(random_words))
    cum_weights = list(accumulate(rank**-1.5 for rank in range(1, len(words) + 1)))

    def sample_tokens(has_entity):
        nouns = [
            (word, "noun") for word in rng.choices(words, cum_weights=cum_weights, k=40)
        ]
        return nouns + [(f"{rng.choice(words)}ville", "place")] * has_entity

    texts = [
        "".join(word for word, _ in sample_tokens(key % 50 == 0)) for key in range(2000)
    ]
    tables = {
        "unspaced_sentences": list(enumerate(texts)),
        "tagged_sentences": [(key, sample_tokens(True)) for key in range(100)],
        "lexicon": [(word, 5) for word in words],
        "word_tags": [(word, "noun", 1) for word in words[:100]],
        "gazetteer": [(f"{words[0]}ville", "place")],
    }
    return write_tables(tmp_path_factory.mktemp("wordy"), tables)


def analyse(spark, analyser, *kinds):
    texts_df = create_local_df(spark, enumerate(TEXTS), SCHEMAS["unspaced_sentences"])
    rows = analyser.analyse(texts_df, kinds).collect()
    return {
        TEXTS[row.sentence_id]: list(zip(row.words, row.tags, strict=True))
        for row in rows
    }


def write_corpus(folder, annotated, words):
    """Write corpus tables from ``annotated``, a list of (id, space-delimited text) pairs."""
    tables = {
        "tagged_sentences": [
            (key, None if text is None else [(word, "noun") for word in text.split()])
            for key, text in annotated
        ],
        "lexicon": [(word, 5) for word in words],
        "word_tags": [],
        "gazetteer": [],
    }
    return write_tables(folder, tables)


def spans(words):
    return set(pairwise(accumulate(map(len, words), initial=0)))


def test_segments_by_previous_word_and_assigns_most_frequent_tag(spark, toy_analyser):
    tokens = analyse(spark, toy_analyser)
    assert tokens["xabc"] == [("x", "verb"), ("ab", "other"), ("c", "a")]
    assert [word for word, _ in tokens["dabc"]] == ["d", "a", "bc"]


def test_recognizes_entities_by_gazetteer_form_and_context(
    spark, toy_analyser, either_way
):
    tokens = analyse(spark, toy_analyser, "place", "organization")
    baseline = analyse(spark, toy_analyser)
    assert tokens["tojgville"][1:] == [("jgville", "place")]
    assert tokens["atkkkkkkkkkkbank"][1:] == [("kkkkkkkkkkbank", "organization")]
    assert tokens["ehiville"][1:] == [("hiville", "place")]
    assert tokens["toab"][1:] == [("ab", "place")]
    assert all(
        tokens[text] == baseline[text] for text in ["xabc", "dabc", "dab", "d?e"]
    )


def test_each_entity_type_can_be_disabled(spark, toy_analyser):
    for enabled, disabled in [("place", "organization"), ("organization", "place")]:
        tags = {
            tag
            for tokens in analyse(spark, toy_analyser, enabled).values()
            for _, tag in tokens
        }
        assert enabled in tags and disabled not in tags


def test_job_quarantines_invalid_rows_and_saves_standalone_model(
    spark, odd_folder, tmp_path
):
    tables = make_edge_case_tables()
    rows = analysis.sentence_analysis_job(spark, odd_folder, str(tmp_path)).collect()
    remarks = sorted(tuple(row[1:]) for row in rows if row.source == "remark")
    texts = {key: text for key, text in tables["unspaced_sentences"] if text}
    assert {key: "".join(words) for key, words, _ in remarks} == texts
    reason_counts_df = (
        spark.read.parquet(str(tmp_path / "quarantine")).groupBy("reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("missing_tag", 2),
        ("missing_word", 3),
        ("no_tokens", 2),
    ]

    inference_dir = write_tables(
        tmp_path, {"unspaced_sentences": tables["unspaced_sentences"]}
    )
    predictions_df = analysis.analyse_sentences(
        spark, inference_dir, str(tmp_path / "model")
    )
    assert sorted(map(tuple, predictions_df.collect())) == remarks


@pytest.mark.parametrize(
    "query",
    [
        analysis.sentence_analysis_job,
        analysis.recognize_unlisted_names,
        analysis.segment_in_context,
    ],
)
def test_model_above_broadcast_threshold_returns_same_rows_with_bounded_shuffle(
    spark, wordy_folder, query
):
    expected = collect_sorted_rows(query(spark, wordy_folder))
    with settings(spark, {BROADCAST_BYTES: "150000"}):
        rows, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: collect_sorted_rows(query(spark, wordy_folder))
        )
    assert rows and rows == expected
    assert shuffle_bytes < 4_000_000


def test_computes_entity_offsets_without_shuffling_surrounding_words(
    spark, toy_analyser, monkeypatch, tmp_path
):
    texts = [(key, "d😀" * key + "tojgville") for key in range(100)] + [
        (None, "tojgville")
    ]
    tables = {"unspaced_sentences": texts, "gazetteer": [("hiville", "place")]}
    monkeypatch.setattr(analysis, "_fit", lambda *_: toy_analyser)
    entities_df = analysis.recognize_unlisted_names(
        spark, write_tables(tmp_path, tables)
    )
    rows, shuffle_bytes = measure_shuffle_bytes(spark, entities_df.collect)
    assert sorted(rows) == [
        (key, 2 * key + 2, "jgville", "place") for key in range(100)
    ]
    assert shuffle_bytes < sum(len(text) for _, text in texts)


def test_bigrams_are_shuffled_once_without_tags(spark, tmp_path):
    rng = random.Random(0)
    tags = ["noun", "verb", "place", "organization"]
    tokens = [(chr(0x4E00 + i), tag) for i in range(300) for tag in tags]
    corpus = [(key, rng.choices(tokens, k=50)) for key in range(2000)]
    folder = write_tables(tmp_path, {"tagged_sentences": corpus})
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: analysis.segment_word_pairs(spark, folder).collect()
    )
    assert shuffle_bytes < 20 * sum(row.n_pair for row in rows)


def test_bigram_counts_aggregate_across_tags_regardless_of_sentence_id(spark, tmp_path):
    kinds = [(1, "noun"), (1, "noun"), (1, "place"), (None, "organization")]
    valid_rows = [(key, [("c", tag), ("ab", tag)]) for key, tag in kinds]
    valid_rows.append((2, [("c", "noun"), ("f", "noun")]))
    invalid_rows = [
        (3, tokens) for tokens in (None, [], [None], [("c", None)], [(None, "noun")])
    ]
    folder = write_tables(tmp_path, {"tagged_sentences": valid_rows + invalid_rows})
    expected = [("", "c", 5, 5, 1), ("c", "ab", 4, 5, 2), ("c", "f", 1, 5, 2)]
    assert collect_sorted_rows(analysis.segment_word_pairs(spark, folder)) == expected
    annotated_df = scan_table(spark, folder, "tagged_sentences").filter(
        "not sentence_id <=> 3"
    )
    assert (
        collect_sorted_rows(compute_bigram_statistics(count_bigrams(annotated_df)))
        == expected
    )


def test_null_words_and_tags_count_as_empty_strings(spark, tmp_path):
    corpus = [
        None,
        [],
        [("a", "place"), None, (None, "place"), ("b", None)],
        [("b", "")] * 2,
    ]
    folder = write_tables(tmp_path, {"tagged_sentences": list(enumerate(corpus))})
    assert collect_sorted_rows(
        count_bigrams(scan_table(spark, folder, "tagged_sentences"))
    ) == [
        ("", "", "", "place", 1),
        ("", "", "a", "place", 1),
        ("", "", "b", "", 1),
        ("", "place", "b", "", 1),
        ("a", "place", "", "", 1),
        ("b", "", "b", "", 1),
    ]


def test_accuracy_matches_reference_calculation(spark, odd_folder, tmp_path):
    tables = make_edge_case_tables()
    gold = {
        key: [word for word, _ in tokens]
        for key, tokens in tables["tagged_sentences"]
        if tokens and all(token and all(token) for token in tokens)
    }
    gold = {
        key: words for key, words in gold.items() if not is_training_key("".join(words))
    }
    texts = [(key, "".join(words)) for key, words in gold.items()]
    folder = write_tables(tmp_path, tables | {"unspaced_sentences": texts})
    results_by_method = {
        "shortest_path": sentences.segment_shortest_path(spark, folder),
        "listed_names": sentences.sentence_segmentation_job(spark, folder, n_paths=1),
        "in_context": analysis.segment_in_context(spark, folder),
    }
    report = analysis.segmentation_accuracy(spark, odd_folder).collect()
    assert {row.method for row in report} == set(results_by_method)
    for row in report:
        predicted = dict(
            results_by_method[row.method].select("sentence_id", "words").collect()
        )
        n_gold, n_predicted = (
            sum(map(len, words_by_id.values())) for words_by_id in (gold, predicted)
        )
        n_correct = sum(len(spans(gold[key]) & spans(predicted[key])) for key in gold)
        metrics = (
            n_correct / n_predicted,
            n_correct / n_gold,
            2 * n_correct / (n_gold + n_predicted),
        )
        assert row[1:] == pytest.approx(
            (len(gold), n_gold, n_predicted, n_correct, *metrics)
        )


def test_accuracy_without_test_sentences(spark, empty_folder):
    report_df = analysis.segmentation_accuracy(spark, empty_folder).drop("method")
    assert collect_sorted_rows(report_df) == [(0, 0, 0, 0, None, None, None)] * 3


def test_accuracy_does_not_shuffle_individual_tokens_or_their_text(spark, tmp_path):
    rng = random.Random(0)
    words = [chr(0x4E00 + i) * (1 + i % 3) for i in range(300)]
    annotated = [(key, " ".join(rng.choices(words, k=100))) for key in range(1000)]
    report_df = analysis.segmentation_accuracy(
        spark, write_corpus(tmp_path, annotated, words)
    )
    rows, shuffle_bytes = measure_shuffle_bytes(spark, report_df.collect)
    assert all(row.n_correct == row.n_found == row.n_true for row in rows)
    assert shuffle_bytes < 20 * rows[0].n_true


@pytest.mark.parametrize(
    ("annotated", "counts"),
    [
        (
            [(1, "ab c"), (None, "ab f"), (2, "d e de"), (3, ""), (4, None)],
            (3, 7, 6, 3),
        ),
        ([(None, "ab c"), (1, "de de"), (None, "ab f")], (1, 6, 6, 2)),
        ([(1, "ab c"), (2, "de de"), (1, "ab c")], (1, 10, 10, 10)),
        (
            [(1, "ab c"), (2, "de de"), (1, "ab f"), (3, "f f"), (3, "f f")],
            (1, 12, 11, 10),
        ),
    ],
)
def test_accuracy_with_null_and_duplicate_ids(spark, tmp_path, annotated, counts):
    """Tokens match as in a join: null ids never match, and all equal tokens sharing an id do."""
    folder = write_corpus(tmp_path, annotated, ["ab", "c", "de", "f"])
    report_df = analysis.segmentation_accuracy(spark, folder)
    assert (
        collect_sorted_rows(
            report_df.select("n_sentences", "n_true", "n_found", "n_correct")
        )
        == [counts] * 3
    )


def test_holdout_tokens_and_entities_meet_precision_and_recall_thresholds(
    spark, large_tables, tmp_path
):
    result_df = analysis.sentence_analysis_job(spark, large_tables, str(tmp_path))
    annotated = dict(scan_table(spark, large_tables, "tagged_sentences").collect())

    def add_offsets(key, tokens):
        starts = accumulate((len(word) for word, _ in tokens), initial=0)
        return {
            (key, start, *token) for start, token in zip(starts, tokens, strict=False)
        }

    gold, predicted = set(), set()
    for _, key, words, tags in result_df.filter("source = 'test'").collect():
        gold |= add_offsets(key, annotated[key])
        predicted |= add_offsets(key, list(zip(words, tags, strict=True)))
    findings = json.loads((tmp_path / "findings.json").read_text())
    entities = {
        token for token in gold | predicted if token[3] in ("place", "organization")
    }
    for section, subset, threshold in [
        ("all_tokens", gold | predicted, 0.9),
        ("names", entities, 0.85),
    ]:
        metrics = [
            len(gold & predicted & subset) / len(token_set & subset)
            for token_set in (predicted, gold)
        ]
        assert [
            findings[section]["precision"],
            findings[section]["recall"],
        ] == pytest.approx(metrics)
        assert min(metrics) > threshold


def test_recognizes_entities_held_out_from_gazetteer(spark, large_tables, tmp_path):
    for name in ("unspaced_sentences", "tagged_sentences", "lexicon", "word_tags"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{large_tables}/{name}.parquet")
    partial_gazetteer_df = scan_table(spark, large_tables, "gazetteer").filter(
        F.xxhash64("name") % 5 != 0
    )
    folder = write_tables(
        tmp_path, {"gazetteer": collect_sorted_rows(partial_gazetteer_df)}
    )
    known_names = {row.name for row in partial_gazetteer_df.collect()}
    predicted = set(
        collect_sorted_rows(analysis.recognize_unlisted_names(spark, folder))
    )

    occurrences = collect_sorted_rows(
        sentences.tag_places_and_orgs(spark, large_tables)
    )
    expected = {row for row in occurrences if row[2] not in known_names}
    assert len(predicted & expected) > 0.63 * len(expected)
    # The texts also contain entities absent from the full gazetteer, so this precision is a lower bound.
    assert len(predicted & expected) > 0.4 * len(predicted)

    texts = dict(scan_table(spark, large_tables, "unspaced_sentences").collect())
    assert all(texts[key].startswith(name, start) for key, start, name, _ in predicted)
    assert not known_names & {name for _, _, name, _ in predicted}
    position_counts = Counter(
        (key, start + i) for key, start, name, _ in predicted for i in range(len(name))
    )
    assert max(position_counts.values()) == 1
