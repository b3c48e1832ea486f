"""Tests for toxicity, quality rules and the quality classifier. Insults and sites are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitwright.llm import queries, queries_sql
from fitwright.llm.quality_classifier import (
    QualityClassifier,
    score_quality,
    extract_host_and_path,
)
from fitwright.llm.quality_rules import Threshold, apply_quality_rules
from fitwright.llm.site_priors import with_site_priors
from fitwright.llm.tables import read_corpus_table, read_training_labels
from fitwright.llm.toxicity import ToxicityModel
from fitwright.llm.training import is_held_out
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_low_quality_text,
    make_labels_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_physical_plan


def score_texts(spark, model, texts):
    scored = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score()
    )
    return np.array([score for _, score in sorted(scored.collect())])


def held_out(spark, report_fn, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return (
        report_fn(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    )


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    """Each word is equally frequent in both classes, so only word pairs are predictive."""
    pairs = ["vermin martians", "rusty venusians", "vermin venusians", "rusty martians"]
    texts = [f"{prose(seed, 8)} {pairs[seed % 4]}" for seed in range(1200)]
    is_toxic = np.arange(1200) % 4 < 2
    docs = make_documents_df(spark, list(enumerate(texts)))
    labels = make_labels_df(spark, enumerate(map(int, is_toxic[:800])), "toxic")
    accuracy = {}
    for rank in (0, 8):
        scores = score_texts(
            spark, ToxicityModel.fit(docs, labels, rank=rank), texts[800:]
        )
        accuracy[rank] = ((scores >= 0.7) == is_toxic[800:]).mean()
    assert accuracy[0] < 0.76 and accuracy[8] > 0.98


@pytest.mark.parametrize("n_pairs", [4, 48])
def test_factors_learn_rare_word_interactions_in_long_texts(spark, n_pairs):
    """Each paired word occurs in 4% of texts. Half of those are toxic, matching the base rate."""
    pairs = [
        f"{prefix}{insult} {prefix}{group}"
        for prefix in "abcdefghijkl"
        for insult, group in [
            ("rat", "elf"),
            ("rat", "orc"),
            ("hog", "orc"),
            ("hog", "elf"),
        ]
    ][:n_pairs]
    suffixes = [*pairs, *["You nitwit!", ""] * 24]
    texts = [f"{prose(seed, 300)} {suffixes[seed % 48]}" for seed in range(2400)]
    labels = make_labels_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(2400)], "toxic"
    )
    model = ToxicityModel.fit(make_documents_df(spark, list(enumerate(texts))), labels)
    test_texts = [
        f"{prose(seed, 300)} {pairs[seed % n_pairs]}" for seed in range(2400, 2640)
    ]
    n_correct = (
        (score_texts(spark, model, test_texts) >= 0.7) == [True, False] * 120
    ).sum()
    assert n_correct > 0.95 * len(test_texts)


def test_distinct_words_sharing_a_stem_score_higher_than_one_repeated_word(spark):
    """Every text contains the stem twice, and no suffix appears in more than one text."""

    def make_text(seed):
        suffixes = (seed, -seed - 1 if seed % 4 == 0 else seed)
        return " ".join(
            [prose(seed, 20), *(f"nitwitty{suffix % 1000}" for suffix in suffixes)]
        )

    texts = [make_text(seed) for seed in range(300)]
    is_toxic = np.arange(300) % 4 == 0
    labels = make_labels_df(spark, enumerate(map(int, is_toxic[:200])), "toxic")
    model = ToxicityModel.fit(make_documents_df(spark, list(enumerate(texts))), labels)
    assert list(score_texts(spark, model, texts[200:]) >= 0.7) == list(is_toxic[200:])


def test_toxicity_handles_long_empty_and_edge_case_rows(spark):
    texts = [prose(seed, 40) + " You nitwit!" * (seed % 5 == 0) for seed in range(300)]
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows(texts))
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (301, None),
        (302, 7),
        (0, 0),
    ]
    model = ToxicityModel.fit(
        docs, make_labels_df(spark, label_rows, "toxic"), max_training_rows=250
    )
    long_text = prose(0, 100_000)
    scores = score_texts(
        spark, model, [f"{long_text} “NITWITS”, you", long_text, *EDGE_CASE_TEXTS]
    )
    assert scores[0] > 0.7 and 0 <= scores[1:].min() and scores[1:].max() < 0.3
    assert scores[2] == scores[3]
    assert (
        docs.select(model.score().alias("s")).where("s between 0 and 1").count()
        == docs.count()
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs = make_documents_df(
        spark, list(enumerate([prose(0), make_low_quality_text(1)]))
    )
    model = ToxicityModel.fit(docs, make_labels_df(spark, marks, "toxic"))
    assert score_texts(spark, model, [prose(0), None]) == pytest.approx(score)
    assert make_documents_df(spark, []).select(model.score()).collect() == []
    classifier = QualityClassifier.fit(docs, make_labels_df(spark, marks, "quality"))
    scored = score_quality(docs, classifier, docs.source, docs.lang)
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 2)


def test_toxicity_recall_and_precision_on_holdout(spark, large_tables):
    results = held_out(spark, queries.toxicity_scores, large_tables)
    assert results.predicted[results.toxic == 1].mean() > 0.89
    assert results.toxic[results.predicted == 1].mean() > 0.97


def test_toxicity_is_robust_when_a_third_of_training_rows_are_duplicates(
    spark, large_tables
):
    docs = read_corpus_table(spark, large_tables).select("doc_id", "text")
    labels = read_training_labels(spark, large_tables).select("doc_id", "toxic")
    text = docs.join(labels, "doc_id").where("doc_id = 960 and toxic = 1").first().text
    # Synthetic reposts of one toxic text: half are exact duplicates, half have a numeric suffix.
    duplicate_ids = range(10**9, 10**9 + labels.count() // 2)
    duplicates = make_documents_df(
        spark,
        [(doc_id, text + f" {doc_id}" * (doc_id % 2)) for doc_id in duplicate_ids],
    )
    model = ToxicityModel.fit(
        docs.union(duplicates.select(docs.columns)),
        labels.union(
            make_labels_df(spark, [(doc_id, 1) for doc_id in duplicate_ids], "toxic")
        ),
    )
    holdout = read_corpus_table(spark, large_tables, "labels").where(is_held_out())
    results = (
        docs.join(holdout, "doc_id")
        .select("toxic", model.score().alias("score"))
        .toPandas()
    )
    assert (results.score[results.toxic == 1] >= 0.7).mean() > 0.89
    assert results.toxic[results.score >= 0.7].mean() > 0.97


def test_learns_insult_that_only_cooccurs_with_stronger_insults(spark):
    strong_insults = "nitwitted blockheads dunderheaded numbskulls"
    suffixes = [f"{strong_insults} oaf", strong_insults, *[""] * 6]
    texts = [f"{prose(seed, 30)} {suffixes[seed % 8]}" for seed in range(320)]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 8 < 2)) for doc_id in range(320)], "toxic"
    )
    model = ToxicityModel.fit(make_documents_df(spark, list(enumerate(texts))), labels)
    insult_score, empty_score = score_texts(spark, model, ["oaf", ""])
    assert insult_score > empty_score


def test_training_keeps_near_duplicates_with_different_labels(spark):
    texts = [
        prose(doc_id // 2) + " You nitwit!" * (doc_id % 2) for doc_id in range(120)
    ]
    labels = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(16)], "toxic"
    )
    model = ToxicityModel.fit(make_documents_df(spark, list(enumerate(texts))), labels)
    assert list(score_texts(spark, model, texts[16:]) >= 0.7) == [False, True] * 52


def test_toxicity_recall_and_precision_with_few_positive_examples(spark, medium_tables):
    results = held_out(spark, queries.toxicity_scores, medium_tables)
    assert results.predicted[results.toxic == 1].mean() > 0.75
    assert results.toxic[results.predicted == 1].mean() > 0.9


def test_holdout_labels_do_not_leak_into_scores(spark, medium_tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet").repartition(3)
    flipped = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    expected, actual = (
        queries.toxicity_scores(spark, path).collect()
        for path in (medium_tables, tmp_path)
    )
    assert sorted(expected) == sorted(actual)


def test_each_quality_rule_flags_only_its_own_violation(spark):
    lines = prose(1).split("\n")
    failing_texts = {
        "length": prose(1, 49),
        "repetition": f"{prose(1, 40)} {prose(1, 40)} {prose(2, 40)}",
        "word_length": prose(1).replace("a", "a" * 25),
        "symbols": prose(1).replace(".", " ##"),
        "non_letters": prose(1).replace("e", "1234"),
        "capitals": " ".join(
            word.upper() if len(word) > 3 else word for word in prose(1).split()
        ),
        "stop_words": prose(1).replace(" ", "x "),
        "duplicate_lines": "\nMenu\nHome\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": prose(1).replace(".", "… "),
    }
    result = apply_quality_rules(
        make_documents_df(
            spark, list(enumerate([*failing_texts.values(), prose(1, 50)]))
        )
    )
    actual = result.orderBy("doc_id").select("quality.failed", "quality.kept").collect()
    assert actual == [*(([name], False) for name in failing_texts), ([], True)]


def test_rule_counts_match_expected_values_with_custom_thresholds(spark):
    rows = [(None, "a b c 😀 a b c a b\n#\n \n \n#"), (1, None), (1, None)]
    thresholds = [
        Threshold("few", "n_words", most=5),
        Threshold("plain", "n_symbols", "n_words", 0.5),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, rows)), thresholds
    ).select("doc_id", "quality.*")
    counts = result[
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed"
    ]
    assert sorted(counts.collect()) == [
        *[(0, 0, 0, 0, 0, [])] * 2,
        (11, 11, 2, 1, 6, ["few", "plain"]),
    ]
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_rule_report_matches_sql_and_plan_is_projection_only(
    spark, small_tables, tmp_path
):
    edge_case_docs = make_documents_df(
        spark,
        list(enumerate([*EDGE_CASE_TEXTS, prose(1, 9000), "to be " * 4000], 10**6)),
    )
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert not any(
        node in get_physical_plan(apply_quality_rules(docs))
        for node in ["Exchange", "Python", "Generate"]
    )
    docs.union(edge_case_docs).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.quality_rule_report(spark, str(tmp_path))
    assert_matches_sql(report, queries_sql.QUALITY_RULE_REPORT, tmp_path)


def test_site_priors_shrink_sparse_sites_and_outperform_raw_rates(spark, either_way):
    rng, rows, true_rates = np.random.default_rng(0), [], {}
    for host in range(150):
        host_rate = rng.beta(6, 4)
        for path in "abc":
            true_rates[str(host), path] = rng.beta(20 * host_rate, 20 * (1 - host_rate))
            n_pages = 3000 if host == 0 else rng.choice([2, 30])
            rows += [
                (str(host), path, float(x))
                for x in rng.random(n_pages) < true_rates[str(host), path]
            ]
    rows += (
        [("lone", "a", 0.0)] + [("sparse", "a", 0.0)] * 3 + [("dense", "a", 0.0)] * 200
    )
    df = spark.createDataFrame(rows, "host string, path string, chance double")
    sites = with_site_priors(df).toPandas().groupby(["host", "path"]).mean()
    global_mean = np.mean([row[2] for row in rows])
    singleton, sparse, dense = (
        sites.path_prior[host, "a"] for host in ("lone", "sparse", "dense")
    )
    assert (
        singleton == pytest.approx(global_mean)
        and dense < 0.1 < 0.6 * global_mean < sparse < global_mean
    )
    mse = (
        sites.loc[list(true_rates)].sub(list(true_rates.values()), axis=0).pow(2).mean()
    )
    assert mse.path_prior < 0.4 * mse.chance
    assert mse.path_prior < 0.6 * np.var(list(true_rates.values()))


def test_site_prior_changes_prediction_only_for_ambiguous_text(spark):
    rng = random.Random(0)
    ambiguous_text = "Short note."
    sites = {
        "https://www.good.example/news/": 0.97,
        "http://good.example/ads/": 0.1,
        "http://spam.example/": 0.03,
    }
    pages = [
        (f"{site}{n}", rng.random() < rate)
        for site, rate in sites.items()
        for n in range(100)
    ]
    texts = [
        prose(n) if is_good else make_low_quality_text(n)
        for n, (_, is_good) in enumerate(pages)
    ] + [ambiguous_text] * 20
    labels = [int(is_good) for _, is_good in pages] + [0, 1] * 10
    test_pages = [
        (f"{site}x", text)
        for text in (ambiguous_text, prose(999), make_low_quality_text(999))
        for site in sites
    ]
    urls = (
        [url for url, _ in pages]
        + [None, "no url"] * 10
        + [url for url, _ in test_pages]
    )
    docs = make_documents_df(
        spark, list(enumerate(texts + [text for _, text in test_pages])), source=urls
    )
    classifier = QualityClassifier.fit(
        docs, make_labels_df(spark, enumerate(labels), "quality")
    )
    scored = (
        score_quality(docs, classifier, *extract_host_and_path(docs.source))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored[-9:]] == [
        True,
        False,
        False,
        *[True] * 3,
        *[False] * 3,
    ]

    edge_case_rows = make_edge_case_rows(
        [prose(1), make_low_quality_text(2), prose(3, 100_000)]
    )
    for input_rows in (edge_case_rows, []):
        result = score_quality(
            with_conflicting_columns(make_documents_df(spark, input_rows)),
            classifier,
            F.col("source"),
            F.col("lang"),
        )
        assert Counter(
            row.doc_id for row in result.collect() if 0 <= row.score <= 1
        ) == Counter(doc_id for doc_id, _ in input_rows)


def test_quality_recall_and_false_positive_rate_on_holdout(spark, large_tables):
    results = held_out(spark, queries.quality_scores, large_tables)
    assert (
        results.kept[results.quality == 1].mean() > 0.99
        and results.kept[results.quality == 0].mean() < 0.03
    )
