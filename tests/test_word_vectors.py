import logging
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitwright.functions.text import tokenize
from fitwright.operators import word_vectors
from fitwright.operators.batches import to_lists, to_matrix
from fitwright.operators.frames import create_local_df
from fitwright.operators.word_vectors import train_word_vectors
from fitwright.plans import news
from fitwright.sources.news import validate_news
from fitwright.sources.quarantine import filter_valid
from fitwright.sources.tables import read_table
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    brute_force_neighbours,
    collect_sorted_rows,
    settings,
    measure_shuffle_bytes,
)


def learn(spark, sentences):
    df = create_local_df(spark, enumerate(sentences), "id int, tokens array<string>")
    return train_word_vectors(df).toPandas()


def same_group_neighbour_ratio(vectors, get_group, k):
    pairs = brute_force_neighbours(list(vectors.word), np.stack(vectors.vector), k)
    return np.mean(
        [get_group(word) == get_group(neighbour) for word, _, neighbour, _ in pairs]
    )


def test_words_cluster_by_topic_despite_high_frequency_token(spark):
    rng = random.Random(1)
    sentences = [
        [
            f"{topic}{rng.randrange(12)}" if rng.random() > 1 / 3 else ""
            for _ in range(9)
        ]
        for topic in "abcd" * 1200
    ]
    sentences += [[], ["rare"] * 4, [""] * 3000]
    vectors = learn(spark, sentences)
    counts = Counter(
        token for tokens in sentences for token in tokens if token != "rare"
    )
    assert dict(zip(vectors.word, vectors.n_occurrences, strict=True)) == counts
    assert np.isfinite(np.stack(vectors.vector)).all()
    assert same_group_neighbour_ratio(vectors, lambda word: word[:1], 5) > 0.9


@pytest.mark.parametrize("words", ["", "a", "ab"])
def test_words_without_context_get_nonzero_vectors(spark, words):
    vectors = learn(spark, [[word] for word in words * 5] + [["rare"]])
    assert sorted(vectors.word) == list(words)
    assert all(
        len(v) == 100 and np.any(v) and np.isfinite(v).all() for v in vectors.vector
    )


@pytest.mark.parametrize("window", [1, 5, 120])
def test_every_pair_within_the_window_is_trained_once(monkeypatch, window):
    """With zero word vectors and one-hot context vectors, each update is half the pair weights."""
    monkeypatch.setattr(word_vectors, "_NEGATIVES", 0)
    lengths = [90, 9, 0, 93, 1, 300, 7]
    tokens = [[f"{i}-{pos:03}" for pos in range(n)] for i, n in enumerate(lengths)]
    order = np.arange(len(lengths))
    size = sum(lengths)
    state = to_lists(np.eye(size, 2 * size, size, np.float32))
    words = pa.table({"word": pa.array(tokens).flatten(), "state": state})
    sentences = pa.table({"turn": order, "tie": order, "tokens": tokens})
    updates = to_matrix(
        word_vectors._train_shard(sentences, words, 1.0, window)["change"]
    )

    dist = np.abs(np.arange(size)[:, None] - np.arange(size))
    sentence_ids = np.repeat(order, lengths)
    weights = (
        (dist > 0)
        * np.equal.outer(sentence_ids, sentence_ids)
        * (window + 1 - dist).clip(0)
        / window
    )
    np.testing.assert_allclose(2 * updates[:, :size], weights, atol=1e-6)


def test_vectors_do_not_depend_on_the_partitioning(spark):
    word_expr = "concat(id % 7, '-', pmod(hash(id, at), 40))"
    results = []
    for n_partitions in (1, 5):
        ids = spark.range(20_000, numPartitions=n_partitions)
        sentences = ids.selectExpr(
            "id", f"transform(sequence(1, 8), at -> {word_expr}) as tokens"
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            results.append(
                np.stack(
                    train_word_vectors(sentences).orderBy("word").toPandas().vector
                )
            )
    np.testing.assert_allclose(*results, atol=1e-5)


def test_vectors_do_not_depend_on_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "_TOKENS_PER_SHARD", (500, 500))
    word_expr = "nullif(string(pmod(hash(id, at), 200)), '0')"
    tokens_expr = f"transform(sequence(1, 8), at -> {word_expr}) as tokens"
    sentences = spark.range(1500).selectExpr("id", tokens_expr)
    results = []
    for n_tasks in (1, 100):
        monkeypatch.setattr(
            word_vectors, "tasks_for", lambda *_, n_tasks=n_tasks: n_tasks
        )
        results.append(collect_sorted_rows(train_word_vectors(sentences)))
    assert len(results[0]) == 200
    assert results[0] == results[1]


@pytest.mark.parametrize(
    "query",
    [
        news.news_all_synonyms,
        news.news_synonyms_job,
        news.news_word_vectors,
    ],
)
def test_vectors_are_shuffled_once_per_task_not_per_shard(
    spark, monkeypatch, tmp_path, query
):
    n_shards = 20 * spark.sparkContext.defaultParallelism
    n_words = 50
    state_bytes = 800
    # Each shard gets about 25 synthetic titles, which cover nearly the entire vocabulary.
    rng = random.Random(0)
    words = ["stocks", *(f"w{i}" for i in range(1, n_words))]
    titles = (" ".join(rng.choices(words, k=8)) for _ in range(25 * n_shards))
    lines = [(key, None, f"{key}\t{title}\t\t\tb") for key, title in enumerate(titles)]
    data_dir = write_tables(tmp_path, {"news_lines": lines})
    monkeypatch.setattr(word_vectors, "_TOKENS_PER_SHARD", (200, 200))
    monkeypatch.setattr(word_vectors, "_stages", lambda _: [(0.0, 0.01), (0.01, 1.0)])
    rows, n_bytes = measure_shuffle_bytes(
        spark, lambda: query(spark, data_dir).collect()
    )
    assert len(rows) >= 10
    assert n_bytes < n_shards * n_words * state_bytes / 2


def test_neighbours_in_news_titles_share_their_main_category(spark, large_tables):
    articles = filter_valid(
        validate_news(read_table(spark, large_tables, "news_lines"))
    )
    tokens_df = articles.select(
        F.explode(tokenize(articles.title)).alias("word"), "label"
    )
    main_label = dict(
        tokens_df.groupBy("word").agg(F.mode("label", deterministic=True)).collect()
    )
    vectors = news.news_word_vectors(spark, large_tables)
    assert same_group_neighbour_ratio(vectors.toPandas(), main_label.get, 10) > 0.72
    synonyms = news.find_synonyms(vectors, "STOCKS").collect()
    assert sum(main_label[row.word] == 0 for row in synonyms) >= 8


def test_all_synonyms_match_saved_vectors(spark, small_tables, tmp_path):
    synonyms = collect_sorted_rows(
        news.news_all_synonyms(spark, small_tables, str(tmp_path))
    )
    saved = spark.read.parquet(str(tmp_path / "word_vectors")).toPandas()
    assert_same_rows(
        synonyms, brute_force_neighbours(list(saved.word), np.stack(saved.vector), 10)
    )


def test_synonym_query_is_case_insensitive_and_warns_on_unknown_words(
    spark, odd_folder, caplog
):
    synonyms = (
        news.news_synonyms_job(spark, odd_folder, "Stocks").orderBy("rank").toPandas()
    )
    assert list(synonyms["rank"]) == list(range(1, 11))
    assert synonyms.similarity.is_monotonic_decreasing and "stocks" not in set(
        synonyms.word
    )
    with caplog.at_level(logging.WARNING, "fitwright"):
        assert news.news_synonyms_job(spark, odd_folder, "Zebra").count() == 0
    assert "'zebra' is not in the vocabulary" in caplog.text
