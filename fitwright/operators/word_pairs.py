"""Bigram counts from an annotated corpus, and the transition costs derived from them.

The model is a table of entries, each with a substring (``piece``), an entry name (``fact``) and a
``cost``, the negative natural log probability in millionths. Bigrams are keyed by their two words
concatenated, so one dictionary join retrieves all entries for a sentence. Entries with an empty
``piece`` apply to all sentences.

In the bigram model, all named entities of one type collapse to a single class token, with empty
text and that type as its ``kind``. Ordinary words have an empty kind. The start-of-sentence token
has empty text and an empty kind.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.operators.frames import create_local_df, union_all
from fitwright.operators.lookup import lookup_join
from fitwright.operators.segmentation import to_cost, total_frequency
from fitwright.storage import materialize

ENTITY_TYPES = ("organization", "place")

# Witten-Bell smoothing: pseudo-count of unseen outcomes per distinct observed outcome.
BACKOFF_WEIGHT = 3.0


def count_bigrams(sentences: DataFrame, by_kind: bool = True) -> DataFrame:
    """Count bigrams as ``n``, grouped by ``previous``, ``previous_kind``, ``word`` and ``kind``.

    If ``by_kind`` is false, the kind columns are omitted and each word pair has one row.
    """

    def token_columns(position: Column, word_col: str, kind_col: str) -> list[Column]:
        word = F.coalesce(F.get("words", position), F.lit("")).alias(word_col)
        tag = F.get("tags", position)
        entity_type = F.when(tag.isin(*ENTITY_TYPES), tag).otherwise("").alias(kind_col)
        return [word, entity_type] if by_kind else [word]

    token_arrays = sentences.selectExpr("tokens.word as words", "tokens.tag as tags")
    tokens = token_arrays.select("*", F.posexplode("words").alias("at", "token"))
    previous_cols = token_columns(tokens.at - 1, "previous", "previous_kind")
    by_bigram = tokens.groupBy(
        *previous_cols, *token_columns(tokens.at, "word", "kind")
    )
    return by_bigram.agg(F.count("*").alias("n"))


def compute_bigram_statistics(pairs: DataFrame) -> DataFrame:
    """Return each bigram's ``n_pair``, with its first word's ``n_previous`` and ``n_successors``.

    ``pairs`` comes from :func:`count_bigrams`. Counts grouped by kind need an extra shuffle.
    """
    if "kind" in pairs.columns:
        pairs = pairs.groupBy("previous", "word").agg(F.sum("n").alias("n"))
    counts = materialize(pairs.withColumnRenamed("n", "n_pair"))
    totals = counts.groupBy("previous").agg(
        F.sum("n_pair").alias("n_previous"), F.count("*").alias("n_successors")
    )
    return lookup_join(counts, materialize(totals), ["previous"])


def context_facts(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Build a bigram model over the lexicon's ``words``, single characters and entity types.

    An observed bigram has a ``pair`` cost. An unseen one uses the first word's backoff cost
    (``escape``) plus the second word's unigram cost (``alone``). Unigram probabilities weight the
    corpus and the lexicon equally, except for entity types, which use only the corpus.
    """
    spark = pairs.sparkSession
    bigram_cols = ["previous", "previous_kind", "word", "kind"]
    masked_bigrams = pairs.withColumns(
        {
            word_col: F.when(F.col(kind_col) == "", F.col(word_col)).otherwise("")
            for word_col, kind_col in (bigram_cols[:2], bigram_cols[2:])
        }
    )
    # Input bigrams are unique, so only those with masked entity text need re-aggregating.
    has_entity = (F.col("previous_kind") != "") | (F.col("kind") != "")
    entity_bigrams = (
        masked_bigrams.filter(has_entity)
        .groupBy(*bigram_cols)
        .agg(F.sum("n").alias("n"))
    )
    transitions = materialize(entity_bigrams.unionByName(pairs.filter(~has_entity)))
    n_tokens = transitions.agg(F.sum("n")).first()[0] or 1
    total_freq = words.agg(total_frequency()).first()[0]
    unknown_probability = 1 / (2 * math.e * total_freq)

    in_vocabulary = F.col("listed") | (F.length("word") <= 1)
    corpus_weight = F.when(F.col("kind") == "", 0.5).otherwise(1.0)
    unknown_rows = [
        ("", kind, unknown_probability, True) for kind in ("", *ENTITY_TYPES)
    ]
    unigram_sources = [
        create_local_df(
            spark,
            unknown_rows,
            "word string, kind string, share double, listed boolean",
        ),
        words.select("word", F.lit(""), F.col("freq") / total_freq / 2, F.lit(True)),
        transitions.select(
            "word", "kind", F.col("n") / n_tokens * corpus_weight, F.lit(False)
        ),
    ]
    by_word = union_all(
        df.toDF(*unigram_sources[0].columns) for df in unigram_sources
    ).groupBy("word", "kind")
    unigrams = by_word.agg(
        F.sum("share").alias("share"), F.max("listed").alias("listed")
    )
    unigrams = materialize(unigrams.filter(in_vocabulary).drop("listed"))

    contexts = materialize(
        transitions.groupBy(*bigram_cols[:2]).agg(*smoothing_aggregates())
    )
    observed_bigrams = lookup_join(
        lookup_join(transitions, unigrams, bigram_cols[2:], "inner"),
        contexts,
        bigram_cols[:2],
    )
    bigram_name_parts = [
        "pair",
        F.length("previous"),
        F.col("previous_kind"),
        F.col("kind"),
    ]
    return union_all(
        [
            to_model_entries(
                unigrams, F.col("word"), ["alone", F.col("kind")], F.col("share")
            ),
            to_model_entries(
                contexts,
                F.col("previous"),
                ["escape", F.col("previous_kind")],
                backoff_probability(),
            ),
            to_model_entries(
                observed_bigrams,
                F.concat("previous", "word"),
                bigram_name_parts,
                smoothed_probability(),
            ),
        ]
    )


def to_model_entries(
    df: DataFrame, piece: Column, name_parts: list[str | Column], probability: Column
) -> DataFrame:
    """Convert each row to a model entry, named by joining ``name_parts`` with colons."""
    entry_name = F.concat_ws(":", *map(F.lit, name_parts)).alias("fact")
    return df.select(
        piece.alias("piece"), entry_name, to_cost(1 / probability).alias("cost")
    )


def smoothing_aggregates() -> list[Column]:
    """Return the per-context aggregates of outcome counts ``n`` used by the probabilities below."""
    return [F.sum("n").alias("seen"), (BACKOFF_WEIGHT * F.count("*")).alias("novel")]


def backoff_probability() -> Column:
    """Return the probability of backing off from a context to the unigram distribution."""
    return F.col("novel") / (F.col("seen") + F.col("novel"))


def smoothed_probability() -> Column:
    """Return the smoothed P(outcome | context) from count ``n`` and unigram probability ``share``."""
    return (F.col("n") + F.col("novel") * F.col("share")) / (
        F.col("seen") + F.col("novel")
    )
