"""A model of place and organization names, trained on a gazetteer and annotated text.

A name is either known from one of these sources, a vocabulary word used as a name, or a new
out-of-vocabulary (OOV) spelling of any length. The probability of each case is estimated from the
annotated text. In an OOV name, each character is conditioned on its distance from the end, which
captures suffixes such as "-ville" or "Bank" without requiring one. Costs are stored as model
entries, as in :mod:`fitwright.operators.word_pairs`.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.operators.frames import create_local_df, union_all
from fitwright.operators.lookup import lookup_join
from fitwright.operators.word_pairs import (
    ENTITY_TYPES,
    backoff_probability,
    to_model_entries,
    smoothed_probability,
    smoothing_aggregates,
)
from fitwright.storage import materialize

# Characters at least this far from a name's end share their statistics.
MAX_CHARS_REMAINING = 7

_LISTED_NAME_PSEUDOCOUNT = 1.0
_UNSEEN_LENGTH_PSEUDOCOUNT = 0.1


def name_facts(pairs: DataFrame, words: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Build ``name`` costs for whole tokens, and ``length`` and ``letter`` costs for OOV names."""
    observed = pairs.select("word", "kind", "n", F.lit(False).alias("listed"))
    known_names = observed.union(
        gazetteer.select("name", "kind", F.lit(0), F.lit(True))
    )
    known_names = known_names.filter(
        F.col("kind").isin(*ENTITY_TYPES) & (F.col("word") != "")
    )
    known_names = known_names.groupBy("word", "kind").agg(
        F.sum("n").alias("n"), F.max("listed").alias("listed")
    )
    names = materialize(
        known_names.join(words.select("word", "freq"), "word", "left").select(
            "word",
            "kind",
            F.length("word").alias("length"),
            F.isnotnull("freq").alias("is_word"),
            (F.col("n") + _LISTED_NAME_PSEUDOCOUNT * F.col("listed").cast("int")).alias(
                "uses"
            ),
            # Each name outside the gazetteer was once unseen, so it adds a count for unseen names.
            (~F.col("listed")).cast("int").alias("new"),
        )
    )
    # Safe to broadcast: like the other broadcast tables below, it has a few rows per entity type.
    totals = F.broadcast(
        names.groupBy("kind").agg(
            (F.sum("uses") + F.sum("new") + 1).alias("total"),
            (F.count_if(~F.col("is_word") & (F.col("new") == 1)) + 1).alias(
                "new_spellings"
            ),
            F.count_if(~F.col("is_word")).alias("n_spellings"),
        )
    )
    oov_names = names.filter(~F.col("is_word"))
    return union_all(
        [
            _known_name_costs(names, words, totals),
            _name_length_costs(oov_names, totals),
            _letter_costs(oov_names, words),
        ]
    )


def _known_name_costs(
    names: DataFrame, words: DataFrame, totals: DataFrame
) -> DataFrame:
    word_lengths = words.select("word", F.length("word").alias("length"))
    in_vocab_counts = (
        names.filter("is_word").groupBy("kind", "length").agg(F.sum("new").alias("new"))
    )
    rates = in_vocab_counts.filter("new > 0").join(
        word_lengths.groupBy("length").count(), "length"
    )
    candidates = lookup_join(word_lengths, materialize(rates), ["length"], "inner")
    pseudocounts = candidates.selectExpr("word", "kind", "new / count")
    counts = names.select("word", "kind", "uses").union(pseudocounts)
    smoothed_counts = (
        counts.groupBy("word", "kind")
        .agg(F.sum("uses").alias("uses"))
        .join(totals, "kind")
    )
    return to_model_entries(
        smoothed_counts,
        F.col("word"),
        ["name", F.col("kind")],
        F.col("uses") / F.col("total"),
    )


def _name_length_costs(oov_names: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the cost of starting an OOV name with ``to_go`` characters after the first."""
    prior_rows = product(
        ENTITY_TYPES, range(MAX_CHARS_REMAINING + 1), [_UNSEEN_LENGTH_PSEUDOCOUNT]
    )
    pseudocounts = create_local_df(
        oov_names.sparkSession, prior_rows, "kind string, to_go int, n double"
    )
    observed = oov_names.groupBy(
        "kind", F.least(F.col("length") - 1, F.lit(MAX_CHARS_REMAINING))
    ).count()
    counts = (
        pseudocounts.union(observed).groupBy("kind", "to_go").agg(F.sum("n").alias("n"))
    )
    probability = (
        F.col("new_spellings")
        / F.col("total")
        * F.col("n")
        / (F.col("n_spellings") + 1)
    )
    entry_name = ["length", F.col("kind"), F.col("to_go")]
    return to_model_entries(
        counts.join(totals, "kind"), F.lit(""), entry_name, probability
    )


def _letter_costs(oov_names: DataFrame, words: DataFrame) -> DataFrame:
    """Compute letter costs per context, meaning entity type and distance from the name's end.

    A letter unseen in a context backs off to that context's ``rare`` cost plus its unigram
    ``letter`` cost.
    """
    texts = oov_names.select("word", "kind").union(words.select("word", F.lit("")))
    reversed_letters = F.reverse(F.split("word", ""))
    letters = texts.select("kind", F.posexplode(reversed_letters).alias("at", "letter"))
    chars_remaining = F.least("at", F.lit(MAX_CHARS_REMAINING)).alias("to_go")
    counts = materialize(
        letters.groupBy("kind", chars_remaining, "letter").agg(F.count("*").alias("n"))
    )
    unigram_probability = F.sum("n") / (counts.agg(F.sum("n")).first()[0] or 1)
    unigrams = counts.groupBy("letter").agg(unigram_probability.alias("share"))
    contexts = (
        counts.filter(F.col("kind") != "")
        .groupBy("kind", "to_go")
        .agg(*smoothing_aggregates())
    )
    observed = counts.join(F.broadcast(contexts), ["kind", "to_go"]).join(
        unigrams, "letter"
    )
    context_cols = [F.col("kind"), F.col("to_go")]
    return union_all(
        [
            to_model_entries(unigrams, F.col("letter"), ["letter"], F.col("share")),
            to_model_entries(
                contexts, F.lit(""), ["rare", *context_cols], backoff_probability()
            ),
            to_model_entries(
                observed,
                F.col("letter"),
                ["letter", *context_cols],
                smoothed_probability(),
            ),
        ]
    )
