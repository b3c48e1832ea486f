"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its lowercased words and their stems. A stem shared by several distinct words in
the text adds an extra term, which separates repeated abuse from one word that only resembles it.
Features are binary (term presence), so one abusive line has the same weight in a long text as in
a short one. The model learns a linear weight per term plus pairwise interactions, such as an
insult co-occurring with the mention of a group.

Any term can have a weight and factors, but the lasso penalty keeps most at zero. Training therefore
uses an active set, initialized with the cues: terms that predict toxicity on their own. It then
screens all terms and term pairs against the residuals, adds those whose gain exceeds their
penalty, and repeats until none are added.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.factorization import (
    FactorizationMachine,
    screen_interactions,
    pair_l1_cost,
    weight_l1_cost,
)
from fitwright.llm.near_duplicates import find_near_duplicates
from fitwright.llm.texts import (
    sizes_to_offsets,
    hash_strings,
    pack_binary,
    split_words,
    map_text_column,
    unpack_binary,
)
from fitwright.llm.training import (
    MAX_TRAINING_ROWS,
    sample_by_hash,
    sample_labelled_docs,
    sigmoid,
)
from fitwright.storage import materialize

THRESHOLD = 0.7
STEM_LETTERS = range(3, 9)

# Critical value of the G statistic at p = 0.0005.
_MIN_G_STATISTIC = 12.1
# Lasso penalties on a term's (weight, factors). Cues have already passed the G-test, and leaving
# their weights without a lasso penalty spreads the weight across co-occurring cues.
_CUE_PENALTIES = (0.0, 2.0)
_CONTEXT_PENALTIES = (4.0, 4.0)
_SCORING_BATCH_ROWS = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose features are the sorted 64-bit hashes in ``terms``."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_training_rows: int = MAX_TRAINING_ROWS,
        rank: int = 8,
    ) -> Self:
        """Train on at most ``max_training_rows`` documents labelled 0 or 1 in ``labels``.

        Duplicates count once. If there are no labels, every text scores 0.5.
        """
        sample = _deduplicate_examples(
            sample_labelled_docs(docs, labels, label_col, max_training_rows)
        )
        train_labels = sample_by_hash(
            sample.select("doc_id", "label"), max_training_rows
        ).toArrow()
        targets = train_labels["label"].to_numpy()
        terms = pair_terms = new_pair_terms = np.zeros(0, np.int64)
        machine = FactorizationMachine.constant(targets, rank)
        if targets.sum() in (0, len(targets)):
            return cls(terms, machine)

        postings = materialize(_build_postings(sample, train_labels))
        active = _collect_term_features(postings.filter("is_cue"), len(targets))
        while True:
            features = np.unpackbits(active.bits.T.copy(), axis=0, count=len(targets))
            is_fitted, in_new_pair = (
                np.isin(active.terms, subset) for subset in (terms, new_pair_terms)
            )
            machine = machine.refit(
                features, targets, active.penalties, is_fitted, in_new_pair
            )
            gradients, gains = machine.shortfalls(features, targets)
            terms, new_pair_terms = active.terms, pair_terms[:0]
            # Screen single terms, then pairs, then gradients. A missing term would show a gain in
            # any pair, and a missing pair's residuals would give thousands of spurious gradients.
            active = active.union(_select_terms_by_gain(postings, gains))
            if len(active.terms) > len(terms):
                continue
            pairs = _select_interaction_terms(postings, gains)
            new_pair_terms, pair_terms = np.setdiff1d(
                pairs.terms, pair_terms
            ), np.append(pair_terms, pairs.terms)
            active = active.union(
                pairs
                if len(new_pair_terms)
                else _select_terms_by_gradient(postings, gradients)
            )
            if len(active.terms) == len(terms) and not len(new_pair_terms):
                return cls(terms, machine)

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty text has no terms."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            features = _presence_matrix(
                self.terms, *_hashed_terms(texts, self.terms), len(texts)
            )
            return sigmoid(self.machine.margins(features))

        def score_texts(texts: pa.Array) -> pa.Array:
            batches = (
                texts[i : i + _SCORING_BATCH_ROWS]
                for i in range(0, len(texts), _SCORING_BATCH_ROWS)
            )
            return pa.array(np.concatenate([score_batch(batch) for batch in batches]))

        return map_text_column(score_texts, "double")


class _TermFeatures(NamedTuple):
    """Each term's hash, (weight, factor) penalties, and presence bitmap over the examples."""

    terms: np.ndarray
    penalties: np.ndarray
    bits: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        return self._make(field[selection] for field in self)

    def union(self, other: Self) -> Self:
        combined = self._make(map(np.concatenate, zip(self, other, strict=True)))
        return combined.take(np.unique(combined.terms, return_index=True)[1])


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label in each cluster of exact or near duplicates, with a new id.

    Duplicates would make their ordinary words look like cues. Near duplicates with different
    labels are both kept, because their differences are exactly what the model needs to learn.
    """
    keyed = sample.withColumn("doc_id", F.xxhash64("text", "label"))
    distinct = materialize(keyed.dropDuplicates(["doc_id"]))
    clusters = find_near_duplicates(distinct).join(
        distinct.select("doc_id", "label"), "doc_id"
    )
    representatives = clusters.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return distinct.join(
        F.broadcast(representatives.select("doc_id")), "doc_id", "left_semi"
    )


def _build_postings(sample: DataFrame, train_labels: pa.Table) -> DataFrame:
    """Return each ``term`` with its ``rows`` (indices into ``train_labels``) and ``is_cue`` flag."""
    indexed = train_labels.append_column(
        "row", pa.array(np.arange(len(train_labels), dtype=np.int32))
    )
    examples = F.broadcast(sample.sparkSession.createDataFrame(indexed))
    term = F.explode(map_text_column(_term_sets, "array<bigint>")).alias("term")
    occurrences = sample.select("doc_id", term).join(examples, "doc_id")
    postings = occurrences.groupBy("term").agg(
        F.collect_list("row").alias("rows"), F.sum("label").alias("toxic")
    )
    doc_freq = F.size("rows")
    g_stat = _g_statistic(
        F.col("toxic"),
        doc_freq,
        pc.sum(train_labels["label"]).as_py(),
        len(train_labels),
    )
    is_cue = (doc_freq > 1) & (g_stat >= _MIN_G_STATISTIC)
    return postings.select(
        "term", F.sort_array("rows").alias("rows"), is_cue.alias("is_cue")
    )


def _collect_term_features(postings: DataFrame, n_rows: int) -> _TermFeatures:
    """Collect postings to the driver as bit-packed features, sorted by term."""
    n_bytes = -(-n_rows // 8)

    @F.arrow_udf("binary")
    def to_bitmaps(lists: pa.Array) -> pa.Array:
        positions = (
            pc.list_parent_indices(lists).to_numpy() * 8 * n_bytes
            + lists.flatten().to_numpy()
        )
        bits = np.zeros(len(lists) * n_bytes, np.uint8)
        np.add.at(bits, positions // 8, (128 >> positions % 8).astype(np.uint8))
        return pack_binary(bits, np.arange(len(lists) + 1) * n_bytes)

    table = postings.select(
        "term", "is_cue", to_bitmaps("rows").alias("bits")
    ).toArrow()
    terms, is_cue, bits = table.sort_by("term").columns
    penalties = np.where(is_cue.to_numpy()[:, None], _CUE_PENALTIES, _CONTEXT_PENALTIES)
    return _TermFeatures(
        terms.to_numpy(),
        penalties,
        unpack_binary(bits.combine_chunks())[0].reshape(-1, n_bytes),
    )


def _select_terms_by_gain(postings: DataFrame, gains: np.ndarray) -> _TermFeatures:
    """Select terms whose gain exceeds the L1 cost of a large positive or negative weight."""
    max_gain = _map_term_sums(gains, lambda totals: totals.max(axis=1), "double")
    return _collect_term_features(
        postings.filter(max_gain > weight_l1_cost(_CONTEXT_PENALTIES[0])), len(gains)
    )


def _select_terms_by_gradient(
    postings: DataFrame, gradients: np.ndarray
) -> _TermFeatures:
    """Select terms whose weight or factor gradient norm exceeds its lasso penalty."""

    def exceeds_penalty(totals: np.ndarray) -> np.ndarray:
        norms = np.column_stack(
            [np.abs(totals[:, 0]), np.linalg.norm(totals[:, 1:], axis=1)]
        )
        return (norms > _CONTEXT_PENALTIES).any(axis=1)

    return _collect_term_features(
        postings.filter(_map_term_sums(gradients, exceeds_penalty, "boolean")),
        len(gradients),
    )


def _select_interaction_terms(postings: DataFrame, gains: np.ndarray) -> _TermFeatures:
    """Select the terms of all pairs whose gain exceeds the L1 cost of their factors.

    Gradients cannot reveal these pairs while both terms have zero factors. A pair's gain is bounded
    by the sum of positive gains over either term's examples, which prunes most candidates.
    """
    gain_bound = _map_term_sums(
        gains.clip(min=0), lambda totals: totals.max(axis=1), "double"
    )
    min_cost = pair_l1_cost(_CUE_PENALTIES[1], _CUE_PENALTIES[1])
    candidates = _collect_term_features(
        postings.filter(gain_bound > min_cost), len(gains)
    )
    return candidates.take(
        screen_interactions(candidates.bits, gains, candidates.penalties[:, 1])
    )


def _map_term_sums(
    values: np.ndarray, func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Sum ``values`` over the rows containing each term, then apply ``func`` to the sums."""
    columns = values.T.copy()

    @F.arrow_udf(return_type)
    def aggregate_postings(lists: pa.Array) -> pa.Array:
        rows = lists.flatten().to_numpy()
        starts = sizes_to_offsets(lists.value_lengths().to_numpy())[:-1]
        totals = [np.add.reduceat(column[rows], starts) for column in columns]
        return pa.array(func(np.column_stack(totals)))

    return aggregate_postings("rows")


def _g_statistic(
    n_toxic: Column, doc_freq: Column, total_toxic: int, total_examples: int
) -> Column:
    """Return a term's G statistic against the label, or 0 unless the association is positive."""
    base_rate = total_toxic / total_examples

    def deviance(positives: Column, size: Column) -> Column:
        cells = (
            (positives, size * base_rate),
            (size - positives, size * (1 - base_rate)),
        )
        return sum(
            F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))
            for observed, expected in cells
        )

    statistic = 2 * (
        deviance(n_toxic, doc_freq)
        + deviance(total_toxic - n_toxic, total_examples - doc_freq)
    )
    return F.when(n_toxic > doc_freq * base_rate, statistic).otherwise(0.0)


def _hashed_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each distinct term in each text, ordered by row.

    A stem shared by several words adds a term that is the bitwise complement of the stem's hash.
    """
    words, rows = _distinct_words(texts)
    unique_words = words.dictionary
    stems = (pc.utf8_slice_codeunits(unique_words, 0, n) for n in STEM_LETTERS)
    forms = pa.concat_arrays([unique_words, *stems]).dictionary_encode()
    hashes = hash_strings(forms.dictionary).view(np.int64)
    form_ids = (
        forms.indices.to_numpy().reshape(1 + len(STEM_LETTERS), len(unique_words)).T
    )

    mask = pc.utf8_length(unique_words).to_numpy()[:, None] > [0, *STEM_LETTERS]
    if vocabulary is not None:
        mask &= np.asarray(
            pc.is_in(hashes, pa.array(np.append(vocabulary, ~vocabulary)))
        )[form_ids]
    forms_by_word = pa.LargeListArray.from_arrays(
        sizes_to_offsets(mask.sum(axis=1)), form_ids[mask]
    )
    rows, form_ids, n_words = _count_by_row(forms_by_word.take(words.indices), rows)
    terms = np.column_stack([hashes[form_ids], ~hashes[form_ids]])
    return terms[n_words[:, None] > [0, 1]], np.repeat(rows, n_words.clip(max=2))


def _distinct_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return each text's distinct words and their row indices. Each unique token is split once."""
    tokens, rows = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+")
    words = parts.flatten().dictionary_encode()
    words_by_token = pa.ListArray.from_arrays(parts.offsets, words.indices)
    rows, word_ids, _ = _count_by_row(words_by_token.take(tokens.indices), rows)
    return pa.DictionaryArray.from_arrays(word_ids, words.dictionary), rows


def _count_by_row(
    lists: pa.Array, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, 32-bit list element) pairs and their counts."""
    pairs = (
        rows[pc.list_parent_indices(lists).to_numpy()] << 32
        | lists.flatten().to_numpy()
    )
    distinct, counts = (field.to_numpy() for field in pc.value_counts(pairs).flatten())
    return distinct >> 32, distinct & 0xFFFFFFFF, counts


def _term_sets(texts: pa.Array) -> pa.Array:
    hashes, rows = _hashed_terms(texts)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hashes)


def _presence_matrix(
    terms: np.ndarray, hashes: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    columns = pc.index_in(hashes, pa.array(terms))
    matrix = np.zeros((n_rows, len(terms)), bool)
    matrix[rows[np.asarray(columns.is_valid())], columns.drop_null().to_numpy()] = True
    return matrix
