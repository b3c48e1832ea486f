"""Document quality scoring from text features and site-level priors.

An additive logistic model scores surface features of the text. The resulting likelihood ratio is
combined with the prior for the document's host and path from :mod:`fitwright.llm.site_priors`.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.joins import row_key
from fitwright.llm.site_priors import with_site_priors
from fitwright.llm.stop_words import STOP_WORDS
from fitwright.llm.texts import split_words, map_text_column
from fitwright.llm.training import (
    MAX_TRAINING_ROWS,
    base_log_odds,
    sample_by_hash,
    sample_labelled_docs,
    log_loss,
    minimize,
)
from fitwright.operators.batches import to_lists, to_matrix
from fitwright.storage import materialize

_KNOT_QUANTILES = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)
_REG_PARAM = 0.3
_MAX_STEPS = 200


@dataclass(frozen=True)
class QualityClassifier:
    """Models log odds as a sum of piecewise linear functions, one per text feature.

    Each function is constant outside its ``knots``, so outliers do not get extreme scores.
    """

    base_log_odds: float
    knots: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> Self:
        """Train on at most ``max_training_rows`` documents labeled 0 or 1 in ``labels``.

        If either class is missing, the model gives every text a log-likelihood ratio of zero.
        """
        sample = sample_labelled_docs(docs, labels, label, max_training_rows)
        features_col = map_text_column(
            lambda texts: to_lists(extract_text_features(texts)), "array<double>"
        )
        examples = materialize(
            sample.select("doc_id", "label", features_col.alias("shape"))
        )
        table = sample_by_hash(examples, max_training_rows).toArrow()
        targets = table["label"].to_numpy()
        prior_log_odds = base_log_odds(targets)
        if len(set(targets)) < 2:
            return cls(prior_log_odds, [], np.zeros(1))

        features = to_matrix(table["shape"])
        class_quantiles = [
            np.quantile(features[targets == target], _KNOT_QUANTILES, axis=0)
            for target in (0, 1)
        ]
        knots = [np.unique(column) for column in np.vstack(class_quantiles).T]
        basis = _piecewise_linear_basis(features, knots)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = log_loss(prior_log_odds + basis @ weights, targets)
            return (
                loss + _REG_PARAM * (weights @ weights) / 2,
                errors @ basis + _REG_PARAM * weights,
            )

        return cls(
            prior_log_odds,
            knots,
            minimize(objective, np.zeros(basis.shape[1]), _MAX_STEPS),
        )

    def evidence(self) -> Column:
        """Return the log-likelihood ratio of ``text`` for high versus low quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _piecewise_linear_basis(extract_text_features(texts), self.knots)
                @ self.weights
            )

        return map_text_column(score_batch, "double")


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, a quality ``score`` from 0 to 1 and a ``kept`` flag for each row.

    ``text_score`` is the probability of high quality given only the text; ``host_prior`` and
    ``path_prior`` are the probabilities given only the site. Null hosts are grouped as one host,
    and null paths as one path per host. A null or empty text is scored as having no words.
    ``text_hash`` identifies the scored text when ids are duplicated or null.
    """
    site_exprs = {"host": host, "path": path}
    site_cols = [
        F.coalesce(expr.cast("string"), F.lit("")).alias(name)
        for name, expr in site_exprs.items()
    ]
    text_cols = [
        row_key()["text_hash"].alias("text_hash"),
        classifier.evidence().alias("evidence"),
    ]
    scored = materialize(docs.select("doc_id", *site_cols, *text_cols))
    text_score = _sigmoid(F.col("evidence") + classifier.base_log_odds)
    prior = F.col("path_prior")
    score = _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    return with_site_priors(scored.withColumn("chance", text_score)).select(
        "doc_id",
        score.alias("score"),
        (F.round(score, 9) >= threshold).alias("kept"),
        F.col("chance").alias("text_score"),
        "host_prior",
        "path_prior",
        "text_hash",
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host, without ``www.`` or ``m.``, and the first directory of its path.

    Both are null if no host can be parsed.
    """
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(?:www|m)\.", ""
    )
    directory = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return host, F.when(host.isNotNull(), directory)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text.

    The features are log word count, mean word length, word category rates and n-gram repeat rates.
    """
    words, row_indices = split_words(texts)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy().astype(np.int64)
    word_features = [
        pc.utf8_length(vocabulary),
        pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS)),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.utf8_is_alpha(pc.utf8_trim(vocabulary, ".,;:\"'()")),
        pc.match_substring_regex(vocabulary, r"[#*$%&|<>{}~^=]"),
        pc.match_substring_regex(vocabulary, r"[0-9]"),
        pc.ends_with(vocabulary, "."),
    ]
    totals = [
        np.bincount(row_indices, np.asarray(feature)[word_ids], len(texts))
        for feature in word_features
    ]

    # Count repeated 1-, 2- and 3-grams: dictionary-encode each n-gram, then extend it by one word.
    ngram_ids = row_indices
    for offset in range(3):
        in_same_text = row_indices[offset:] == row_indices[: len(row_indices[offset:])]
        keys = ngram_ids[: len(in_same_text)] * len(vocabulary) + word_ids[offset:]
        ngram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeat = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
        totals.append(
            np.bincount(
                row_indices[: len(in_same_text)], is_repeat & in_same_text, len(texts)
            )
        )

    n_words = np.bincount(row_indices, minlength=len(texts))
    return np.column_stack(
        [np.log1p(n_words), *(total / n_words.clip(1) for total in totals)]
    )


def _piecewise_linear_basis(
    features: np.ndarray, knots: list[np.ndarray]
) -> np.ndarray:
    """Build the design matrix: an intercept and a centered, clipped ramp per knot interval."""
    ramps = [
        ((features[:, [i]] - k[:-1]) / np.diff(k)).clip(0, 1)
        for i, k in enumerate(knots)
    ]
    return np.hstack([np.ones((len(features), 1)), *(ramp - 0.5 for ramp in ramps)])


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
