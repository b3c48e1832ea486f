"""Personal data (PII) detection from seed rules and learned context patterns, with no Python UDFs.

Strict rules find the seeds: well-formed email addresses, IP addresses, card and phone numbers.
The words next to a seed or any other identifier-like string form lexical patterns, such as
``call me _``. Pattern and identifier scores are then bootstrapped iteratively, following Agichtein
and Gravano, "Snowball" (2000): a pattern is trusted if most of its distinct identifiers are of one
kind, and an unlabeled identifier inherits the kind and confidence of its best trusted pattern.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.arrays import let
from fitwright.llm.joins import broadcast_if_small, row_key, unique_column_name
from fitwright.llm.spans import (
    Rule,
    strip_span_text,
    find_matches,
    merge_spans,
    prefix_max_ends,
)
from fitwright.llm.stop_words import STOP_WORDS
from fitwright.operators.lookup import lookup_join
from fitwright.storage import materialize

LEARNED_PREFIX = "likely_"

_SPAN_BYTES = 128
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]{1,3}"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


def _is_identifier(value: Column) -> Column:
    return F.length(value).between(6, 64) & (
        (F.length(_extract_digits(value)) >= 4) | value.contains("@")
    )


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
SEED_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(_extract_digits(v)).between(9, 15),
    ),
)
# Candidate identifiers: tokens containing a digit or an @, or groups of digits.
_IDENTIFIER_RULE = Rule(
    "unknown",
    r"(?<![\p{L}._%+/-])[\p{L}._%+/-]*+(?:\((?=[0-9]{1,4}\)))?[0-9@]"
    r"(?:[._%+/-]*+[\p{L}0-9@]|(?<=[0-9])[\x20()]{1,2}[0-9])*+",
    _is_identifier,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence threshold, smoothing and iteration limit for pattern bootstrapping.

    A pattern's confidence is the summed score of its distinct identifiers of one kind, divided by
    its total distinct identifier count plus the smoothing term ``doubt``. This keeps a few chance
    seed matches, or many duplicates of one seed, from producing high confidence. Iteration stops
    early once a round adds no trusted patterns.
    """

    min_confidence: float = 0.65
    doubt: float = 2.0
    max_rounds: int = 4


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    output: str = "spans",
) -> DataFrame:
    """Add an ``output`` column with all personal data spans, sorted by start and then by kind.

    Seeds take their kind from ``SEED_RULES``. An identifier that overlaps no seed and occurs in a
    trusted pattern is labeled ``likely_<kind>``. A null or empty text has no spans. Rows are keyed
    on both id and text, so null and duplicate ids are supported.
    """
    mentions = materialize(find_mentions(docs))
    unlabeled = mentions.filter(F.col("kind").isNull()).drop("kind")
    matched = lookup_join(
        unlabeled, learn_patterns(mentions, settings), ["pattern"], "inner"
    )
    kind = F.concat(
        F.lit(LEARNED_PREFIX), F.max(F.struct("confidence", "kind"))["kind"]
    )
    learned_spans = matched.groupBy("row_key", "start", "end").agg(kind.alias("kind"))
    spans_by_row = learned_spans.groupBy("row_key").agg(
        F.collect_list(F.struct("kind", "start", "end"))
    )

    join_key = unique_column_name(docs, "row_key")
    learned_col = unique_column_name(docs, "learned_spans")
    spans_by_row = broadcast_if_small(
        spans_by_row.toDF(join_key, learned_col),
        F.sum(F.size(learned_col)) * _SPAN_BYTES,
    )
    # Match seeds before the join so that texts are not shuffled unless the caller selects them.
    with_seeds = docs.withColumns(
        {output: strip_span_text(_find_rule_matches(SEED_RULES)), join_key: row_key()}
    )
    joined = with_seeds.join(spans_by_row, join_key, "left")
    spans = merge_spans([F.col(output), F.coalesce(learned_col, F.array())])
    return joined.withColumn(output, spans).drop(join_key, learned_col)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per identifier mention and ``pattern``. ``kind`` is null except for seeds."""

    def drop_seed_overlaps(matches: Column, max_ends: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            next_start = F.coalesce(F.get(matches, i + 1)["start"], match["end"])
            is_disjoint = (max_ends[i] <= match["start"]) & (match["end"] <= next_start)
            return is_disjoint | (match["kind"] != _IDENTIFIER_RULE.kind)

        return F.filter(matches, should_keep)

    matches = let(
        _find_rule_matches((*SEED_RULES, _IDENTIFIER_RULE)),
        lambda spans: let(
            prefix_max_ends(spans), lambda max_ends: drop_seed_overlaps(spans, max_ends)
        ),
    )
    keyed = docs.select(row_key().alias("row_key"), "text")
    return keyed.select("row_key", F.inline(matches)).select(
        "row_key",
        "start",
        "end",
        F.lower("value").alias("value"),
        F.nullif(F.col("kind"), F.lit(_IDENTIFIER_RULE.kind)).alias("kind"),
        F.explode(_context_patterns(F.lower("before"), F.lower("after"))).alias(
            "pattern"
        ),
    )


def learn_patterns(
    mentions: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each trusted ``pattern`` with its predicted ``kind`` and its ``confidence``."""
    edges = materialize(
        mentions.groupBy("pattern", "value").agg(F.min("kind").alias("kind"))
    )
    votes = edges.withColumn("score", F.col("kind").isNotNull().cast("double"))
    seed_votes = votes.filter(F.col("kind").isNotNull())
    unlabeled = edges.filter(F.col("kind").isNull()).drop("kind")

    trusted = _select_confident_patterns(votes, settings)
    n_trusted = 0
    for _ in range(settings.max_rounds - 1):
        n_previous, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_previous:
            break
        best = F.max(F.struct(F.col("confidence").alias("score"), "kind")).alias("best")
        scored = (
            lookup_join(unlabeled, trusted, ["pattern"], "inner")
            .groupBy("value")
            .agg(best)
        )
        learned_votes = lookup_join(
            unlabeled, materialize(scored.select("value", "best.*")), ["value"]
        )
        trusted = _select_confident_patterns(
            seed_votes.unionByName(learned_votes), settings
        )
    return trusted


def _select_confident_patterns(
    votes: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    by_kind = votes.groupBy("pattern", "kind").agg(
        F.sum("score").alias("support"), F.count("*").alias("n_values")
    )
    best = F.max(F.struct("support", "kind"))
    # Round so that floating-point summation order cannot push a pattern across the threshold.
    confidence = F.round(best["support"] / (F.sum("n_values") + settings.doubt), 9)
    scored = by_kind.groupBy("pattern").agg(
        best["kind"].alias("kind"), confidence.alias("confidence")
    )
    return materialize(scored.filter(F.col("confidence") >= settings.min_confidence))


def _find_rule_matches(rules: tuple[Rule, ...]) -> Column:
    """Return the sorted matches of all rules.

    Every match requires a digit or an @, so most prose can be skipped.
    """
    text = F.col("text")
    matches = merge_spans([find_matches(text, rule) for rule in rules])
    return F.when(text.rlike("[0-9@]"), matches).otherwise(F.array())


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the unigram and bigram before an identifier and the bigram after it.

    Patterns containing only stop words are dropped.
    """

    def extract_words(context: Column, regex: str) -> Column:
        return F.regexp_extract_all(
            F.regexp_extract(context, regex, 0), F.lit(r"\p{L}+"), 0
        )

    placeholder = F.array(F.lit("_"))
    candidates = F.array(
        F.concat(
            extract_words(before, rf"\p{{L}}++{_WORD_SEPARATOR_PATTERN}\z"), placeholder
        ),
        F.concat(
            extract_words(before, rf"(?:\p{{L}}++{_WORD_SEPARATOR_PATTERN}){{2}}\z"),
            placeholder,
        ),
        F.concat(
            placeholder,
            extract_words(after, rf"\A(?:{_WORD_SEPARATOR_PATTERN}\p{{L}}++){{2}}"),
        ),
    )
    informative = F.filter(
        candidates, lambda tokens: F.exists(tokens, lambda w: ~w.isin("_", *STOP_WORDS))
    )
    return F.transform(informative, lambda tokens: F.array_join(tokens, " "))
