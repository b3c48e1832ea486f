"""Heuristic quality filters: a table of thresholds compiled into one projection.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Everything is a
built-in expression, so the filter needs no Python worker and no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.functions.arrays import let
from fitwright.llm.expressions import count_where
from fitwright.llm.stop_words import STOP_WORDS

WINDOW_WORDS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*+[-*•‣◦▪]\s"


class Threshold(NamedTuple):
    """Inclusive bounds on a ``count``, or on its ratio to the count named by ``per``.

    A ratio with a zero denominator never violates the threshold.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# Reject texts that are too short to evaluate or are mostly repetition.
BASE_THRESHOLDS = (
    Threshold("length", "n_words", least=50),
    Threshold("repetition", "n_repeat_words", per="n_words", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", least=3, most=12),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("non_letters", "n_non_letters", per="word_chars", most=0.3),
    Threshold("capitals", "n_capitals", per="word_chars", most=0.4),
    Threshold("stop_words", "n_stop_words", per="n_words", least=0.04),
    Threshold("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    output: str = "quality",
) -> DataFrame:
    """Add an ``output`` struct column with each text's counts, ``failed`` rules and ``kept`` flag.

    Words are split on ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a trigram
    that occurs more than once. All counts are 0 for a null or empty text.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            F.when(_violates_threshold(counts, rule), rule.name) for rule in thresholds
        ]
        return let(
            F.filter(F.array(*violations).cast("array<string>"), F.isnotnull),
            lambda failed: counts.withField("failed", failed).withField(
                "kept", F.size(failed) == 0
            ),
        )

    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = let(
        words, lambda w: let(lines, lambda ls: _compute_text_counts(w, ls, stop_words))
    )
    return docs.withColumn(output, let(counts, evaluate_rules))


def _violates_threshold(counts: Column, rule: Threshold) -> Column:
    value = F.try_divide(counts[rule.count], counts[rule.per] if rule.per else F.lit(1))
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _compute_text_counts(
    words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(characters: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(characters),
            "n_symbols": F.regexp_count(characters, F.lit(_SYMBOL_PATTERN)),
            "n_non_letters": F.regexp_count(characters, F.lit(r"[^\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(characters, F.lit(r"\p{Lu}")),
            "n_stop_words": count_where(words, lambda word: word.isin(stop_word_forms)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(_BULLET_PATTERN)
            ),
            "n_ellipsis_lines": count_where(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return let(F.array_join(words, ""), build_counts)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams makes duplicates adjacent. Their positions are then sorted so that words in
    overlapping n-grams are counted once.
    """

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return F.struct(text.alias("text"), start.alias("at"))

    def find_duplicate_positions(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(ngrams, i - 1)
            next_ngram = F.get(ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    count = let(
        let(F.sort_array(ngrams), find_duplicate_positions), count_covered_words
    )
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)
