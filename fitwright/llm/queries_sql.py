"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

from fitwright.llm.quality_rules import THRESHOLDS, Threshold
from fitwright.llm.stop_words import STOP_WORDS

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_STOP_WORDS = [form for word in STOP_WORDS for form in (word, word.capitalize())]
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _rule_violation_sql(rule: Threshold) -> str:
    metric = f"{rule.count} / nullif({rule.per or 1}, 0)"
    limits = [
        (op, limit)
        for op, limit in (("<", rule.least), (">", rule.most))
        if limit is not None
    ]
    violation = " OR ".join(f"{metric} {op} {limit}::DOUBLE" for op, limit in limits)
    return f"CASE WHEN {violation} THEN '{rule.name}' END"


QUALITY_RULE_REPORT = rf"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN_SQL})
        ) AS lines,
        coalesce(array_to_string(words, ''), '') AS joined
    FROM documents
), windows AS (
    SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, words) AS n
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS i,
            unnest(list_transform(range(1, len(words) - 1), lambda j: words[j:j + 2])) AS words
        FROM parts
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS position FROM windows WHERE n > 1)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(joined) AS word_chars, len(lines) AS n_lines,
        len(regexp_extract_all(joined, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(joined, '[^\pL\pM]')) AS n_non_letters,
        len(regexp_extract_all(joined, '\p{{Lu}}')) AS n_capitals,
        len(list_filter(words, lambda w: w IN {_STOP_WORDS})) AS n_stop_words,
        coalesce(n, 0) AS n_repeat_words,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦▪]\s'))) AS n_bullet_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')))
            AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, list_filter(
        [{", ".join(map(_rule_violation_sql, THRESHOLDS))}], lambda name: name IS NOT NULL
    ) AS failed
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    len(failed) = 0 AS kept, failed
FROM judged
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
