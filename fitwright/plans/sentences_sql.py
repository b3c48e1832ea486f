"""DuckDB SQL reference queries for :mod:`fitwright.plans.sentences`."""

from fitwright.plans.common_sql import build_query, token_hashes

# The recursive CTE scans each text backwards, keeping the top three paths from each later position.
_PATHS = """
vocabulary AS (SELECT word, freq FROM lexicon WHERE freq > 0 AND word <> ''),
totals AS (
    SELECT greatest(sum(freq), 1) AS total, greatest(max(length(word)), 1) AS longest
    FROM vocabulary
),
pieces AS (
    SELECT sentence_id, start, size, substr(text, start + 1, size) AS word
    FROM (SELECT *, unnest(range(length(text))) AS start FROM unspaced_sentences),
        (SELECT unnest(range(1, longest + 1)) AS size FROM totals)
    WHERE start + size <= length(text)
),
options AS MATERIALIZED (
    SELECT sentence_id, start, longest, coalesce(
        list({'word': word, 'cost': round(ln(total / freq) * 1e6)::BIGINT}) FILTER (freq > 0),
        list({'word': word, 'cost': round((ln(total) + 1) * 1e6)::BIGINT}) FILTER (size = 1)
    ) AS tokens
    FROM totals, pieces LEFT JOIN vocabulary USING (word) GROUP BY sentence_id, start, longest
),
walk(sentence_id, start, onward) AS (
    SELECT sentence_id, length(text), [[{'cost': 0::BIGINT, 'words': []::VARCHAR[]}]]
    FROM unspaced_sentences WHERE text <> ''
    UNION ALL
    SELECT walk.sentence_id, options.start, list_prepend(
        list_sort(flatten(list_transform(tokens, lambda t: list_transform(
            onward[length(t.word)],
            lambda p: {'cost': t.cost + p.cost, 'words': list_prepend(t.word, p.words)}
        ))))[1:3],
        onward[1:longest]
    )
    FROM walk JOIN options
        ON options.sentence_id = walk.sentence_id AND options.start = walk.start - 1
),
paths AS MATERIALIZED (
    SELECT sentence_id, rank::INTEGER AS rank, path.words AS words, path.cost AS cost_micros
    FROM (
        SELECT sentence_id, generate_subscripts(onward[1], 1) AS rank, unnest(onward[1]) AS path
        FROM walk WHERE start = 0
    )
),
tokens AS (SELECT sentence_id, unnest(words) AS token FROM paths WHERE rank = 1)"""

_NAMES = """
names AS (SELECT name, min(kind) AS kind FROM gazetteer GROUP BY name),
longest_runs AS MATERIALIZED (
    SELECT sentence_id, rank, i, n, name, kind
    FROM (
        SELECT sentence_id, rank, i, n, array_to_string(words[i:i + n - 1], '') AS name
        FROM (SELECT *, generate_subscripts(words, 1) AS i FROM paths),
            (SELECT unnest(range(1, greatest(max(length(name)), 1) + 1)) AS n FROM names)
        WHERE i + n - 1 <= len(words)
    ) LEFT JOIN names USING (name)
    WHERE kind IS NOT NULL OR n = 1
    QUALIFY n = max(n) OVER (PARTITION BY sentence_id, rank, i)
),
joined AS (
    SELECT *, 0::BIGINT AS start FROM longest_runs WHERE i = 1
    UNION ALL
    SELECT runs.*, joined.start + length(joined.name)
    FROM joined JOIN longest_runs AS runs
        ON runs.sentence_id = joined.sentence_id AND runs.rank = joined.rank
        AND runs.i = joined.i + joined.n
)"""

SHORTEST_PATH = build_query(
    _PATHS, "SELECT sentence_id, words, cost_micros FROM paths WHERE rank = 1"
)

N_SHORTEST_PATHS = build_query(_PATHS, "SELECT * FROM paths")

TAGGED_PATHS = build_query(
    _PATHS,
    _NAMES,
    """
SELECT sentence_id, rank, list(name ORDER BY i) AS words,
    list(coalesce(kind, 'none') ORDER BY i) AS tags, cost_micros
FROM joined JOIN paths USING (sentence_id, rank) GROUP BY sentence_id, rank, cost_micros""",
)

LISTED_NAMES = build_query(
    _PATHS,
    _NAMES,
    """
SELECT sentence_id, start::INTEGER AS start, name, kind
FROM joined WHERE rank = 1 AND kind IS NOT NULL""",
)

WORD_COUNTS = build_query(
    _PATHS,
    """
SELECT token AS word, count(*) AS n_occurrences, count(DISTINCT sentence_id) AS n_sentences,
    token IN (SELECT word FROM vocabulary) AS in_lexicon
FROM tokens GROUP BY token""",
)

TFIDF_FEATURES = build_query(
    _PATHS,
    token_hashes("tokens"),
    """
SELECT sentence_id, bucket, tf,
    tf * ln((n_sentences + 1) / (count(*) OVER (PARTITION BY bucket) + 1)) AS weight
FROM (SELECT count(*) AS n_sentences FROM unspaced_sentences WHERE text <> ''), (
    SELECT sentence_id, ((hash % 10000 + 10000) % 10000)::INTEGER AS bucket, count(*)::INTEGER AS tf
    FROM tokens JOIN hashes USING (token) GROUP BY ALL
)""",
)
