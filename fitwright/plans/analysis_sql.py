"""DuckDB SQL for word bigram counts over the annotated corpus."""

from fitwright.plans.common_sql import draw

_TEXT = "array_to_string(list_transform(tokens, lambda t: t.word), '')"

WORD_PAIRS = f"""
WITH training AS (
    SELECT list_transform(tokens, lambda t: t.word) AS words FROM tagged_sentences
    WHERE len(list_filter(tokens, lambda t: t.word <> '' AND t.tag <> '')) = len(tokens)
        AND len(tokens) > 0 AND {draw(_TEXT)} < 0.8
), pairs AS (
    SELECT unnest(list_prepend('', words)[:len(words)]) AS previous, unnest(words) AS word
    FROM training
)
SELECT previous, word, count(*) AS n_pair,
    (sum(count(*)) OVER (PARTITION BY previous))::BIGINT AS n_previous,
    count(*) OVER (PARTITION BY previous) AS n_successors
FROM pairs GROUP BY previous, word
"""
