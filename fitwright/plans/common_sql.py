"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules provide a straightforward reference implementation of each query, without the
optimisations in the Spark code, so that tests can compare the two results.
"""

_DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

REGRESSION_ERRORS = """
    count(prediction) AS n_test,
    avg((actual - prediction) ** 2) AS mse,
    sqrt(avg((actual - prediction) ** 2)) AS rmse,
    avg(abs(actual - prediction)) AS mae,
    CASE WHEN min(least(actual, prediction)) > -1 THEN sqrt(avg(
        CASE WHEN least(actual, prediction) > -1 THEN (ln(actual + 1) - ln(prediction + 1)) ** 2 END
    )) END AS rmsle,
    count(*) FILTER (least(actual, prediction) <= -1) AS n_invalid
"""

# Requires fits(fit, loss, iterations, step_size, penalty) and training(fit, label, x).
# Defines descent(fit, iteration, w, change, done) and fitted, the final iteration of each fit.
GRADIENT_DESCENT = """
descent(fit, iteration, w, change, done) AS (
    SELECT fit, 0, list_transform(any_value(x), lambda v: 0::DOUBLE), 0::DOUBLE, false
    FROM training GROUP BY fit
    UNION ALL
    SELECT fit, t, list(new ORDER BY j), sqrt(sum((new - old) ** 2)),
        t = iterations
        OR (t > 1 AND sqrt(sum((new - old) ** 2)) < 0.001 * greatest(sqrt(sum(new ** 2)), 1))
    FROM (
        SELECT fit, t, iterations, j, old, old * (1 - rate * penalty) - rate * avg(slope * v) AS new
        FROM (
            SELECT fit, t, iterations, penalty, step_size / sqrt(t) AS rate,
                CASE loss
                    WHEN 'logistic' THEN 1 / (1 + exp(least(-margin, 700))) - label
                    WHEN 'hinge' THEN if((2 * label - 1) * margin < 1, 1 - 2 * label, 0)
                    ELSE margin - label
                END AS slope,
                generate_subscripts(x, 1) AS j, unnest(x) AS v, unnest(w) AS old
            FROM (
                SELECT *, iteration + 1 AS t, list_inner_product(w, x) AS margin
                FROM descent JOIN training USING (fit) JOIN fits USING (fit) WHERE NOT done
            )
        )
        GROUP BY fit, t, iterations, j, old, rate, penalty
    )
    GROUP BY fit, t, iterations
),
fitted AS (SELECT fit, iteration AS iterations_run, w FROM descent WHERE done)
"""


def build_query(*parts: str) -> str:
    """Build a query from common table expressions (CTEs) followed by a final ``SELECT``."""
    return f"WITH RECURSIVE {', '.join(part.strip() for part in parts[:-1])}\n{parts[-1].strip()}"


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite decimal, yielding null if it is invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{_DECIMAL}') AND isfinite({value}), {value}, NULL)"


def draw(key: str) -> str:
    """Return SQL that hashes ``key`` into [0, 1) for train/test split and fold assignment."""
    return f"(('0x' || left(md5('123:' || {key}), 8))::BIGINT / 4294967296)"


def split_fields(text: str, separator: str) -> str:
    """Return SQL to split ``text``, dropping trailing empty fields. Empty text yields one field."""
    trimmed = f"rtrim({text}, {separator})"
    return f"if({text} <> '' AND {trimmed} = '', []::VARCHAR[], string_split({trimmed}, {separator}))"


def token_hashes(token_table: str) -> str:
    """Build the CTE hashes(token, hash) with Spark's Murmur3 hash of each distinct ``token``."""
    modulus = 2**32

    def rotate_left(value: str, bits: int) -> str:
        return (
            f"((({value}) * {2**bits}) % {modulus} + ({value}) // {2 ** (32 - bits)})"
        )

    def fmix_step(value: str, bits: int, factor: int) -> str:
        return f"xor({value}, {value} // {2**bits}) * {factor} % {modulus}"

    mixed_block = f"{rotate_left(f'block * {0xCC9E2D51} % {modulus}', 15)} * {0x1B873593} % {modulus}"
    return f"""
hashes AS (
    SELECT token, if(h3 >= {2**31}, h3 - {modulus}, h3)::BIGINT AS hash FROM (
        SELECT token, {fmix_step("h0", 16, 0x85EBCA6B)} AS h1,
            {fmix_step("h1", 13, 0xC2B2AE35)} AS h2, {fmix_step("h2", 16, 1)} AS h3
        FROM (
            SELECT token, xor(len(b), list_reduce(
                list_transform(range(len(b) // 4), lambda i:
                    b[4 * i + 1] + 256 * (b[4 * i + 2] + 256 * (b[4 * i + 3] + 256 * b[4 * i + 4])))
                || list_transform(b[len(b) // 4 * 4 + 1:], lambda v:
                    if(v < 128, v, v + {modulus - 256})),
                lambda h, block:
                    ({rotate_left(f"xor(h, {mixed_block})", 13)} * 5 + {0xE6546B64}) % {modulus},
                42::HUGEINT
            )) AS h0
            FROM (
                SELECT token, list_transform(regexp_extract_all(hex(token), '..'),
                    lambda pair: ('0x' || pair)::INTEGER::HUGEINT) AS b
                FROM (SELECT DISTINCT token FROM {token_table})
            )
        )
    )
)"""


def curve_areas(cte_name: str, scores_query: str) -> str:
    """Build cte_name(fit, n_thresholds, area_pr, area_roc) from a query of (fit, score, label)."""
    return f"""
{cte_name} AS (
    SELECT fit, count(*) AS n_thresholds,
        if(max(tp) > 0 AND max(fp) > 0, sum(d_tp * (p + p_before) / 2) / max(tp), NULL) AS area_pr,
        if(max(tp) > 0 AND max(fp) > 0, sum(d_fp * (tp + tp_before) / 2) / max(tp) / max(fp), NULL)
            AS area_roc
    FROM (
        SELECT *, lag(p, 1, p) OVER down AS p_before, lag(tp, 1, 0) OVER down AS tp_before
        FROM (
            SELECT *, sum(d_tp) OVER down AS tp, sum(d_fp) OVER down AS fp, tp / (tp + fp) AS p
            FROM (
                SELECT fit, score, count(*) FILTER (label = 1) AS d_tp,
                    count(*) FILTER (label = 0) AS d_fp
                FROM ({scores_query}) AS scored(fit, score, label) GROUP BY fit, score
            )
            WINDOW down AS (PARTITION BY fit ORDER BY score DESC)
        )
        WINDOW down AS (PARTITION BY fit ORDER BY score DESC)
    )
    GROUP BY fit
)"""
