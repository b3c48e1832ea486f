"""Detect passwords, keys and tokens using a trigram index, without running Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.joins import broadcast_if_small, unique_column_name
from fitwright.llm.spans import Rule, strip_span_text, find_matches, merge_spans
from fitwright.llm.trigrams import derive_query, search_postings, build_trigram_postings

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Generic secrets: assignments to sensitive names, cloud access keys and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda v: F.length(F.regexp_extract(v, _ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", lambda v: F.length(v) >= 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
    output: str = "spans",
) -> DataFrame:
    """Add an ``output`` column of all matched spans, sorted by start offset, then rule order.

    A rule's regex runs only on documents that contain its required trigrams, or on every document
    if it requires none. Pass ``postings`` to reuse a prebuilt index of these documents. Rows with
    a null id cannot be looked up and are scanned by every rule. Rows with duplicate ids are
    selected as candidates together, but each is verified against its own text. Null or empty
    text produces no spans.
    """
    derived_queries = {
        rule_id: derive_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {rule_id: query for rule_id, query in derived_queries.items() if query}
    index = build_trigram_postings(docs) if postings is None else postings
    join_key = unique_column_name(docs, "candidate_id")
    rule_ids_col = unique_column_name(docs, "candidate_rules")
    candidates = broadcast_if_small(
        search_postings(index, queries).toDF(join_key, rule_ids_col)
    )

    def scan_candidates(rule_id: int, rule: Rule) -> Column:
        spans = strip_span_text(find_matches(F.col("text"), rule))
        if rule_id not in queries:
            return spans
        is_candidate = F.col("doc_id").isNull() | F.array_contains(
            rule_ids_col, rule_id
        )
        return F.when(is_candidate, spans).otherwise(F.array())

    spans = merge_spans(
        [scan_candidates(rule_id, rule) for rule_id, rule in enumerate(rules)]
    )
    joined = docs.join(candidates, F.col("doc_id") == F.col(join_key), "left")
    return joined.withColumn(output, spans).drop(join_key, rule_ids_col)
