"""Tests for secret and PII detection. All credentials, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitwright.llm import queries
from fitwright.llm.personal_data import BootstrapConfig, find_personal_data
from fitwright.llm.secret_scan import BASE_RULES, RULES, find_secrets
from fitwright.llm.spans import Rule, redact
from fitwright.llm.trigrams import derive_query, build_trigram_postings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "ApiKey",
    "to\u212aen",
    "secret",
    "=",
    ": ",
    '"',
    " ",
]
SECRET_FRAGMENTS += [
    "AKIA",
    "ABCDEF",
    "0123456789abcdef",
    "0123456789abcdef",
    "😀",
    "İ",
    "x-y.z",
    "\n",
]
PII_FRAGMENTS = [
    "a@b.c",
    "_x",
    "@",
    ".",
    "255.0",
    ".1",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "-",
]
PII_FRAGMENTS += [
    "+1 (555) ",
    "555-0100",
    " ",
    "𠀥",
    "9.9.9.9",
    "+",
    "79927398713",
    "0",
    "\n",
]


def reference_regex_spans(text, patterns):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def make_fuzz_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=size)) for size in [12] * 600 + [20_000]]


def spans_by_id(spans_df):
    return {
        row.doc_id: [(s.kind, row.text[s.start : s.end]) for s in row.spans]
        for row in spans_df.collect()
    }


@pytest.mark.parametrize(
    ("find", "kinds", "parts"),
    [
        (find_secrets, SECRET_PATTERNS, SECRET_FRAGMENTS),
        (find_personal_data, PII_PATTERNS, PII_FRAGMENTS),
    ],
    ids=["secrets", "personal_data"],
)
def test_spans_match_reference_regex_scan(spark, either_way, find, kinds, parts):
    rows = make_edge_case_rows(make_fuzz_texts(parts))
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    spans_df = find(docs_df)
    assert spans_df.columns == docs_df.columns
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(spans_df))
    actual = Counter(
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind in kinds),
            row.row_key,
        )
        for row in spans_df.collect()
    )
    assert actual == Counter(
        (doc_id, reference_regex_spans(text, kinds), "extra") for doc_id, text in rows
    )
    assert {span[0] for _, spans, _ in actual for span in spans} == set(kinds)


@pytest.mark.parametrize("find", [find_secrets, find_personal_data])
def test_handles_empty_input_and_long_repetitive_text(spark, find):
    assert find(make_documents_df(spark, [])).collect() == []
    texts = [
        "z" * 300_000 + " 1",
        "1 " * 150_000,
        "+" + "1." * 150_000,
        "a@" + "z." * 150_000 + "z",
    ]
    counts_df = find(make_documents_df(spark, list(enumerate(texts)))).select(
        "doc_id", F.size("spans")
    )
    expected = [0, 0, 37_500, 1] if find is find_personal_data else [0] * 4
    assert sorted(counts_df.collect()) == list(enumerate(expected))


@pytest.mark.parametrize(
    ("report", "kinds"),
    [
        (queries.secret_report, SECRET_PATTERNS),
        (queries.personal_data_report, PII_PATTERNS),
    ],
    ids=["secrets", "personal_data"],
)
def test_report_span_counts_and_hashes_match_reference(
    spark, medium_tables, report, kinds
):
    texts = dict(
        spark.read.parquet(f"{medium_tables}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    for row in report(spark, medium_tables).collect():
        spans = reference_regex_spans(texts.pop(row.doc_id), kinds)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert not texts


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [rule.kind for rule in RULES if not derive_query(rule.pattern)] == ["hex"]
    assert derive_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert derive_query("ab[cd]e|x+yzw").trigrams() == {
        "abc",
        "bce",
        "abd",
        "bde",
        "yzw",
    }
    for pattern in [
        "abc|d",
        "(abc)*",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cde",
        "[a-z&&b]cde",
    ]:
        assert derive_query(pattern) is None


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", "[a-c]", ".", "é", r"\d"]),
    lambda inner: (
        st.lists(inner, min_size=2, max_size=4).map("".join)
        | st.builds("(?:{}|{})".format, inner, inner)
        | st.builds(
            "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        )
    ),
    max_leaves=7,
)


@settings(deadline=None, database=None, max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True)).lower()
    query = derive_query(pattern)
    assert query is None or query.holds(text.__contains__)


def test_persisted_index_prefilters_candidate_documents(spark, tmp_path):
    token = "ghp_" + "X" * 36
    docs_df = make_documents_df(
        spark, [(1, f"a {token} zz"), (2, f"{token} zz"), (3, "db://user:made-up@host")]
    )
    build_trigram_postings(docs_df.where("doc_id != 2")).write.parquet(
        str(tmp_path / "index")
    )
    spans_df = find_secrets(
        docs_df, [*RULES, Rule("z", "z+")], spark.read.parquet(str(tmp_path / "index"))
    )
    assert spans_by_id(spans_df) == {
        1: [("github_token", token), ("z", "zz")],
        2: [("z", "zz")],
        3: [("url_password", "://user:made-up@")],
    }
    assert spans_by_id(find_secrets(docs_df, [Rule("z", "z+")]))[1] == [("z", "zz")]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    line = f"\ufeff😀 token='{'ab' * 20}'\ufeff, AKIA{'Z' * 12}"
    spans_df = find_secrets(
        make_documents_df(
            spark, list(enumerate([(line + "\n") * 300, line, "", None]))
        ),
        BASE_RULES,
    )
    expected = "\ufeff😀 #'\ufeff, #"
    redacted_df = spans_df.select("doc_id", redact(spans_df.text, spans_df.spans, "#"))
    assert dict(redacted_df.collect()) == {
        0: (expected + "\n") * 300,
        1: expected,
        2: "",
        3: None,
    }


def test_pattern_bootstrapping_finds_unseen_identifiers(spark, either_way):
    local_numbers = [f"555-01{n:02d}" for n in range(20)]
    texts = [f"Please ring +1 202 555 02{n:02d}." for n in range(100)]
    texts += [f"Do ring {number}." for number in local_numbers] + [
        f"Our hotline: {n}." for n in local_numbers
    ]
    texts += [f"See invoice {100_000 + n}." for n in range(9)] + [
        "See invoice +1 202 555 0100."
    ]
    texts += ["Fax +1 202 555 0100."] * 50 + [
        f"Of the +1 202 555 03{n:02d}." for n in range(50)
    ]
    eval_texts = [
        "Just ring (020) 7946 0000.",
        "Hotline: 555-0199",
        "An invoice 555-0198",
        "Fax 555-0197",
    ]
    rows = [
        *enumerate([*eval_texts, "Of the 555-0196", "Do ring twice"]),
        *enumerate(texts, 100),
    ]

    def detect_spans(max_rounds):
        spans_df = find_personal_data(
            make_documents_df(spark, rows), BootstrapConfig(max_rounds=max_rounds)
        )
        return {
            doc_id: spans
            for doc_id, spans in spans_by_id(spans_df.where("doc_id < 100")).items()
            if spans
        }

    first_round_spans = {0: [("likely_phone", "(020) 7946 0000")]}
    assert detect_spans(1) == first_round_spans
    assert detect_spans(4) == first_round_spans | {1: [("likely_phone", "555-0199")]}
