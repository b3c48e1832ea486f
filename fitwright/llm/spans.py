"""Find, format and redact text spans using only built-in column expressions.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based and measured in code
points, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitwright.functions.arrays import let
from fitwright.llm.expressions import prefix_scan

CONTEXT_CHARS = 48

_UTF32_BYTES = 4
_UTF32_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


@dataclass(frozen=True)
class Rule:
    """A detection rule for one span kind: a Java regex and a predicate that validates matches.

    The pattern must never match the empty string. Matches are leftmost and non-overlapping.
    A match that fails validation is dropped, and its characters are not rescanned.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def find_matches(text: Column, rule: Rule) -> Column:
    """Return a rule's spans in order, each with its ``value`` and ``before``/``after`` context.

    Context is truncated at adjacent matches. Null text produces no spans.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(i: Column, ends: Column) -> Column:
            return F.struct(
                F.lit(rule.kind).alias("kind"),
                (ends[i + 1] - F.length(values[i])).alias("start"),
                ends[i + 1].alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        matches = let(
            ends, lambda ends: F.transform(values, lambda _, i: build_span(i, ends))
        )
        return F.filter(matches, lambda match: rule.accepts(match["value"]))

    def get_valid_spans(values: Column) -> Column:
        spans = let(F.split(text, rule.pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.exists(values, rule.accepts), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), get_valid_spans)


def merge_spans(span_arrays: Sequence[Column]) -> Column:
    """Concatenate span arrays and sort by start offset, breaking ties by input order."""
    keyed = F.transform(
        F.concat(*span_arrays),
        lambda span, i: F.struct(
            span["start"].alias("start"), i.alias("at"), span.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def strip_span_text(matches: Column) -> Column:
    """Drop the matched text and surrounding context from each span."""
    fields = ("kind", "start", "end")
    return F.transform(
        matches, lambda m: F.struct(*[m[name].alias(name) for name in fields])
    )


def prefix_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each sorted span and after the last one."""
    return prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def redact(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans with one marker. Spans must be sorted by start."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_pos = start * _UTF32_BYTES + 1
            n_bytes = (end - start) * _UTF32_BYTES
            segment = F.substring(utf32, byte_pos.cast("int"), n_bytes.cast("int"))
            # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            gap_with_marker = F.concat(
                slice_text(max_ends[i], span["start"]), F.lit(marker)
            )
            return F.when(span["start"] >= max_ends[i], gap_with_marker)

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    # UTF-32 allows constant-time indexing, whereas UTF-8 needs a scan from the start each time.
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_max_ends(spans), lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
