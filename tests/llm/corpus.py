"""Helpers for small test corpora. All prose, corrupted text and identifiers are synthetic."""

import random
import struct
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score kept label evidence host path chance count digest root rank length ids start piece "
    "spans quality kind row_key learned_spans candidate_id candidate_rules unwanted_id _salt"
).split()

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "a",
        "a b",
        "a b c",
        "A b C d",
        "a a a a",
        "\x00 \x00",
    ],
    "It's 'we'll' 're I'M ''s 'd'v 3.14's \n\n  two  \n",
    "e\u0301 ÉÎ ΟΔΟΣ. İ \u212a \u00a0 x\u3000 y\u2028z\x1c\x85 ½Ⅷ٣",
    "\ufeff😀𠀥 漢字。<|endoftext|> end, <|startoftext|>.",
    "same line\nsame line\n \n \nsame line \r\n- item...\n• more…",
]

_SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve".split()


def prose(seed, n_words=120):
    """Generate sentences of random pseudowords mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (
            rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.3 else pseudoword
        )

    words = [generate_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def make_low_quality_text(seed, n_words=120):
    """Generate prose with one of several corruptions, selected by ``seed``."""
    words = prose(seed, n_words).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:4] * (n_words // 4)),
    ]
    return variants[seed % len(variants)]


def make_edge_case_rows(texts):
    """Build (ID, text) rows, adding edge-case texts, null IDs, duplicate IDs and duplicate rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[0]),
        (None, None),
        (-(2**62), texts[1]),
    ]


def make_documents_df(spark, rows, **columns):
    """Create a documents DataFrame from (ID, text) pairs. Omitted columns default to null."""
    ids, texts = (
        (list(column) for column in zip(*rows, strict=True)) if rows else ([], [])
    )
    dtypes = {"lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()}
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {
        n: pa.array(columns.get(n, [None] * len(ids)), dtype)
        for n, dtype in dtypes.items()
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def with_conflicting_columns(docs):
    """Add columns whose names collide with those used by the operators."""
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_labels_df(spark, rows, label_col):
    return spark.createDataFrame(list(rows), f"doc_id bigint, {label_col} int")


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids):
    return zlib.crc32(pack_token_ids(ids))
