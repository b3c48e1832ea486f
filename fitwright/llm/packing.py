"""Bin packing of documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Spark builds a histogram of piece lengths,
:mod:`fitwright.llm.cutting_stock` computes a packing plan from it, and each piece is then assigned
to a slot by its rank among pieces of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.cutting_stock import Configuration, plan_bins
from fitwright.llm.joins import broadcast_if_small
from fitwright.llm.texts import (
    sizes_to_offsets,
    map_chunks,
    pack_binary,
    sanitized_text,
)
from fitwright.llm.tokenizing import broadcast_encoder, append_end_ids
from fitwright.operators.frames import create_local_df
from fitwright.operators.ranking import add_row_numbers
from fitwright.storage import materialize

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, n_pieces long, each long, first_sequence long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    keep_ids: bool = True,
    specials_as_text: bool = False,
) -> DataFrame:
    """Pack documents, returning one row per piece with its ``sequence_id`` and ``offset``.

    Each row also has ``doc_id``, the ``piece`` index, its ``start`` in the document, ``length``,
    the ``ids_crc32`` checksum and, if ``keep_ids`` is set, the token ``ids``. A null or empty text
    produces one piece containing only ``end_id``. Rows with null or duplicate ids are all packed.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, capacity, end_id, specials_as_text
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        return assign_pieces_to_sequences(pieces.drop("ids"), capacity)
    # Rank the pieces without their token ids, then join the tokens back on a surrogate key.
    keyed = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    assignments = assign_pieces_to_sequences(
        keyed.select("row", "doc_id", "piece", "length"), capacity
    )
    return keyed.join(
        broadcast_if_small(assignments.select("row", "sequence_id", "offset")), "row"
    ).drop("row")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``capacity`` tokens.

    The last piece of a text may be shorter.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, specials_as_text)

    def tokenize_and_split(doc_ids: pa.Array, texts: pa.Array) -> dict:
        token_ids, bounds = append_end_ids(encoder()(texts), end_id)
        n_pieces = -(-np.diff(bounds) // capacity)
        row_indices = np.repeat(np.arange(len(texts)), n_pieces)
        piece_indices = (
            np.arange(len(row_indices)) - sizes_to_offsets(n_pieces)[row_indices]
        )
        piece_bounds = np.append(
            bounds[row_indices] + piece_indices * capacity, len(token_ids)
        )
        return {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_bounds),
            "ids": pack_binary(token_ids, piece_bounds),
        }

    return map_chunks(docs, sanitized_text(), tokenize_and_split, _PIECE_SCHEMA)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and an ``offset`` to each piece.

    Pieces must be no longer than ``capacity``.
    """
    pieces = materialize(pieces)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        demand[length] = count
    slots = create_local_df(
        pieces.sparkSession, _build_slots(plan_bins(demand)), _SLOT_SCHEMA
    )

    # Ties come from duplicate document ids and are broken arbitrarily.
    ranked = add_row_numbers(pieces, ["length"], F.struct("doc_id", "piece"), "rank")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    # Safe to broadcast: like the plan, the slot table is bounded by capacity, not corpus size.
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("n_pieces"))
    )
    return assigned.withColumn("nth", rank_in_slot).select(
        *pieces.columns,
        F.expr("first_sequence + nth div each as sequence_id"),
        F.expr("offset + nth % each * length as offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with per-piece ``doc_ids`` and ``offsets`` for masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_slots(plan: Counter[Configuration]) -> list[tuple[int, ...]]:
    """Build one slot per configuration and piece length, with its assigned range of piece ranks."""
    slots, n_assigned, n_sequences = [], Counter(), 0
    for configuration, n_bins in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n_per_bin in Counter(configuration).items():
            slots.append(
                (
                    length,
                    n_assigned[length],
                    n_bins * n_per_bin,
                    n_per_bin,
                    n_sequences,
                    offset,
                )
            )
            n_assigned[length] += n_bins * n_per_bin
            offset += n_per_bin * length
        n_sequences += n_bins
    return slots
