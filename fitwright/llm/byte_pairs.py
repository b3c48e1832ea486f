"""Byte-level BPE encoding and decoding using a rank file.

Each line of the file contains a Base64-encoded token and its rank, which is also its token ID.
"""

import base64
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.pretokenizer import Pretokenizer
from fitwright.llm.texts import (
    sizes_to_offsets,
    map_chunks,
    pack_binary,
    cache_per_worker,
    unpack_binary,
    sanitized_text,
)
from fitwright.llm.tokenizing import ID_DTYPE, SliceCache

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Load a rank file. It must contain all 256 single-byte tokens so any text can be encoded."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"{path} has no rank for the bytes {missing}.")
    return ranks


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each document, returning its ``doc_id``, token ``ids`` and token byte ``offsets``.

    IDs and offsets are binary columns of little-endian uint32 values. Tokens ``i`` to ``j - 1``
    decode to the bytes from offset ``i`` to offset ``j``. Null or empty text produces no tokens,
    and special tokens are not recognized.
    """
    get_encoder = cache_per_worker(docs.sparkSession, BytePairEncoder, ranks)

    def encode(doc_ids: pa.Array, texts: pa.Array) -> dict:
        ids, offsets = get_encoder()(texts)
        return {"doc_id": doc_ids, "ids": ids, "offsets": offsets}

    return map_chunks(
        docs, sanitized_text(), encode, "doc_id bigint, ids binary, offsets binary"
    )


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode token IDs, returning each row's ``doc_id``, ``ids`` and ``decoded`` bytes.

    The result is binary because a token may end inside a multibyte character. Null ``ids`` are
    treated as empty, and an ID missing from ``ranks`` raises an error.
    """
    get_vocab = cache_per_worker(encoded.sparkSession, _tokens_by_id, ranks)

    def decode(doc_ids: pa.Array, packed: pa.Array) -> dict:
        ids, bounds = unpack_binary(packed, ID_DTYPE)
        tokens = get_vocab().take(ids)
        if tokens.null_count:
            raise ValueError("Some ids are not in the vocabulary.")
        data, offsets = unpack_binary(tokens)
        return {
            "doc_id": doc_ids,
            "ids": packed,
            "decoded": pack_binary(data, offsets[bounds]),
        }

    ids = F.coalesce("ids", F.lit(b""))
    return map_chunks(encoded, ids, decode, "doc_id bigint, ids binary, decoded binary")


class BytePairEncoder:
    """BPE encoder that pre-tokenizes text into slices and caches each slice's encoding."""

    def __init__(self, ranks: Ranks):
        self._pretokenizer = Pretokenizer()
        self._cache = SliceCache(
            lambda slices: [merge_pairs(piece, ranks) for piece in slices]
        )
        self._token_bytes = (
            pc.binary_length(_tokens_by_id(ranks)).fill_null(0).to_numpy()
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token IDs and token byte offsets for each text."""
        data, bounds = unpack_binary(texts)
        encoded = self._cache.encode(
            data, bounds, self._pretokenizer.slice_starts(data, bounds)
        )
        ids, id_bounds = unpack_binary(encoded, ID_DTYPE)
        chunk_offsets = sizes_to_offsets(self._token_bytes.take(ids))[:-1]
        offsets = chunk_offsets - np.repeat(bounds[:-1], np.diff(id_bounds))
        return encoded, pack_binary(offsets.astype(ID_DTYPE), id_bounds)


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode a slice by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    A heap of candidate pairs keeps the runtime near linear, even for multi-megabyte slices.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Linked list indexed by token start offset: the token's end and the previous token's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [(get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
    heap = [pair for pair in heap if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
