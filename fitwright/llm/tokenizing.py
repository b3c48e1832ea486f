"""Tokenize full texts, caching token ids to avoid re-encoding repeated words.

Token ids are passed between stages as binary values of little-endian unsigned 32-bit integers.
Spark treats these as opaque bytes; read them with ``numpy.frombuffer(ids, ID_DTYPE)``.
"""

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fitwright.llm.texts import (
    sizes_to_offsets,
    hash_strings,
    pack_binary,
    cache_per_worker,
    to_bytes,
    unpack_binary,
)

ID_DTYPE = "<u4"

_CACHE_BYTES = 40 * 2**20
_CACHE_SLOTS = 2**23
_SLICES_PER_CALL = 64
_PROBE_TEXT = "It's 3.14, e.g.  two\n\nlines \u00a0 ΟΔΟΣ. Café, e\u0301, 'll...\t \n 漢字 ok.\n(x), y "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SliceCache:
    """Encodes texts as independent slices and stores their token ids in a size-bounded cache.

    The cache is a table of slices and token ids, indexed by hash slots that point to its rows.
    It uses a quarter of the memory of a dict and supports vectorized lookup of a whole chunk.
    """

    def __init__(self, encode_slices: Callable[[Sequence[bytes]], list[list[int]]]):
        self._encode_slices = encode_slices
        self._known = pa.record_batch({"slice": [b""], "ids": [b""]})
        self._row_in_slot = np.zeros(_CACHE_SLOTS, np.int32)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, slice_starts: np.ndarray
    ) -> pa.Array:
        """Encode the texts delimited by ``offsets`` in ``data``, splitting at ``slice_starts``."""
        slices = pack_binary(
            data, np.append(slice_starts, len(data))
        ).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._look_up(slices.dictionary).take(slices.indices), ID_DTYPE
        )
        return pack_binary(ids, id_offsets[np.searchsorted(slice_starts, offsets)])

    def _look_up(self, slices: pa.Array) -> pa.Array:
        while self._known.nbytes > _CACHE_BYTES:
            # Evict the newest rows, since frequent slices tend to be cached early.
            self._known = self._known[: len(self._known) * 3 // 4]
            self._row_in_slot[self._row_in_slot >= len(self._known)] = 0
        slots = hash_strings(slices) % _CACHE_SLOTS
        rows = self._row_in_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._known["slice"].take(rows), slices))
        rows[misses] = len(self._known) + np.arange(len(misses))
        self._row_in_slot[slots[misses]] = rows[misses]
        self._known = pa.concat_batches(
            [self._known, self._new_rows(slices.take(misses))]
        )
        return self._known["ids"].take(rows)

    def _new_rows(self, slices: pa.Array) -> pa.RecordBatch:
        batches = batched(to_bytes(slices), _SLICES_PER_CALL)
        id_lists = [ids for batch in batches for ids in self._encode_slices(batch)]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_DTYPE)
        offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return pa.record_batch({"slice": slices, "ids": pack_binary(ids, offsets)})


class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer to encode without truncation or added special tokens.

    Most tokenizers never merge a word with a following space, comma or full stop, so texts are
    split at those boundaries and the slices are cached. If splitting changes the token ids of a
    probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._cache = SliceCache(self._encode_slices)
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._encode(probe, by_word=True) == self._encode(
            probe, by_word=False
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return self._encode(texts, self._by_word)

    def _encode(self, texts: pa.Array, by_word: bool) -> pa.Array:
        data, offsets = unpack_binary(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if by_word:
            is_start[_find_word_ends(data)] = True
        return self._cache.encode(data, offsets, np.flatnonzero(is_start[:-1]))

    def _encode_slices(self, slices: Sequence[bytes]) -> list[list[int]]:
        texts = [text.decode() for text in slices]
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, specials_as_text: bool = False
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    Executors do not need a copy of the file. Special tokens that appear literally in a text are
    encoded as their special ids unless ``specials_as_text`` is set.
    """
    factory = partial(TextEncoder, specials_as_text=specials_as_text)
    return cache_per_worker(
        spark, factory, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def append_end_ids(encoded: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids and return the flat id array and text offsets."""
    ids, offsets = unpack_binary(encoded, ID_DTYPE)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word ends in UTF-8 data.

    A word ends at a comma or full stop after a letter, or at a space or newline after a visible
    character. Only one- and two-byte characters are classified. A missed boundary just produces
    a longer slice.
    """
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    positions = 2 + np.flatnonzero(
        (is_whitespace | (data == ord(",")) | (data == ord(".")))[2:]
    )
    lead = data[positions - 2].astype(np.int32)
    last = data[positions - 1].astype(np.int32)
    two_byte_char = np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0)
    prev_char = np.where(last < 0x80, last, two_byte_char)
    characters = np.arange(0x800, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    is_visible = ~np.strings.isspace(characters) & (characters > " ")
    return positions[
        np.where(is_whitespace[positions], is_visible[prev_char], is_letter[prev_char])
    ]
