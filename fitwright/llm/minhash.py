"""Word shingling, MinHash signatures, LSH banding and similarity checks within a bounded block."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitwright.llm.texts import sizes_to_offsets, hash_strings, split_words

SIGNATURE_DTYPE = np.uint32

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
_SIGNATURE_MARGIN_SIGMAS = 5.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have at least ``percent`` % Jaccard similarity.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With
    the defaults, that is 3 in a million at the threshold and below 1 in 100 million from 0.85 up.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        ``shingle_words`` produces one shingle, and a text with no words produces none.
        """
        words, row_indices = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(row_indices) + padding * len(texts), np.uint64)
        hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
        padded[np.arange(len(row_indices)) + padding * row_indices] = hashes
        windows = _combine_hashes(
            [padded[i : len(padded) - padding + i] for i in range(padding + 1)]
        )

        n_words = np.bincount(row_indices, minlength=len(texts))
        starts = sizes_to_offsets(n_words + padding)[:-1]
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        return [
            _sorted_distinct(windows[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set, using multiply-add-shift hash functions."""
        shape = (2, self.bands * self.rows)
        multipliers, addends = np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        )
        minima = np.full((len(sets), shape[1]), np.iinfo(np.uint64).max)
        for row_minima, shingles in zip(minima, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> 32
                ) * multipliers
                hashes += addends
                np.minimum(row_minima, hashes.min(axis=0), out=row_minima)
        return (minima >> 32).astype(SIGNATURE_DTYPE)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of LSH bucket keys per signature by hashing each band with its number."""
        by_row = signatures.reshape(len(signatures), self.bands, self.rows).transpose(
            2, 0, 1
        )
        return _combine_hashes(
            [np.arange(1, self.bands + 1, dtype=np.uint64), *by_row]
        ).view(np.int64)

    def spanning_links(
        self, nodes: np.ndarray, signatures: np.ndarray, sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest connecting nodes with similar, non-empty sets.

        Pairs that are already connected are skipped. The rest are prefiltered by signature
        agreement, then verified by exact Jaccard similarity on their full sets.
        """
        threshold = self.percent / 100
        n_hashes = signatures.shape[1]
        margin = _SIGNATURE_MARGIN_SIGMAS * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        sizes = np.array([len(shingles) for shingles in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        shingle_ids = np.split(
            encoded.indices.to_numpy(), sizes_to_offsets(sizes)[1:-1]
        )
        shingle_mask = np.zeros(len(encoded.dictionary), bool)
        roots = nodes.copy()

        for i in range(len(nodes) - 1):
            candidates = i + np.flatnonzero(roots[i:] != roots[i])
            n_matching = (signatures[candidates] == signatures[i]).sum(axis=1)
            candidates = candidates[n_matching >= threshold * n_hashes - margin]
            if not len(candidates):
                continue
            shingle_mask[shingle_ids[i]] = True
            hits = shingle_mask.take(
                np.concatenate([shingle_ids[j] for j in candidates])
            )
            shingle_mask[shingle_ids[i]] = False
            n_shared = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * n_shared
                >= self.percent * (sizes[i] + sizes[candidates] - n_shared)
            ]
            root, *merged_roots = sorted({roots[i].item(), *roots[matches].tolist()})
            if merged_roots:
                roots[np.isin(roots, merged_roots)] = root
                yield from ((node, root) for node in merged_roots)


def _combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine arrays element-wise into an order-dependent 64-bit hash."""
    state = np.uint64(0)
    for part in parts:
        state = (state ^ part) * _ODD_MULTIPLIER
        state ^= state >> 29
    return state


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
