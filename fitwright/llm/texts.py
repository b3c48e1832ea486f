"""Helpers for processing text with NumPy and Arrow in size-bounded chunks within Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few chunks, unless the session already sets a limit.

    Spark defaults to 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(4 * CHUNK_BYTES))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def map_chunks(
    df: DataFrame,
    payload: Column,
    func: Callable[[pa.Array, pa.Array], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``func(doc_ids, payloads)`` to each chunk of ``df`` and return its output columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, payloads in iter_chunks(batches):
            yield pa.record_batch(func(doc_ids, payloads))

    limit_batch_bytes(df.sparkSession)
    projected = df.select(F.col("doc_id").cast("bigint"), payload.alias("payload"))
    return projected.mapInArrow(map_partition, schema)


def map_text_column(func: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, producing one small value per row."""

    @F.arrow_udf(data_type)
    def map_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _iter_chunk_slices(texts)]
        )

    limit_batch_bytes(SparkSession.active())
    return map_texts(sanitized_text())


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns in chunks holding about ``CHUNK_BYTES`` of the last column."""
    for batch in batches:
        for row_slice in _iter_chunk_slices(batch.columns[-1]):
            yield batch[row_slice].columns


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[Any], T], data: Any
) -> Callable[[], T]:
    """Broadcast bounded-size ``data`` and lazily call ``factory`` on it once per Python worker.

    The result lives as long as the broadcast, so its caches are reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack_binary(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat ``dtype`` array and their offsets within it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``flat`` at ``offsets`` into a binary array. The inverse of :func:`unpack_binary`."""
    offsets_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return all words in order, along with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    is_nonempty = (
        pc.binary_length(words.dictionary).to_numpy()[words.indices.to_numpy()] > 0
    )
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string or binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes(strings)), np.uint64, len(strings)
    )


def to_bytes(strings: pa.Array) -> list[bytes]:
    """Convert string or binary values to Python bytes. Much faster than ``to_pylist``."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    for row_slice in weighted_slices(pc.binary_length(values).to_numpy(), CHUNK_BYTES):
        yield row_slice
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
