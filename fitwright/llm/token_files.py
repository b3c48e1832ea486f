"""Store a tokenized corpus as flat binary files that a training loop can memory-map.

The output directory contains shards, each made up of three headerless little-endian files:

- ``<shard>.tokens``: the documents' concatenated token ids, as unsigned 16- or 32-bit integers;
- ``<shard>.offsets``: unsigned 64-bit document start offsets, followed by the final end offset;
- ``<shard>.docs``: each document's id as a signed 64-bit integer, then a byte that is 1 if null.

The ``manifest`` Parquet table lists the shards in order, each with its ``base``: the total token
count of all preceding shards. Every task attempt writes to a unique file name and only successful
attempts are listed, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitwright.llm.texts import (
    CHUNK_BYTES,
    iter_chunks,
    limit_batch_bytes,
    pack_binary,
    weighted_slices,
    sanitized_text,
)
from fitwright.llm.tokenizing import ID_DTYPE, broadcast_encoder, append_end_ids
from fitwright.session import task_count
from fitwright.storage import qualify_path

_OFFSET_DTYPE = np.dtype("<u8")
_DOC_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_SHARD_SCHEMA = (
    "number bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize all texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    ``path`` must be a new directory that PyArrow can access from every executor. Like any other
    output path, it resolves to Spark's default file system if it has no scheme. Null or empty text
    is written as just ``end_id``. Null ids sort first, and rows with duplicate ids are all written,
    ordered deterministically by text hash. Returns the manifest, which is empty for empty input.
    """
    spark, path = docs.sparkSession, qualify_path(docs.sparkSession, path)
    limit_batch_bytes(spark)
    get_encoder = broadcast_encoder(spark, tokenizer_file, specials_as_text)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (doc_ids, *append_end_ids(get_encoder()(texts), end_id))
            for doc_ids, texts in iter_chunks(batches)
        )
        shard = _write_shard(path, TaskContext.get().partitionId(), id_bytes, encoded)
        if shard["n_documents"]:
            yield pa.RecordBatch.from_pylist([shard])

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA)
    # This unpartitioned window is small: it holds one row per input partition.
    preceding_shards = Window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = shards.withColumn(
        "base", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    )
    manifest.write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, which has one row per shard.

    Columns: ``number``, ``name``, ``id_bytes``, ``n_documents``, ``n_tokens`` and ``base``.
    """
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``."""
    path = qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(path, shard)

    shards = read_manifest(spark, path).repartitionByRange(task_count(spark), "number")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.mapInArrow(read_partition, schema)


def _write_shard(
    path: str,
    shard_number: int,
    id_bytes: int,
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> dict:
    filesystem, root = _resolve_filesystem(path)
    filesystem.create_dir(root)
    name = f"shard-{shard_number:06d}-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{root}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{root}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_DTYPE))
        for doc_ids, ids, offsets in encoded:
            tokens_file.write(ids.astype(f"<u{id_bytes}"))
            offsets_file.write((n_tokens + offsets[1:]).astype(_OFFSET_DTYPE))
            fields = [np.asarray(doc_ids.fill_null(0)), np.asarray(doc_ids.is_null())]
            docs_file.write(np.rec.fromarrays(fields, dtype=_DOC_DTYPE).tobytes())
            n_documents += len(doc_ids)
            n_tokens += len(ids)
    return {
        "number": shard_number,
        "name": name,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _read_shard(path: str, shard: dict) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(path)
    with (
        filesystem.open_input_file(f"{root}/{shard['name']}.tokens") as tokens_file,
        filesystem.open_input_file(f"{root}/{shard['name']}.offsets") as offsets_file,
        filesystem.open_input_file(f"{root}/{shard['name']}.docs") as docs_file,
    ):
        shard_offsets = np.frombuffer(offsets_file.read_buffer(), _OFFSET_DTYPE).astype(
            np.int64
        )
        records = np.frombuffer(docs_file.read_buffer(), _DOC_DTYPE)
        for row_slice in weighted_slices(
            np.diff(shard_offsets) * shard["id_bytes"], CHUNK_BYTES
        ):
            offsets = shard_offsets[row_slice.start : row_slice.stop + 1]
            data = tokens_file.read_buffer(
                (offsets[-1] - offsets[0]) * shard["id_bytes"]
            )
            ids = np.frombuffer(
                data, f"<u{shard['id_bytes']}", count=offsets[-1] - offsets[0]
            )
            doc_ids = pa.array(
                records["doc_id"][row_slice].copy(), mask=records["is_null"][row_slice]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_binary(ids.astype(ID_DTYPE), offsets - offsets[0]),
                }
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a file system and path, using mmap locally and range reads remotely."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
