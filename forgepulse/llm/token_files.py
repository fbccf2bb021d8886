"""Write and read a tokenized corpus as binary shards of patched frame-of-reference (PFOR) blocks.

    <folder>/shards/part-*    token ids of consecutive documents; see `TokenShard` for the format
    <folder>/manifest         Parquet, written last: each shard's offset, doc_id range and checksum

Texts are range-partitioned by `doc_id` in a single shuffle. Each task tokenizes and compresses its
partition. Spark commits the files, so any file system works and task retries are idempotent.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, xxhash64

from forgepulse.functions.columns import named_columns
from forgepulse.llm import arrays
from forgepulse.llm.columns import text_or_empty
from forgepulse.llm.pfor import PackedBlocks
from forgepulse.llm.tokenizing import TextEncoder
from forgepulse.operators.ranks import add_running_totals
from forgepulse.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    fallback_settings,
    materialize,
    measure,
)

MAGIC = b"PFORIDS1"
TEXT_BYTES_PER_TASK = 128 << 20
DECODED_IDS_PER_BATCH = 1 << 18

# Keep Arrow batches small: each has several off-heap copies, in both the JVM and Python.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(arrays.CHUNK_BYTES)
}

_HEADER, _HEADER_BYTES = "<8s4Q", 40
_SECTION, _SECTION_BYTES = "<II", 8
_SHARD_METADATA_COLUMNS = (
    "task",
    "number",
    "n_documents",
    "n_tokens",
    "first_doc_id",
    "last_doc_id",
    "crc32",
)


@dataclass(frozen=True)
class TokenShard:
    """A shard file of complete, sorted documents. `number` is its index within the writing `task`.

    All values are little-endian. The header is `MAGIC` and four 64-bit fields: task, number,
    document count and token count. Sections follow for `doc_ids`, the document `offsets`, and each
    array of the `PackedBlocks`. A section is a 32-bit item size and count, then the unsigned items,
    padded to eight bytes. Documents with a null id come last and have no entry in `doc_ids`.
    """

    task: int
    number: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    blocks: PackedBlocks

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> Self:
        """Parse a shard from a buffer, which may be memory-mapped. Token ids are decoded lazily."""
        magic, task, number, *_ = struct.unpack_from(_HEADER, content)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        sections, pos = [], _HEADER_BYTES
        for _ in range(2 + len(PackedBlocks._fields)):
            item_size, count = struct.unpack_from(_SECTION, content, pos)
            sections.append(
                np.frombuffer(content, f"<u{item_size}", count, pos + _SECTION_BYTES)
            )
            pos += _SECTION_BYTES + 8 * ceil(item_size * count / 8)
        doc_ids, offsets = (section.astype(np.int64) for section in sections[:2])
        return cls(task, number, doc_ids, offsets, PackedBlocks(*sections[2:]))

    def to_bytes(self) -> bytes:
        """Serialize the shard, using the smallest item size that fits each section's values."""
        counts = len(self.offsets) - 1, self.offsets[-1]
        parts = [struct.pack(_HEADER, MAGIC, self.task, self.number, *counts)]
        for values in (self.doc_ids.astype(np.uint64), self.offsets, *self.blocks):
            items = values.astype(
                f"<u{np.min_scalar_type(values.max(initial=0)).itemsize}"
            )
            padding = bytes(-items.nbytes % 8)
            parts += [struct.pack(_SECTION, items.itemsize, len(items)), items, padding]
        return b"".join(parts)

    def places(self, first_id: int, last_id: int) -> tuple[int, int]:
        """Return the index range [start, end) of documents with ids in [`first_id`, `last_id`]."""
        start = self.doc_ids.searchsorted(first_id)
        return int(start), int(max(start, self.doc_ids.searchsorted(last_id, "right")))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the concatenated token ids of the documents at indices [`start`, `end`)."""
        return self.blocks.values(int(self.offsets[start]), int(self.offsets[end]))


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory of token shards and their manifest."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per `shard` with `n_documents`, `n_tokens` and its `first_token` offset.

        `first_token` is relative to the whole corpus. `first_doc_id` and `last_doc_id` are null if
        no document has an id. `crc32` is the file's checksum.
        """
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `shard`, `offset` in that shard, `n_tokens` and `ids`.

        `ids` is a binary column of little-endian unsigned 32-bit token ids.
        """
        return _decode_files(_read_shard_files(self.spark, f"{self.folder}/shards"))

    def between(self, first_id: int, last_id: int) -> DataFrame:
        """Return the `documents` with ids from `first_id` to `last_id` inclusive, excluding nulls.

        Shards outside the range are pruned, and only the matching documents' blocks are decoded.
        """
        overlaps = (col("first_doc_id") <= last_id) & (col("last_doc_id") >= first_id)
        # Safe to collect: one row per file to read, and the driver has to list those files anyway.
        shard_rows = self.manifest().filter(overlaps).select("shard").collect()
        paths = [f"{self.folder}/shards/{row.shard}" for row in shard_rows]
        return _decode_files(_read_shard_files(self.spark, paths), (first_id, last_id))

    def problems(self) -> DataFrame:
        """Validate the shards against the manifest and return each failing `shard`, if any.

        `problem` is 'missing', 'damaged' or 'unlisted'. Corrupt bit-packed data decodes without
        error, so validate a copied dataset before training on it.
        """
        files = _read_shard_files(self.spark, f"{self.folder}/shards")
        checksums = files.select("shard", *named_columns(found="crc32(content)"))
        problem = (
            "if(found IS NULL, 'missing', if(crc32 IS NULL, 'unlisted', 'damaged'))"
        )
        mismatches = (
            self.manifest()
            .join(checksums, "shard", "full")
            .filter("NOT found <=> crc32")
        )
        return mismatches.select("shard", *named_columns(problem=problem))

    def with_starts(self, documents: DataFrame) -> DataFrame:
        """Add `start`, each document's token offset in the corpus. Drop `ids` first if possible."""
        joined = documents.join(self.manifest().select("shard", "first_token"), "shard")
        return joined.select(
            *documents.columns, *named_columns(start="first_token + offset")
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    percentile: float = 90,
    shard_text_bytes: int = 8 << 20,
    split_special_tokens: bool = False,
) -> TokenFiles:
    """Tokenize each full text, append `eos_id`, and write shards in `doc_id` order to a new folder.

    Each shard covers about `shard_text_bytes` of text, but documents never span shards.
    Null or empty text yields only `eos_id`, and invalid UTF-8 becomes replacement characters.
    Duplicate rows are preserved, ties on `doc_id` are broken by a hash of the text, and null ids
    sort last. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_and_pack(
        encoder: TextEncoder, texts: pa.Array
    ) -> tuple[np.ndarray, PackedBlocks]:
        ids, offsets = encoder.encode(texts)
        # Arrow's pool retains freed memory, making it unavailable to NumPy and the executor.
        pa.default_memory_pool().release_unused()
        ids = np.insert(ids, offsets[1:], eos_id)
        return offsets + np.arange(len(offsets)), PackedBlocks.of(ids, percentile)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, split_special_tokens)
        task = TaskContext.get().partitionId()
        for shard_index, batch in enumerate(_rebatch(batches, shard_text_bytes)):
            doc_ids = batch["doc_id"].drop_null().to_numpy()
            shard = TokenShard(
                task, shard_index, doc_ids, *encode_and_pack(encoder, batch["text"])
            )
            yield pa.record_batch({"content": [shard.to_bytes()]})
        pa.default_memory_pool().release_unused()

    shards = _range_partition_documents(docs).mapInArrow(build_shards, "content binary")
    # Spark has no raw binary writer, but the text writer emits values verbatim. It only adds
    # a trailing newline and the `.txt` extension.
    writer = shards.selectExpr("string(content)").write.option("maxRecordsPerFile", 1)
    with fallback_settings(spark, SHUFFLE_CLEANUP_SETTINGS | SMALL_BATCH_CONF):
        writer.text(f"{folder}/shards", compression="none")
    _build_manifest(_read_shard_files(spark, f"{folder}/shards")).write.parquet(
        f"{folder}/manifest"
    )
    return TokenFiles(spark, folder)


def _range_partition_documents(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        *named_columns(doc_id="bigint(doc_id)", text=make_valid_utf8(text_or_empty()))
    )
    total_bytes = measure(docs, size=F.sum(octet_length(text_or_empty()) + 8)).size or 0
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * max(1, round(total_bytes / TEXT_BYTES_PER_TASK / num_cores))
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    return texts.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_bytes` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk_slice in arrays.iter_chunk_slices(
            batch["text"], ceil(target_bytes / 8)
        ):
            buffer.append(batch[chunk_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_shard_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    files = spark.read.load(paths, "binaryFile").filter("length > 0")
    return files.select(
        *named_columns(shard="substring_index(path, '/', -1)"), "content"
    )


def _build_manifest(files: DataFrame) -> DataFrame:
    schema = ", ".join(
        ["shard string", *(f"{name} bigint" for name in _SHARD_METADATA_COLUMNS)]
    )
    metadata = materialize(files.mapInArrow(_describe_shards, schema))
    with_offsets = add_running_totals(
        metadata, [], col("task"), ["number"], ["n_tokens"]
    )
    output_columns = metadata.drop("task", "number").columns
    return with_offsets.selectExpr(*output_columns, "n_tokens_before AS first_token")


def _describe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["shard"], batch["content"]):
            shard = TokenShard.from_bytes(content.as_buffer())
            counts = len(shard.offsets) - 1, shard.offsets[-1]
            id_range = shard.doc_ids[[0, -1]] if len(shard.doc_ids) else (None, None)
            metadata = (
                shard.task,
                shard.number,
                *counts,
                *id_range,
                zlib.crc32(content.as_buffer()),
            )
            columns = [
                pa.repeat(name, 1),
                *(pa.array([value], pa.int64()) for value in metadata),
            ]
            yield pa.record_batch(columns, ["shard", *_SHARD_METADATA_COLUMNS])


def _decode_files(
    files: DataFrame, id_range: tuple[int, int] | None = None
) -> DataFrame:
    schema = "doc_id bigint, shard string, offset bigint, n_tokens bigint, ids binary"
    return files.mapInArrow(partial(_decode_batches, id_range=id_range), schema)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["shard"], batch["content"]):
            shard = TokenShard.from_bytes(content.as_buffer())
            doc_starts = shard.offsets[:-1]
            null_ids = pa.nulls(len(doc_starts) - len(shard.doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_ids])
            low, high = shard.places(*id_range) if id_range else (0, len(doc_starts))
            is_batch_start = arrays.run_start_mask(
                doc_starts[low:high] // DECODED_IDS_PER_BATCH
            )
            for start, end in pairwise(
                [*(low + np.flatnonzero(is_batch_start)).tolist(), high]
            ):
                offsets = shard.offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "shard": pa.repeat(name, end - start),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.pack(shard.ids(start, end), offsets - offsets[0]),
                    }
                )
