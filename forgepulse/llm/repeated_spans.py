"""Exact substring deduplication: remove passages that already occur in an earlier document.

A *window* is a substring of the minimum match length. No single task can index the whole corpus,
so windows are partitioned into bounded *shards* such that equal windows are always co-located:

1. A window's *anchor* is its minimizer, the smallest hash among its shorter substrings. Equal
   windows have equal anchors, and adjacent windows usually do too.
2. Anchors are counted across the corpus. Windows with a unique anchor cannot be duplicates.
3. The remaining windows are sharded by the position of their anchor's first occurrence. These
   positions are adjacent for a copied passage, so it is shuffled as one contiguous piece.
4. Each shard finds its equal windows by interval expansion on a Burrows-Wheeler transform.

An anchor that is too frequent for one shard is *hot*. To avoid skew, its windows are first
deduplicated within each block, and only the block's first occurrence is shuffled, to a shard keyed
by that window. These occurrences are then tree-reduced: each level deduplicates a bounded group of
blocks and passes the group's first occurrence to the next level.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from forgepulse.llm import arrays
from forgepulse.llm.blocks import DocumentBlocks, Fingerprints, GlobalCounts, tree_shape
from forgepulse.llm.burrows_wheeler import prefix_classes

MAX_ANCHOR_BYTES = 24
SLICE_BYTES = 1 << 15
INDEX_BYTES = 1 << 18

# A shard covers first occurrences in a range of 2^15, 2^11 or 2^7 bytes, for anchors that occur up
# to 2^5, 2^9 or 2^13 times. This keeps shards near one megabyte. More frequent anchors are hot.
SHARD_LEVELS = np.array([5, 9, 13])
SHARD_BITS = 20

NO_ID = np.iinfo(np.int64).max

# The sign bit flags the shards of hot windows.
HOT_ANCHOR = np.iinfo(np.int64).min

# `places` holds one or more positions in a block. `passage` is null for a confirmed duplicate.
_PASSAGE_SCHEMA = (
    "shard bigint, doc_id bigint, block bigint, places array<bigint>, size bigint, "
)
_PASSAGE_SCHEMA += "passage binary"
_SPAN_SCHEMA = "block bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
)
_RESULT_SCHEMA += "kept binary"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also occurs in a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte ranges (end
    exclusive) and the `kept` bytes, which may end mid-character. Matches are evaluated against the
    original input, may overlap, and never cross document boundaries.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicates within
    one text or between rows with the same id are kept. Null ids sort last. Texts of any length are
    searched in full. Empty input returns no rows, and other columns are ignored.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    blocks = DocumentBlocks.of(docs)
    counts = blocks.tally(partial(_count_anchors, length=min_bytes))
    passages = blocks.receive(
        counts, partial(_extract_shared_passages, length=min_bytes), _PASSAGE_SCHEMA
    )
    fan_in, depth = tree_shape(blocks.num_blocks)
    for level in range(1, depth):
        deduplicate = partial(_deduplicate_passages, length=min_bytes)
        passages = _in_shards(passages, fan_in**level).mapInArrow(
            deduplicate, _PASSAGE_SCHEMA
        )
    sharded_df = _in_shards(passages, blocks.num_blocks)
    spans = sharded_df.mapInArrow(
        partial(_find_repeated_spans, length=min_bytes), _SPAN_SCHEMA
    )
    return blocks.receive(spans, _cut, _RESULT_SCHEMA)


def _in_shards(passages: DataFrame, blocks_per_group: int) -> DataFrame:
    """Repartition by shard and sort by shard and id. A hot window gets one shard per block group."""
    block_group = expr(f"block DIV {blocks_per_group}")
    hot_shard = xxhash64("passage", block_group).bitwiseOR(HOT_ANCHOR)
    shard = when(col("shard") < 0, hot_shard).otherwise(col("shard"))
    keyed_df = passages.withColumn("shard", shard)
    return keyed_df.repartition("shard").sortWithinPartitions("shard", "doc_id")


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows within a document, each with a start, window count and label."""

    starts: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    @classmethod
    def of_windows(cls, starts: np.ndarray, labels: np.ndarray | int) -> Self:
        return cls(starts, np.ones_like(starts), np.broadcast_to(labels, starts.shape))

    def take(self, selection: np.ndarray) -> Self:
        return _WindowRuns(
            self.starts[selection], self.counts[selection], self.labels[selection]
        )

    def merged(self) -> Self:
        """Merge adjacent runs that have the same label."""
        is_start = arrays.run_start_mask(
            self.labels, self.starts - arrays.lengths_to_offsets(self.counts)[:-1]
        )
        start_indices = np.flatnonzero(is_start)
        return self.take(start_indices)._replace(
            counts=np.add.reduceat(self.counts, start_indices)
        )


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor (minimizer hash) of each window in `data`."""
    width = min(MAX_ANCHOR_BYTES, (length + 1) // 2)
    word_hashes = arrays.splitmix64(
        arrays.sliding_uint64(data) << np.uint64(8 * max(0, 8 - width))
    )
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in [*range(0, width - 8, 8), max(0, width - 8)]:
        hashes = (
            hashes * arrays.ODD_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        )
    covered, hashes_per_window = 1, length - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> _WindowRuns:
    """Group all windows that lie within a single document into runs labelled by anchor."""
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    num_windows = max(0, len(data) - length + 1)
    for offset in range(0, num_windows, SLICE_BYTES):
        hashes = _window_anchors(
            data[offset : offset + SLICE_BYTES + length - 1], length
        )
        run_starts = np.flatnonzero(
            arrays.run_start_mask(hashes) | is_boundary[offset : offset + len(hashes)]
        )
        starts.append(offset + run_starts)
        anchors.append(hashes[run_starts])
    starts = np.concatenate(starts)
    counts = np.diff(starts, append=num_windows)
    runs = _WindowRuns(starts, counts, arrays.splitmix64(np.concatenate(anchors)))
    return runs.take(starts < window_ends[_positions_to_rows(offsets, starts)])


def _positions_to_rows(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, places, side="right") - 1


def _count_anchors(texts: pa.Array, length: int) -> Fingerprints:
    """Count anchor occurrences. Periodic text has long single-anchor runs, which count as several."""
    runs = _anchor_runs(*arrays.flatten_strings(texts), length)
    anchors, first_indices, inverse = np.unique(
        runs.labels, return_index=True, return_inverse=True
    )
    counts = np.bincount(inverse, np.ceil(runs.counts / length))
    return Fingerprints(anchors, counts, runs.starts[first_indices])


def _extract_shared_passages(
    docs: pa.RecordBatch, answers: pa.Table, length: int
) -> pa.Table:
    """Extract a block's candidate duplicate windows as passages keyed by shard."""
    data, offsets = arrays.flatten_strings(docs["text"])
    doc_ids = docs["key"].field("doc_id").fill_null(NO_ID).to_numpy()

    def build_passages(
        runs: _WindowRuns, places: pa.Array | None = None, confirmed: bool = False
    ) -> pa.Table:
        sizes = runs.counts + length - 1
        if places is None:
            places = pa.ListArray.from_arrays(np.arange(len(sizes) + 1), runs.starts)
        texts = arrays.substrings(data, runs.starts, sizes)
        return pa.table(
            {
                "shard": runs.labels.astype(np.int64),
                "doc_id": doc_ids[_positions_to_rows(offsets, runs.starts)],
                "block": pa.repeat(docs["block"][0], len(sizes)),
                "places": places,
                "size": sizes,
                "passage": pa.nulls(len(sizes), pa.binary()) if confirmed else texts,
            }
        )

    sharded_runs, hot_runs = _route_to_shards(
        _anchor_runs(data, offsets, length), GlobalCounts.read(answers)
    )
    tables = [build_passages(sharded_runs)]
    hot_passages = build_passages(hot_runs)
    for chunk in arrays.iter_chunk_slices(hot_passages["passage"].combine_chunks()):
        classes, repeated = _match(hot_passages[chunk], length)
        places = arrays.concat_ranges(hot_runs.starts[chunk], hot_runs.counts[chunk])
        duplicate_runs = _WindowRuns.of_windows(
            places[repeated], docs["block"][0].as_py()
        )
        tables.append(build_passages(duplicate_runs.merged(), confirmed=True))
        tables.append(
            build_passages(*_deduplicate_windows(places[~repeated], classes[~repeated]))
        )
    return pa.concat_tables(tables)


def _route_to_shards(
    runs: _WindowRuns, global_counts: GlobalCounts
) -> tuple[_WindowRuns, _WindowRuns]:
    """Drop runs with a unique anchor and split the rest into shard-labelled runs and hot runs."""
    anchor_ids = np.unique(runs.labels, return_inverse=True)[1]
    is_shared = global_counts.levels[anchor_ids] > 0
    runs = runs.take(is_shared)
    anchor_ids = anchor_ids[is_shared]
    first_positions = global_counts.homes[
        arrays.lengths_to_offsets(global_counts.levels > 0)[anchor_ids]
    ]
    tiers = np.searchsorted(SHARD_LEVELS, global_counts.levels[anchor_ids])
    is_hot = tiers == len(SHARD_LEVELS)
    buckets = first_positions >> (SHARD_BITS - SHARD_LEVELS.take(tiers, mode="clip"))
    runs = runs._replace(
        labels=np.where(is_hot, 0, buckets * len(SHARD_LEVELS) + tiers)
    )
    return runs.take(~is_hot).merged(), runs.take(is_hot).merged()


def _deduplicate_windows(
    places: np.ndarray, classes: np.ndarray
) -> tuple[_WindowRuns, pa.Array]:
    """Return one window per equivalence class, labelled as hot, and all positions of each class."""
    order = np.argsort(classes, kind="stable")
    class_starts = np.flatnonzero(arrays.run_start_mask(classes[order]))
    starts = places[order[class_starts]]
    positions_by_class = pa.ListArray.from_arrays(
        np.append(class_starts, len(order)), places[order]
    )
    return _WindowRuns.of_windows(starts, HOT_ANCHOR), positions_by_class


def _match(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, in order, each window's equivalence class and whether a smaller id also contains it."""
    doc_ids = rows["doc_id"].to_numpy()
    encoded = rows["passage"].combine_chunks().dictionary_encode()
    data, offsets = arrays.flatten_strings(encoded.dictionary)
    counts = rows["size"].to_numpy() - length + 1
    windows = arrays.concat_ranges(offsets[encoded.indices.to_numpy()], counts)
    classes = prefix_classes(data, length)[windows]
    window_doc_ids = np.repeat(doc_ids, counts)
    min_doc_ids = np.full(len(data), NO_ID)
    np.minimum.at(min_doc_ids, classes, window_doc_ids)
    return classes, min_doc_ids[classes] < window_doc_ids


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    return (spans for spans, _ in _match_shards(batches, length))


def _deduplicate_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the next tree level's input: first occurrences, and spans as confirmed duplicates."""
    for spans, first_occurrences in _match_shards(batches, length):
        duplicates = {
            "shard": spans["block"],
            "doc_id": np.full(len(spans), NO_ID),
            "block": spans["block"],
            "places": pa.ListArray.from_arrays(
                np.arange(len(spans) + 1), spans["start"]
            ),
            "size": pc.subtract(spans["end"], spans["start"]),
            "passage": pa.nulls(len(spans), pa.binary()),
        }
        yield pa.record_batch(duplicates, first_occurrences.schema)
        yield first_occurrences


def _match_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Find duplicates in passages sorted by shard and id, indexing a few shards at a time.

    Yields the repeated spans and the hot windows for which no earlier occurrence was found. A shard
    may continue in the next chunk, so its distinct passages are carried over.
    """
    carryover = []
    for batch in batches:
        known = batch.filter(batch["passage"].is_null())
        yield _build_spans(
            known, np.zeros(len(known), np.int64), known["size"].to_numpy()
        ), known[:0]
        batch = batch.filter(batch["passage"].is_valid())
        for chunk in arrays.iter_chunk_slices(batch["passage"], INDEX_BYTES):
            rows = batch[chunk]
            combined = pa.Table.from_batches([*carryover, rows])
            offsets = arrays.lengths_to_offsets(rows["size"].to_numpy() - length + 1)
            repeated = _match(combined, length)[1][-offsets[-1] :]
            is_first = (rows["shard"].to_numpy() < 0) & ~repeated[offsets[:-1]]
            yield _windows_to_spans(rows, offsets, repeated, length), rows.filter(
                is_first
            )
            last_shard = combined.filter(pc.equal(combined["shard"], rows["shard"][-1]))
            codes = last_shard["passage"].combine_chunks().dictionary_encode().indices
            carryover = last_shard.take(
                np.unique(codes, return_index=True)[1]
            ).to_batches()


def _windows_to_spans(
    rows: pa.RecordBatch, offsets: np.ndarray, repeated: np.ndarray, length: int
) -> pa.RecordBatch:
    """Convert runs of `repeated` windows to spans. `offsets` locates each row's first window."""
    windows = np.flatnonzero(repeated)
    runs = _WindowRuns.of_windows(
        windows, arrays.segment_ids(np.diff(offsets))[windows]
    ).merged()
    relative_starts = runs.starts - offsets[runs.labels]
    locations = rows.select(["block", "places"]).take(runs.labels)
    return _build_spans(locations, relative_starts, runs.counts + length - 1)


def _build_spans(
    rows: pa.RecordBatch, relative_starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Build a span for the given byte range of each row's passage, at each of its positions."""
    row_indices = rows["places"].value_parent_indices().to_numpy()
    starts = rows["places"].flatten().to_numpy() + relative_starts[row_indices]
    spans = {
        "block": rows["block"].take(row_indices),
        "start": starts,
        "end": starts + sizes[row_indices],
    }
    return pa.record_batch(spans)


def _cut(docs: pa.RecordBatch, spans: pa.Table) -> pa.Table:
    data, offsets = arrays.flatten_strings(docs["text"])
    starts = np.sort(spans["start"].to_numpy())
    ends = np.sort(spans["end"].to_numpy())
    rows = _positions_to_rows(offsets, starts)
    is_start = arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    rows = rows[is_start]

    span_offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
    removed = pa.record_batch(
        {"start": starts - offsets[rows], "end": ends - offsets[rows]}
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": docs["key"].field("doc_id"),
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets, removed.to_struct_array()
            ),
            "kept": arrays.pack(data[keep_mask], kept_offsets),
        }
    )
