"""Find documents that contain an exact or approximate match of a benchmark item.

An item with an edit budget of k is split into k + 1 *pieces*, so any match contains at least one
piece unchanged. An Aho-Corasick automaton finds all pieces in a single pass, and Myers' algorithm
then computes the edit distance around each hit. Most hits are false positives, so the pigeonhole
principle is applied a second time: some *group* of j adjacent pieces must match with fewer than j
edits. A group fits in a machine word, which allows thousands of hits to be filtered at once. A
4-gram count filter then rejects items that only share a substring with the text, such as a common
prompt. The filters never drop a match that is within the budget.

The corpus is searched in one pass regardless of benchmark size. A small benchmark is shipped to the
existing text partitions. A larger one is replicated to each *block* of texts by a shuffle, without
being collected to the driver. Each task keeps one block in memory and indexes one *part* of the
benchmark at a time.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import chain, groupby, islice, pairwise
from math import ceil
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm import arrays, myers
from forgepulse.llm.columns import document_key, text_or_empty
from forgepulse.runtime import materialize, measure

PART_CHARS = 1 << 20
BLOCK_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32

WORD_BITS = 64
MAX_PIECES_PER_GROUP = 3
FILTER_ALPHABET_SIZE = 64
HITS_PER_FILTER_BATCH = 1 << 13
NGRAM_SIZE = 4


def find_benchmark_overlaps(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` as (item_id, distance) for each input row.

    An item (item_id, text) matches if its edit distance to some substring of the document is at
    most `error_rate` times the item's length, rounded down. Matching is case-insensitive, and runs
    of whitespace are collapsed to a single space.

    Null or blank documents and items never match. Texts are never truncated. Matches are sorted by
    item, and an item that occurs several times is reported with its minimum distance. Duplicate
    documents produce identical rows, and duplicate items match under each of their ids. Empty
    `docs` yields no rows, and empty `items` yields no matches. Other columns are ignored.
    """
    matches = _find_matches(docs, items, error_rate).groupBy("key")
    matches = matches.agg(
        *named_columns(matches="sort_array(collect_set(struct(item_id, distance)))")
    )
    joined = docs.select(document_key().alias("key")).join(matches, "key", "left")
    columns = named_columns(
        contaminated="matches IS NOT NULL", matches="coalesce(matches, array())"
    )
    return joined.select("key.doc_id", *columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Drop rows that `find_benchmark_overlaps` flags as contaminated, preserving all columns."""
    contaminated_keys = _find_matches(docs, items, error_rate).select("key").distinct()
    keyed_docs = docs.select(*named_columns(key=document_key(), row=struct("*")))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def normalize(text: str) -> str:
    """Lowercase the text and collapse whitespace so items and documents can be compared."""
    return " ".join(text.lower().split())


def _find_matches(docs: DataFrame, items: DataFrame, error_rate: float) -> DataFrame:
    """Return the matches as (key, item_id, distance) rows."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    rate = Fraction(error_rate).limit_denominator(10**6)
    text = make_valid_utf8(text_or_empty())
    texts = docs.select(*named_columns(key=document_key(), text=text))
    items = materialize(
        items.select("item_id", *named_columns(text=text, item=xxhash64(text)))
    )
    distinct_items = items.select("item", "text").distinct()
    schema = texts.select(
        "key", *named_columns(item="0L", distance="0L")
    ).schema.simpleString()
    if (measure(items, size="sum(length(text) + 1L)").size or 0) <= PART_CHARS:
        search = partial(
            _search_partition, items=dict(distinct_items.collect()), error_rate=rate
        )
        matches = texts.mapInArrow(search, schema)
    else:
        search = partial(_search_blocks, part_chars=PART_CHARS, error_rate=rate)
        matches = _partition_into_blocks(texts, distinct_items).mapInArrow(
            search, schema
        )
    return materialize(matches).join(items.drop("text"), "item").drop("item")


def _partition_into_blocks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Repartition so each partition contains one block of texts followed by a copy of all items."""
    total_bytes = (
        measure(texts, size=f"sum(octet_length(text) + {ROW_OVERHEAD_BYTES}L)").size
        or 0
    )
    num_blocks = max(
        ceil(total_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed = texts.withColumn("block", pmod(F.hash("key"), lit(num_blocks)))
    replicated = items.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    combined = bucketed.unionByName(
        replicated, allowMissingColumns=True
    ).repartitionById(num_blocks, "block")
    return combined.sortWithinPartitions(asc_nulls_first("item"), "key").drop("block")


def _search_partition(
    batches: Iterator[pa.RecordBatch], items: dict[int, str], error_rate: Fraction
) -> Iterator[pa.RecordBatch]:
    return _search_chunks(
        chain.from_iterable(map(_normalize_batch, batches)), items, error_rate
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], part_chars: int, error_rate: Fraction
) -> Iterator[pa.RecordBatch]:
    """Buffer a block's texts, then search them for the items that follow, one part at a time."""
    block, part, part_size = [], {}, 0
    for batch in batches:
        texts = batch.filter(batch["item"].is_null())
        # Duplicate rows have the same matches, so deduplicate each batch by key before buffering.
        runs = groupby(enumerate(texts["key"].to_pylist()), itemgetter(1))
        block.extend(
            _normalize_batch(
                texts.take(np.array([next(run)[0] for _, run in runs], np.int64))
            )
        )
        items = batch.filter(batch["item"].is_valid())
        for item_hash, text in zip(
            items["item"].to_pylist(), items["text"].to_pylist()
        ):
            if part_size + len(text) > part_chars:
                yield from _search_chunks(block, part, error_rate)
                part, part_size = {}, 0
            part[item_hash] = text
            part_size += len(text) + 1
    yield from _search_chunks(block, part, error_rate)


def _normalize_batch(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Yield the keys and normalized texts of a batch in chunks."""
    for chunk in arrays.iter_chunk_slices(batch["text"]):
        yield batch["key"][chunk], [
            normalize(text) for text in batch["text"][chunk].to_pylist()
        ]


def _search_chunks(
    chunks: Iterable[tuple[pa.Array, list[str]]],
    items: dict[int, str],
    error_rate: Fraction,
) -> Iterator[pa.RecordBatch]:
    patterns = {
        item_hash: pattern
        for item_hash, text in items.items()
        if (pattern := normalize(text))
    }
    if not patterns:
        return
    index = PieceIndex(list(patterns.values()), error_rate)
    item_hashes = np.array(list(patterns))
    for keys, texts in chunks:
        matches = index.search(texts)
        rows, pattern_ids = np.array(list(matches), np.int64).reshape(-1, 2).T
        distances = np.array(list(matches.values()), np.int64)
        yield pa.record_batch(
            {
                "key": keys.take(rows),
                "item": item_hashes[pattern_ids],
                "distance": distances,
            }
        )


def _to_filter_symbols(text: str) -> np.ndarray:
    """Map characters to a small alphabet. Collisions can only reduce edit distances."""
    return (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) % FILTER_ALPHABET_SIZE
    ).astype(np.uint8)


def _grams(text: str) -> np.ndarray:
    """Encode each n-gram of `NGRAM_SIZE` characters as an integer. Equal n-grams get equal codes."""
    symbols = _to_filter_symbols(text)
    return np.ndarray(
        (max(0, len(symbols) - NGRAM_SIZE + 1),),
        f"<u{NGRAM_SIZE}",
        symbols,
        strides=(1,),
    )


class PieceIndex:
    """Search index over the pieces of non-empty patterns. Texts must not contain line feeds."""

    def __init__(self, patterns: Sequence[str], error_rate: Fraction) -> None:
        self.patterns = patterns
        self.budgets = [int(len(pattern) * error_rate) for pattern in patterns]
        groups, postings = [], defaultdict(list)
        for pattern_id, (pattern, budget) in enumerate(zip(patterns, self.budgets)):
            bounds = [
                len(pattern) * piece // (budget + 1) for piece in range(budget + 2)
            ]
            group_size = max(1, min(MAX_PIECES_PER_GROUP, WORD_BITS // (bounds[1] + 1)))
            for pieces in np.array_split(
                list(pairwise(bounds)), ceil((budget + 1) / group_size)
            ):
                group_start = pieces[0, 0]
                group_end = pieces[-1, 1]
                for start, end in pieces:
                    postings[pattern[start:end]].append(
                        (len(groups), end - group_start)
                    )
                groups.append(
                    (
                        pattern_id,
                        group_start,
                        min(group_end - group_start, WORD_BITS),
                        len(pieces) - 1,
                    )
                )

        self._pattern_of, self._offset_of, self._length_of, self._budget_of = np.array(
            groups
        ).T
        self._positions = np.zeros((len(groups), FILTER_ALPHABET_SIZE), np.uint64)
        for bitmasks, (pattern_id, group_start, length, _) in zip(
            self._positions, groups
        ):
            symbols = _to_filter_symbols(
                patterns[pattern_id][group_start : group_start + length]
            )
            np.bitwise_or.at(bitmasks, symbols, 1 << np.arange(length, dtype=np.uint64))

        ngrams = [_grams(pattern) for pattern in patterns]
        self._grams = np.concatenate(ngrams)
        self._gram_offsets = arrays.lengths_to_offsets([len(codes) for codes in ngrams])
        self._spoilable = NGRAM_SIZE * np.array(self.budgets)
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._use_offsets = arrays.lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], int]:
        """Map each (text index, pattern index) pair within the edit budget to its edit distance."""
        joined = "\n".join(texts)
        offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        alignments = defaultdict(set)
        for hit_ends, pattern_ids, starts in self._screened_hits(joined):
            rows = np.searchsorted(offsets, hit_ends) - 1
            for row in np.unique(rows).tolist():
                row_hits = np.flatnonzero(rows == row)
                row_hits = row_hits[
                    self._share_enough(texts[row], pattern_ids[row_hits])
                ]
                for pattern_id, start in zip(
                    pattern_ids[row_hits].tolist(), starts[row_hits] - offsets[row]
                ):
                    alignments[row, pattern_id].add(int(start))
        return {
            (row, pattern_id): distance
            for (row, pattern_id), starts in alignments.items()
            if (distance := self._verify(texts[row], pattern_id, starts))
            <= self.budgets[pattern_id]
        }

    def _screened_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (hit ends, pattern indices, implied pattern starts) for hits whose group matches."""
        symbols = _to_filter_symbols(text)
        hits = chain.from_iterable(self._automaton.iter(text))
        while len(
            hit_batch := np.fromiter(islice(hits, 2 * HITS_PER_FILTER_BATCH), np.int64)
        ):
            posting_starts = self._use_offsets[hit_batch[1::2]]
            num_postings = self._use_offsets[hit_batch[1::2] + 1] - posting_starts
            group_ids, end_offsets = self._uses[
                arrays.concat_ranges(posting_starts, num_postings)
            ].T
            ends = np.repeat(hit_batch[::2] + 1, num_postings)
            passed = self._team_matches(symbols, group_ids, ends - end_offsets)
            group_ids = group_ids[passed]
            ends = ends[passed]
            end_offsets = end_offsets[passed]
            yield ends, self._pattern_of[
                group_ids
            ], ends - end_offsets - self._offset_of[group_ids]

    def _team_matches(
        self, symbols: np.ndarray, group_ids: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        lengths = self._length_of[group_ids]
        budgets = self._budget_of[group_ids]
        row_offsets = group_ids * FILTER_ALPHABET_SIZE
        starts = at - budgets
        match_masks = (
            self._positions.take(row_offsets + symbols.take(starts + step, mode="clip"))
            for step in range((lengths + 2 * budgets).max())
        )
        distances = myers.edit_distances(match_masks, lengths.astype(np.uint64))
        return reduce(np.minimum, distances) <= budgets

    def _share_enough(self, text: str, pattern_ids: np.ndarray) -> np.ndarray:
        """Check whether each pattern's edit budget can account for its n-grams missing from the text."""
        unique_ids, inverse = np.unique(pattern_ids, return_inverse=True)
        starts = self._gram_offsets[unique_ids]
        counts = self._gram_offsets[unique_ids + 1] - starts
        is_present = pc.is_in(
            self._grams[arrays.concat_ranges(starts, counts)],
            pa.array(_grams(text).copy()),
        )
        missing_cumsum = arrays.lengths_to_offsets(
            ~is_present.to_numpy(zero_copy_only=False)
        )
        return (
            np.diff(missing_cumsum[arrays.lengths_to_offsets(counts)])
            <= self._spoilable[unique_ids]
        )[inverse]

    def _verify(self, text: str, number: int, starts: set[int]) -> int:
        """Return the minimum edit distance near `starts`, merging overlapping windows to avoid rescans."""
        pattern = self.patterns[number]
        budget = self.budgets[number]
        windows = []
        for start in sorted(starts):
            if not windows or start - budget > windows[-1][1]:
                windows.append([max(0, start - budget), 0])
            windows[-1][1] = start + len(pattern) + budget
        return min(
            myers.min_substring_distance(pattern, text[start:end])
            for start, end in windows
        )
