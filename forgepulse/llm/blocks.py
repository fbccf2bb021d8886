"""Count fingerprints across a corpus and join the counts back to their documents.

A corpus has about as many fingerprints as words, far too many to shuffle one row for each.
Instead, documents are hash-partitioned into *blocks* of a few megabytes and fingerprints into
*buckets*. Each block pre-aggregates its fingerprints and sends one packed request row per bucket;
the bucket aggregates those rows and returns a response for each. This avoids skew, because even a
very frequent fingerprint costs only one entry per block.

The numbers of blocks and buckets both grow with the corpus, so each block writes to at most
`MAX_FAN_OUT` destinations. If there are more buckets, requests go through *relays*, which form an
aggregation tree. A relay aggregates one range of buckets for a group of senders, forwards the
result as if it were a block, and routes the responses back.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from forgepulse.functions.columns import named_columns
from forgepulse.llm.arrays import lengths_to_offsets, pack, run_start_mask, unpack
from forgepulse.llm.columns import document_key, text_or_empty
from forgepulse.runtime import measure

BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 2
ROW_OVERHEAD_BYTES = 32
MAX_FAN_OUT = 1024

_REQUEST_SCHEMA = (
    "bucket bigint, block bigint, residues binary, counts binary, places binary"
)
_RESPONSE_SCHEMA = "bucket bigint, block bigint, levels binary, homes binary"


class Fingerprints(NamedTuple):
    """Sorted, distinct 64-bit `hashes` with their `counts` and optional positions (`places`).

    Counts and positions are 32-bit within a block.
    """

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray | None = None


class GlobalCounts(NamedTuple):
    """Corpus-wide statistics for a block's fingerprints, in the same order.

    `levels` holds `ceil(log2(total count))`, so 0 means that the fingerprint is unique. If
    positions were provided, `homes` holds the first occurrence of each duplicated fingerprint: the
    smallest `block << 32 | position`. Hash collisions occasionally merge two fingerprints,
    consistently across blocks, so counts may be overestimated but never underestimated.
    """

    levels: np.ndarray
    homes: np.ndarray

    @classmethod
    def read(cls, responses: pa.Table) -> Self:
        """Unpack the response rows that `DocumentBlocks.tally` produced for one block."""
        responses = responses.sort_by("bucket")
        return cls(
            unpack(responses["levels"], np.uint8)[0],
            unpack(responses["homes"], np.int64)[0],
        )


class _TreeLevel(NamedTuple):
    """One hop in the aggregation tree. Each destination covers `fan_out ** remaining` buckets."""

    num_buckets: int
    fan_out: int
    remaining: int
    from_relays: bool = False

    @property
    def span(self) -> int:
        return self.fan_out**self.remaining

    @property
    def hash_type(self) -> type:
        """The hash dtype. The high 32 bits select the bucket, so the last hop omits them."""
        return np.uint64 if self.remaining else np.uint32

    @property
    def number_type(self) -> type:
        return np.int64 if self.from_relays else np.uint32

    def onward(self) -> Self:
        return self._replace(remaining=self.remaining - 1, from_relays=True)


def tree_shape(num_leaves: int) -> tuple[int, int]:
    """Return the fan-out and depth of the shallowest, then narrowest, tree within `MAX_FAN_OUT`."""
    depth = next(depth for depth in count(1) if MAX_FAN_OUT**depth >= num_leaves)
    return next(fan_out for fan_out in count(1) if fan_out**depth >= num_leaves), depth


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents as (block, key, text) rows. All steps of a query reuse one shuffle of the texts."""

    rows: DataFrame
    num_blocks: int
    num_buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Hash-partition documents into blocks, spreading duplicates and sources evenly."""
        texts = docs.select(*named_columns(key=document_key(), text=text_or_empty()))
        total_bytes = (
            measure(texts, size=f"sum(octet_length(text) + {ROW_OVERHEAD_BYTES}L)").size
            or 0
        )
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = max(ceil(total_bytes / BLOCK_BYTES), shuffle_partitions)
        rows = texts.withColumn("block", pmod(xxhash64("key"), lit(num_blocks)))
        num_buckets = max(num_blocks // BLOCKS_PER_BUCKET, shuffle_partitions)
        return cls(rows.repartition("block"), num_blocks, num_buckets)

    def tally(self, fingerprint_fn: Callable[[pa.Array], Fingerprints]) -> DataFrame:
        """Count text fingerprints across all blocks. Pass the result to `receive`."""
        fan_out, depth = tree_shape(self.num_buckets)
        hop = _TreeLevel(self.num_buckets, fan_out, depth - 1)

        def build_block_requests(docs: pa.Table) -> pa.Table:
            fingerprints = fingerprint_fn(_sort_documents(docs)["text"])
            return _build_requests(docs["block"][0].as_py(), fingerprints, hop)

        return _resolve_requests(
            self.rows.groupBy("block").applyInArrow(
                build_block_requests, _REQUEST_SCHEMA
            ),
            hop,
        )

    def receive(
        self,
        messages: DataFrame,
        step: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `messages` by `block` and apply `step` to each group."""

        def apply_step(docs: pa.Table, block_messages: pa.Table) -> pa.Table:
            return step(_sort_documents(docs), block_messages)

        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(apply_step, schema)


def _sort_documents(docs: pa.Table) -> pa.RecordBatch:
    """Sort a block by key so that byte offsets into it are stable across steps and task retries."""
    return docs.sort_by("key").combine_chunks().to_batches()[0]


def _resolve_requests(requests: DataFrame, hop: _TreeLevel) -> DataFrame:
    """Return a response to each request at this hop. `block` is the sender, possibly a relay."""

    def build_bucket_responses(group: pa.Table) -> pa.Table:
        return _build_responses(group, hop)

    def forward_requests(group: pa.Table) -> pa.Table:
        return _build_requests(
            group["relay"][0].as_py(), _aggregate_requests(group, hop)[0], hop.onward()
        )

    def build_relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(group, hop, GlobalCounts.read(responses))

    if not hop.remaining:
        return requests.groupBy("bucket").applyInArrow(
            build_bucket_responses, _RESPONSE_SCHEMA
        )
    with_relay = requests.select("*", *named_columns(relay=f"block DIV {hop.fan_out}"))
    relays = with_relay.repartition("bucket", "relay").groupBy("bucket", "relay")
    resolved = _resolve_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), hop.onward()
    )
    resolved = resolved.select(
        "*", *named_columns(first=f"bucket - bucket % {hop.span}")
    )
    return relays.cogroup(resolved.groupBy("first", "block")).applyInArrow(
        build_relay_responses, _RESPONSE_SCHEMA
    )


def _build_requests(sender: int, found: Fingerprints, hop: _TreeLevel) -> pa.Table:
    """Build one request row per destination, keyed by the first bucket in its range."""
    buckets = (((found.hashes >> 32) * np.uint64(hop.num_buckets)) >> 32).astype(
        np.int64
    )
    destinations = buckets // hop.span * hop.span
    group_starts = np.flatnonzero(run_start_mask(destinations))
    offsets = np.append(group_starts, len(destinations))
    if found.places is None:
        positions = pa.repeat(b"", len(group_starts))
    else:
        positions = pack(found.places.astype(hop.number_type), offsets)
    return pa.table(
        {
            "bucket": destinations[group_starts],
            "block": np.full(len(group_starts), sender),
            "residues": pack(found.hashes.astype(hop.hash_type), offsets),
            "counts": pack(found.counts.astype(hop.number_type), offsets),
            "places": positions,
        }
    )


def _aggregate_requests(
    requests: pa.Table, hop: _TreeLevel
) -> tuple[Fingerprints, np.ndarray, np.ndarray]:
    """Return the aggregated fingerprints, each entry's index into them, and the row offsets."""
    hashes, offsets = unpack(requests["residues"], hop.hash_type)
    distinct, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, unpack(requests["counts"], hop.number_type)[0])
    positions = unpack(requests["places"], hop.number_type)[0]
    if not len(positions):
        return Fingerprints(distinct, totals), inverse, offsets
    if not hop.from_relays:
        positions = (
            np.repeat(requests["block"].to_numpy(), np.diff(offsets)) << 32 | positions
        )
    min_positions = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, inverse, positions)
    return Fingerprints(distinct, totals, min_positions), inverse, offsets


def _build_responses(
    requests: pa.Table, hop: _TreeLevel, global_counts: GlobalCounts | None = None
) -> pa.Table:
    """Build one response per request. Buckets use their own totals; relays use `global_counts`."""
    aggregated, inverse, offsets = _aggregate_requests(requests, hop)
    distinct_levels = (
        np.ceil(np.log2(aggregated.counts)).astype(np.uint8)
        if global_counts is None
        else global_counts.levels
    )
    levels = distinct_levels[inverse]
    first_positions = pa.repeat(b"", len(requests))
    if aggregated.places is not None:
        if global_counts is not None:
            aggregated.places[distinct_levels > 0] = global_counts.homes
        first_positions = pack(
            aggregated.places[inverse[levels > 0]],
            lengths_to_offsets(levels > 0)[offsets],
        )
    keys = requests.select(["bucket", "block"])
    return keys.append_column("levels", pack(levels, offsets)).append_column(
        "homes", first_positions
    )
