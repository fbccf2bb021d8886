"""Resolve the links a depth-first walk follows, and its row order, in a single grouped pass.

A walk attempts each URL at its first occurrence. A deeply nested link in an early document
therefore takes precedence over a shallower link to the same URL later on, and nothing is traversed
through the later link. This order cannot be computed with a join, but it does not require response
bodies, only the node count and links of each reachable page.
"""

import sys
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The start page is one level above its members, which have depth 0.
START_DEPTH = -1

# Limits memory use: a page can have hundreds of links, each of which becomes several Python objects.
PAGES_PER_BATCH = 1000

_VISIT_SCHEMA = """path string, stretches array<struct<shift: bigint, size: int>>,
    dead_ends array<struct<url: string, path: string, depth: int, row: bigint>>"""


def resolve_visited_pages(pages: DataFrame, key: str) -> DataFrame:
    """Return the subset of reachable `pages` that each walk visits.

    A page is (key, url, depth, num_nodes, links), where each link is (url, node, path, depth)
    relative to its page. Pages with a null `num_nodes` are never attempted. The output replaces
    `links` with:

    - `path`: the path of the link that led to the page.
    - `stretches`: the contiguous row ranges occupied by the page's marker and nodes. Each range
      numbers the visit's next `size` rows by adding `shift` to their positions within the visit.
    - `dead_ends`: the attempted links that have no matching page, each with its marker's `row`.

    A task holds one batch of pages in memory at a time, plus any incomplete walk carried over from
    earlier batches.
    """
    schema = StructType(
        [*pages.drop("links").schema, *StructType.fromDDL(_VISIT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_size = PAGES_PER_BATCH
        slices = (
            batch.slice(i, batch_size)
            for batch in batches
            for i in range(0, len(batch), batch_size)
        )
        for walk_batch in _align_batches_to_walks(slices, key):
            page_indices, *visit_columns = _compute_visits(walk_batch, key)
            visited_pages = walk_batch.drop_columns("links").take(
                pa.array(page_indices)
            )
            yield pa.record_batch(
                [*visited_pages.columns, *visit_columns], schema=arrow_schema
            )

    return (
        pages.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(resolve_partition, schema)
    )


def _align_batches_to_walks(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no walk is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = _group_offsets(batch[key])[-2]
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _group_offsets(keys: pa.Array) -> list[int]:
    """Return the start offset of each run of equal keys, followed by `len(keys)`."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(codes, prepend=-1, append=-1)).tolist()


def _to_list(values: pa.Array) -> list:
    # Much faster than `to_pylist`, which creates an Arrow scalar for each value.
    return values.to_numpy(zero_copy_only=False).tolist()


def _compute_visits(walk_batch: pa.RecordBatch, key: str) -> tuple:
    """Return the visited pages' indices in `walk_batch`, and their paths, row ranges and dead ends."""
    urls = _to_list(walk_batch["url"])
    depths = _to_list(walk_batch["depth"])
    node_counts = _to_list(walk_batch["num_nodes"].fill_null(0))
    is_excluded = _to_list(walk_batch["num_nodes"].is_null())
    flat_links = walk_batch["links"].flatten()
    link_columns = (
        _to_list(flat_links.field(name)) for name in ("node", "url", "depth")
    )
    links = list(zip(*link_columns, range(len(flat_links))))
    link_paths = flat_links.field("path")
    link_offsets = [
        0,
        *np.cumsum(
            walk_batch["links"].value_lengths().fill_null(0).to_numpy()
        ).tolist(),
    ]
    visits, marker_rows = [], [0] * len(flat_links)

    def visit_page(page_idx: int, path: str, row: int) -> int:
        """Number the rows of a page and its descendants from `row`, and return the next free row."""
        # The marker row is treated as node -1, just before the page's first node.
        node = first_node = 0 if depths[page_idx] == START_DEPTH else -1
        row_ranges, dead_ends = [], []
        for link_node, url, depth, link_idx in sorted(
            links[link_offsets[page_idx] : link_offsets[page_idx + 1]]
        ):
            if url in seen_urls:
                continue
            seen_urls.add(url)
            size = link_node + 1 - node
            row_ranges.append((row - node + first_node, size))
            row, node = row + size, node + size
            target_idx = page_lookup.get((url, depths[page_idx] + 1 + depth))
            if target_idx is None:
                dead_ends.append(link_idx)
                marker_rows[link_idx], row = row, row + 1
            else:
                row = visit_page(target_idx, path + link_paths[link_idx].as_py(), row)
        num_remaining = node_counts[page_idx] - node
        if num_remaining:
            row_ranges.append((row - node + first_node, num_remaining))
        visits.append((page_idx, path, row_ranges, dead_ends))
        return row + num_remaining

    for start, stop in pairwise(_group_offsets(walk_batch[key])):
        page_lookup = dict(
            zip(zip(urls[start:stop], depths[start:stop]), range(start, stop))
        )
        seen_urls = {
            walk_batch[key][start].as_py(),
            *compress(urls[start:stop], is_excluded[start:stop]),
        }
        visit_page(page_lookup[None, START_DEPTH], "", 0)

    *visit_columns, dead_ends = zip(*visits)
    dead_end_indices = pa.array(dead_ends, pa.list_(pa.int32()))
    link_fields = {name: flat_links.field(name) for name in ("url", "path", "depth")}
    dead_end_batch = pa.record_batch(
        {**link_fields, "row": pa.array(marker_rows, pa.int64())}
    ).take(dead_end_indices.values)
    return *visit_columns, pa.ListArray.from_arrays(
        dead_end_indices.offsets, dead_end_batch.to_struct_array()
    )
