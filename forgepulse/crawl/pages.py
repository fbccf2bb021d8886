"""Vectorized outlining and flattening of the JSON pages from a deep crawl.

`json_nodes` re-parses the text at every level, which is expensive beyond the first, and a regular
parser allocates an object per value. These functions instead locate the structural characters of
a whole Arrow batch once and slice the output columns from those positions. Results match
`json_nodes` as long as `text` is valid JSON or null.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.functions.json_members import normalize_escapes
from forgepulse.functions.json_nodes import PREVIEW_WIDTH

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate amount of input text processed per output batch.
BYTES_PER_BATCH = 1 << 20

_OUTLINE_SCHEMA = """outline struct<
    num_nodes: bigint, links: array<struct<url: string, node: int, path: string, depth: int>>>"""
_NODES_SCHEMA = """nodes array<struct<path: string, key: string, dtype: string, example_value: string,
    is_api_url: boolean, depth: int>>"""

# Keyed by a value's first character. Any other value is a number.
_DTYPES = {
    '"': "str",
    "{": "dict",
    "[": "list",
    "t": "bool",
    "f": "bool",
    "n": "NoneType",
}
_LITERALS = {"t": "True", "f": "False", "n": "None"}

_ESCAPES = re.compile(r"(?:\\u[0-9a-fA-F]{4}|\\[^u])+")

# The longest encoding of a single character is an escaped surrogate pair.
_MAX_ESCAPE_LENGTH = 12


class _JsonBuffer(NamedTuple):
    """Concatenated JSON bytes without whitespace between tokens, plus backslash positions."""

    data: np.ndarray
    slashes: np.ndarray


class _ParsedNodes(NamedTuple):
    """The nodes of a batch in document order. `offsets` marks each document's first node.

    `starts` and `stops` delimit each value in `source`, excluding a string's quotes, and `firsts`
    holds its opening byte. A node's path is its parent's prefix (from `stems`) plus its key.
    """

    source: _JsonBuffer
    offsets: np.ndarray
    depths: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    parents: np.ndarray
    stems: pa.Array
    keys: pa.Array


def with_outlines(
    pages: DataFrame, api_prefix: str, last_depth: int, base_path: str
) -> DataFrame:
    """Replace `text` with an `outline` of the page's node count and API links.

    `num_nodes` counts nodes down to `last_depth`. `links` holds the first occurrence of each URL
    at a depth less than `last_depth`.
    """
    return _read(
        pages,
        partial(_build_outlines, api_prefix, last_depth),
        last_depth,
        base_path,
        _OUTLINE_SCHEMA,
    )


def with_nodes(
    pages: DataFrame, api_prefix: str, last_depth: Column | int, base_path: str
) -> DataFrame:
    """Replace `text` with its `nodes` down to `last_depth`, in the path table's format."""
    return _read(
        pages, partial(_build_nodes, api_prefix), last_depth, base_path, _NODES_SCHEMA
    )


def _read(
    pages: DataFrame,
    build_column: Callable,
    last_depth: Column | int,
    base_path: str,
    column_ddl: str,
) -> DataFrame:
    passthrough_schema = pages.drop("text").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(column_ddl)]
    ).toNullable()
    passthrough_names = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            )
            chunk_bounds = np.flatnonzero(
                np.diff(cumulative_bytes // BYTES_PER_BATCH, prepend=-1, append=-1)
            )
            for start, stop in pairwise(chunk_bounds.tolist()):
                chunk = batch[start:stop]
                parsed = _cut(chunk["text"], chunk["last_depth"].to_numpy(), base_path)
                yield pa.record_batch(
                    [*chunk.select(passthrough_names).columns, build_column(parsed)],
                    arrow_schema,
                )

    return pages.withColumn("last_depth", lit(last_depth)).mapInArrow(
        parse_batches, schema
    )


def _build_outlines(api_prefix: str, last_depth: int, cut: _ParsedNodes) -> pa.Array:
    node_idx = np.flatnonzero(_char_mask(cut.firsts, '"') & (cut.depths < last_depth))
    urls = _extract_values(cut, node_idx, _unescape)
    is_link = pc.starts_with(urls, api_prefix).to_numpy(zero_copy_only=False)
    node_idx = node_idx[is_link]
    urls = urls.filter(is_link)
    is_template = pc.and_(pc.match_substring(urls, "{"), pc.match_substring(urls, "}"))
    page_idx = np.searchsorted(cut.offsets, node_idx, "right") - 1
    url_codes = urls.dictionary_encode().indices.to_numpy()
    unique_idx = np.sort(
        np.unique(page_idx * len(node_idx) + url_codes, return_index=True)[1]
    )
    unique_idx = unique_idx[~is_template.to_numpy(zero_copy_only=False)[unique_idx]]
    node_idx = node_idx[unique_idx]
    links = _build_struct_array(
        url=urls.take(unique_idx),
        node=(node_idx - cut.offsets[page_idx[unique_idx]]).astype(np.int32),
        path=_concat_strings(
            cut.stems.take(cut.parents[node_idx]), cut.keys.take(node_idx)
        ),
        depth=cut.depths[node_idx],
    )
    links_per_page = pa.ListArray.from_arrays(
        np.searchsorted(node_idx, cut.offsets), links
    )
    return _build_struct_array(num_nodes=np.diff(cut.offsets), links=links_per_page)


def _build_nodes(api_prefix: str, cut: _ParsedNodes) -> pa.Array:
    # Extract values in groups of non-overlapping spans, then restore document order.
    previews = []
    preview_idx = np.zeros(len(cut.firsts), np.int64)

    def add_previews(node_idx: np.ndarray, texts: pa.Array) -> None:
        preview_idx[node_idx] = sum(map(len, previews)) + np.arange(len(texts))
        is_long = pc.binary_length(texts).to_numpy() > PREVIEW_WIDTH
        previews.append(texts)
        if is_long.any():
            preview_idx[node_idx[is_long]] = sum(map(len, previews)) + np.arange(
                is_long.sum()
            )
            previews.append(
                pc.utf8_slice_codeunits(texts.filter(is_long), 0, PREVIEW_WIDTH)
            )

    for first_char, literal in _LITERALS.items():
        add_previews(
            np.flatnonzero(_char_mask(cut.firsts, first_char)), pa.array([literal])
        )

    is_api_url = _char_mask(cut.firsts, '"')
    node_idx = np.flatnonzero(is_api_url)
    add_previews(node_idx, strings := _extract_values(cut, node_idx, _unescape))
    is_api_url[node_idx] = pc.starts_with(strings, api_prefix).to_numpy(
        zero_copy_only=False
    )

    dtype_codes, node_idx = cut.firsts.copy(), np.flatnonzero(
        ~_char_mask(cut.firsts, "".join(_DTYPES))
    )
    add_previews(node_idx, numbers := _extract_values(cut, node_idx, str))
    is_integer = pc.ascii_is_decimal(pc.ascii_ltrim(numbers, "-"))
    # No value starts with byte 0 or 1, so those codes are free to represent float and int.
    dtype_codes[node_idx] = is_integer.to_numpy(zero_copy_only=False)
    dtypes = pa.array(
        ["float", "int", *(_DTYPES.get(chr(byte), "") for byte in range(2, 128))]
    )

    containers = np.flatnonzero(_char_mask(cut.firsts, "{["))
    for depth in np.unique(cut.depths[containers]):
        node_idx = containers[cut.depths[containers] == depth]
        add_previews(
            node_idx, _extract_values(cut, node_idx, _normalize_preview_escapes)
        )

    nodes = _build_struct_array(
        path=_concat_strings(cut.stems.take(cut.parents), cut.keys),
        key=cut.keys,
        dtype=dtypes.take(dtype_codes),
        example_value=pa.concat_arrays(previews).take(preview_idx),
        is_api_url=is_api_url,
        depth=cut.depths,
    )
    return pa.ListArray.from_arrays(cut.offsets, nodes)


def _cut(texts: pa.Array, last_depths: np.ndarray, base_path: str) -> _ParsedNodes:
    """Parse JSON texts into nodes, down to each text's depth limit.

    A node starts after each comma and after the opening bracket of each non-empty container.
    """
    source, positions, token_offsets = _find_structural_chars(texts)
    data, tokens = source.data, source.data[positions]
    is_open = _char_mask(tokens, "{[")
    is_close = _char_mask(tokens, "}]")
    # The depth of the node that follows each token, or of the node that the token closes.
    token_depths = (
        np.cumsum(is_open.view(np.int8) - is_close.view(np.int8), dtype=np.int32) - 1
    )
    if np.any(token_depths[token_offsets[token_offsets > 0] - 1] != -1):
        raise ValueError("a page is not valid JSON: its brackets do not match")
    within_depth = token_depths <= np.repeat(last_depths, np.diff(token_offsets))
    delimiter_idx = np.flatnonzero(within_depth & (is_open | _char_mask(tokens, ",")))
    delimiter_idx = delimiter_idx[~_char_mask(data[positions[delimiter_idx] + 1], "}]")]
    is_member = _char_mask(tokens[delimiter_idx + 1], ":")
    depths = token_depths[delimiter_idx]
    starts = positions[delimiter_idx + is_member] + 1
    stops = positions[delimiter_idx + is_member + 1]
    first_bytes = data[starts]

    # Number containers in breadth-first order. All document roots share the first number.
    containers = np.flatnonzero(_char_mask(first_bytes, "{["))
    close_idx = np.flatnonzero(within_depth & is_close)
    parents, sibling_idx = np.zeros((2, len(delimiter_idx)), np.int64)
    containers_by_depth = [np.array([-1])]
    id_offset = 0
    for depth in range(depths.max(initial=-1) + 1):
        node_idx = np.flatnonzero(depths == depth)
        first_children = np.flatnonzero(is_open[delimiter_idx[node_idx]])
        child_counts = np.diff(first_children, append=len(node_idx))
        sibling_idx[node_idx] = np.arange(len(node_idx)) - np.repeat(
            first_children, child_counts
        )
        parents[node_idx] = np.repeat(
            id_offset
            + containers_by_depth[-1].searchsorted(node_idx[first_children])
            - 1,
            child_counts,
        )
        id_offset += len(containers_by_depth[-1])
        containers_by_depth.append(containers[depths[containers] == depth])
        stops[containers_by_depth[-1]] = (
            positions[close_idx[token_depths[close_idx] == depth]] + 1
        )

    member_keys = _extract_spans(
        source,
        positions[delimiter_idx[is_member]] + 2,
        starts[is_member] - 2,
        _unescape,
    )
    element_keys = pa.array([f"[{i}]" for i in range(sibling_idx.max(initial=0) + 1)])
    key_idx = np.where(
        is_member, np.cumsum(is_member) - 1, len(member_keys) + sibling_idx
    )
    keys = pa.concat_arrays([member_keys, element_keys]).take(key_idx)

    # Each parent has two path prefixes: one for list elements and one for object members.
    parents = 2 * parents + is_member
    prefixes = _build_path_prefixes(pa.array([base_path]))
    for node_idx in containers_by_depth[1:-1]:
        paths = _concat_strings(prefixes.take(parents[node_idx]), keys.take(node_idx))
        prefixes = pa.concat_arrays([prefixes, _build_path_prefixes(paths)])
    offsets = np.searchsorted(delimiter_idx, token_offsets)
    is_string = _char_mask(first_bytes, '"')
    starts = starts + is_string
    stops = stops - is_string
    return _ParsedNodes(
        source, offsets, depths, first_bytes, starts, stops, parents, prefixes, keys
    )


def _find_structural_chars(
    texts: pa.Array,
) -> tuple[_JsonBuffer, np.ndarray, np.ndarray]:
    """Return the JSON buffer, its structural character positions, and each text's offset in them.

    Structural characters are the brackets, commas and colons outside strings.
    """
    texts = _make_valid_utf8(texts.fill_null(""))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # Outside a string, only whitespace has a lower byte value than the quote.
    is_candidate = _char_mask(data, "{[]},:") | (data <= ord('"'))
    # In a run of backslashes, every other one escapes the next byte.
    backslashes = np.flatnonzero(_char_mask(data, "\\"))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    is_candidate[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    positions = np.flatnonzero(is_candidate)
    is_quote = _char_mask(data[positions], '"')
    in_string = np.logical_xor.accumulate(is_quote)
    if np.append(False, in_string)[np.searchsorted(positions, offsets)].any():
        raise ValueError("a page is not valid JSON: it ends inside a string")
    positions = positions[np.flatnonzero(~(in_string | is_quote))]
    is_space = data[positions] <= ord(" ")
    if not is_space.any():
        return (
            _JsonBuffer(data, backslashes),
            positions,
            np.searchsorted(positions, offsets),
        )
    spaces = positions[is_space]
    is_structural = ~is_space
    source = _JsonBuffer(
        np.delete(data, spaces), backslashes - np.searchsorted(spaces, backslashes)
    )
    return (
        source,
        (positions - np.cumsum(is_space))[is_structural],
        np.searchsorted(positions[is_structural], offsets),
    )


def _make_valid_utf8(texts: pa.Array) -> pa.LargeStringArray:
    """Replace invalid UTF-8 like Spark's `make_valid_utf8`, but much faster on valid input."""
    encoded = texts.cast(pa.large_binary())
    try:
        return encoded.cast(pa.large_string())
    except pa.ArrowInvalid:
        sanitized = [text.decode(errors="replace") for text in encoded.to_pylist()]
        return pa.array(sanitized, pa.large_string())


def _extract_values(
    cut: _ParsedNodes, node_idx: np.ndarray, escape_handler: Callable[[str], str]
) -> pa.Array:
    return _extract_spans(
        cut.source, cut.starts[node_idx], cut.stops[node_idx], escape_handler
    )


def _extract_spans(
    source: _JsonBuffer,
    starts: np.ndarray,
    stops: np.ndarray,
    escape_handler: Callable[[str], str],
) -> pa.Array:
    """Extract sorted, non-overlapping spans, applying `escape_handler` to any with a backslash."""
    bounds = np.append(np.column_stack([starts, stops]), len(source.data))
    buffers = map(pa.py_buffer, (bounds.astype(np.int32), source.data))
    texts = pa.StringArray.from_buffers(len(bounds) - 1, *buffers).take(
        2 * np.arange(len(starts))
    )
    next_bound_idx = np.searchsorted(bounds, source.slashes, "right")
    is_escaped = np.zeros(len(texts), bool)
    is_escaped[next_bound_idx[next_bound_idx % 2 == 1] // 2] = True
    if not is_escaped.any():
        return texts
    replacements = map(
        escape_handler, texts.filter(is_escaped).to_numpy(zero_copy_only=False)
    )
    return pc.replace_with_mask(texts, is_escaped, pa.array(replacements, pa.string()))


def _unescape(escaped: str) -> str:
    # Match Spark, which reads an unpaired surrogate as `?`.
    return json.loads(f'"{escaped}"').encode(errors="replace").decode()


def _normalize_preview_escapes(source: str) -> str:
    """Normalize escapes in compact JSON to match Spark, covering only enough for a preview."""

    def normalize_match(match: re.Match) -> str:
        return normalize_escapes(
            json.encoder.encode_basestring(_unescape(match[0]))[1:-1]
        )

    preview = source[:PREVIEW_WIDTH]
    if "\\" not in preview:
        return preview
    return _ESCAPES.sub(normalize_match, source[: _MAX_ESCAPE_LENGTH * PREVIEW_WIDTH])


def _build_path_prefixes(paths: pa.Array) -> pa.Array:
    dotted = pc.if_else(pc.equal(paths, ""), paths, _concat_strings(paths, "."))
    interleaved_idx = np.arange(2 * len(paths)).reshape(2, -1).T.ravel()
    return pa.concat_arrays([paths, dotted]).take(interleaved_idx)


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    mask = data == ord(characters[0])
    for character in characters[1:]:
        mask |= data == ord(character)
    return mask


def _concat_strings(left: pa.Array, right: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(left, right, "")


def _build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([*fields.values()], [*fields])
