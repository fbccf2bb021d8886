"""Vectorized NumPy and Arrow helpers for processing batches of text within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 20

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Tokens in order, as `codes` into a `vocabulary`. `counts` holds the token count per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary value."""
    buffers = [(offsets * values.itemsize).astype(np.int32), values]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a packed array. This is the inverse of `pack`."""
    data, offsets = flatten_strings(pa.chunked_array(packed).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the given slices of `data` as a binary array."""
    return pack(data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))


def iter_chunk_slices(
    strings: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `max_bytes`. Strings are never split, even if larger."""
    starts = flatten_strings(strings)[1][:-1]
    chunk_starts = np.flatnonzero(run_start_mask(starts // max_bytes)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(strings)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each whole string."""
    data, offsets = flatten_strings(strings)
    lengths = np.diff(offsets)
    num_parts = lengths // 8 + 1
    part_offsets = 8 * concat_ranges(np.zeros_like(lengths), num_parts)
    remaining = np.repeat(lengths, num_parts) - part_offsets
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    parts = sliding_uint64(data)[np.repeat(offsets[:-1], num_parts) + part_offsets]
    parts = splitmix64(
        (parts & masks[np.minimum(remaining, 8)]) ^ splitmix64(remaining + 1)
    )
    return np.add.reduceat(parts, lengths_to_offsets(num_parts)[:-1])


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace, lowercasing only A-Z."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return TokenizedTexts(codes[is_word], encoded.dictionary, counts)
