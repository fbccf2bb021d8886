"""Patched frame-of-reference (PFOR) encoding of 32-bit integers (after Zukowski et al., 2006).

Each block of 256 values is stored as offsets from its minimum, at a bit width that fits most of
them. The upper bits of the remaining values go to an exception list and are patched in during
decoding. Packed bits are stored as *bit planes*, one per bit of the width, so whole blocks are
encoded and decoded without branching. An index of block offsets allows random access to any range.
"""

from math import ceil
from typing import NamedTuple, Self

import numpy as np

from forgepulse.llm import arrays

BLOCK_SIZE = 256
PLANE_BYTES = BLOCK_SIZE // 8


class PackedBlocks(NamedTuple):
    """PFOR-encoded blocks, each with a minimum and start offsets into `planes` and the exceptions.

    A block's bit width equals its number of planes. An exception consists of a position within the
    block and the upper bits of that value's offset from the minimum.
    """

    minimums: np.ndarray
    plane_starts: np.ndarray
    exception_starts: np.ndarray
    planes: np.ndarray
    exception_places: np.ndarray
    exception_bits: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, percentile: float = 90) -> Self:
        """Encode a non-empty array, sizing each block's width to fit `percentile` of its values."""
        if not 0 < percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100")
        padded = np.pad(
            values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
        )
        blocks = padded.reshape(-1, BLOCK_SIZE)
        minimums = blocks.min(axis=1)
        blocks -= minimums[:, None]
        rank = ceil(BLOCK_SIZE * percentile / 100) - 1
        widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1].astype(
            np.uint32
        )

        planes = np.empty((len(blocks), widths.max(), PLANE_BYTES), np.uint8)
        for low_bit in range(0, planes.shape[1], 8):
            byte_lane = np.ascontiguousarray(padded.view(np.uint8)[low_bit // 8 :: 4])
            for bit in range(low_bit, min(low_bit + 8, planes.shape[1])):
                planes[:, bit] = np.packbits(byte_lane & (1 << bit % 8)).reshape(
                    -1, PLANE_BYTES
                )

        upper_bits = (blocks >> widths[:, None]).ravel()
        exception_indices = np.flatnonzero(upper_bits != 0)
        return cls(
            minimums,
            arrays.lengths_to_offsets(widths),
            np.searchsorted(exception_indices, BLOCK_SIZE * np.arange(len(blocks) + 1)),
            planes[np.arange(planes.shape[1]) < widths[:, None]].ravel(),
            (exception_indices % BLOCK_SIZE).astype(np.uint8),
            upper_bits[exception_indices],
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in `[start, stop)`, reading only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        end_block = ceil(stop / BLOCK_SIZE)
        plane_starts = self.plane_starts[first_block : end_block + 1].astype(np.int64)
        widths = np.diff(plane_starts).astype(np.uint32)
        planes = np.zeros((len(widths), widths.max(initial=0), PLANE_BYTES), np.uint8)
        stored_planes = self.planes.reshape(-1, PLANE_BYTES)[
            plane_starts[0] : plane_starts[-1]
        ]
        planes[np.arange(planes.shape[1]) < widths[:, None]] = stored_planes

        blocks = np.zeros((len(widths), BLOCK_SIZE), "<u4")
        for low_bit in range(0, planes.shape[1], 8):
            byte_lane = np.zeros(blocks.size, np.uint8)
            for bit in reversed(range(low_bit, min(low_bit + 8, planes.shape[1]))):
                byte_lane += byte_lane + np.unpackbits(planes[:, bit])
            blocks.ravel().view(np.uint8)[low_bit // 8 :: 4] = byte_lane

        exception_starts = self.exception_starts[first_block : end_block + 1].astype(
            np.int64
        )
        exception_slice = slice(exception_starts[0], exception_starts[-1])
        block_ids = arrays.segment_ids(np.diff(exception_starts))
        patches = (
            self.exception_bits[exception_slice].astype(np.uint32) << widths[block_ids]
        )
        blocks[block_ids, self.exception_places[exception_slice]] |= patches
        blocks += self.minimums[first_block:end_block, None]
        return blocks.ravel()[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]
