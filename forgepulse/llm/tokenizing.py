"""Encode batches of texts with a tokenizer from the `tokenizers` library.

Byte-level BPE never merges across word boundaries, and most words in a corpus are duplicates.
Texts are therefore split at guaranteed token boundaries, and each distinct piece is encoded only
once. The token ids are identical to encoding the full texts. Other tokenizer types fall back to
encoding full texts.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from forgepulse.llm import arrays

# Each task caches the token ids of the first pieces it sees, up to this many bytes of piece text.
REMEMBERED_BYTES = 12 << 20

PIECES_PER_TEXT = 200

# The library uses about 100x its input size in memory, so keep each call small.
BYTES_PER_CALL = 1 << 17

# One- and two-byte Latin, Greek and Cyrillic characters that are letters in every Unicode version.
_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ȗΑ-Ρα-ωА-я]")


class TextEncoder:
    """Encodes texts from a tokenizer's JSON, without adding special tokens, truncating or padding.

    With `split_special_tokens`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, split_special_tokens: bool = False) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = split_special_tokens
        config = json.loads(tokenizer_json)
        self._cutter = (
            _ByteLevelSplitter(config) if _is_plain_byte_level(config) else None
        )
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets for non-null, valid UTF-8 texts."""
        if self._cutter is None or not len(texts):
            return self._encode_whole(texts)
        # Splitting and gathering ids use many times the input size in memory, so both are chunked.
        chunks = [
            self._cut(texts[chunk_slice])
            for chunk_slice in arrays.iter_chunk_slices(texts)
        ]
        distinct = pa.concat_arrays(
            [pieces.dictionary for pieces, _ in chunks]
        ).dictionary_encode()
        indices = self._learn(distinct.dictionary)[distinct.indices.to_numpy()]
        ids, counts = [], []
        for pieces, text_offsets in chunks:
            chunk_indices = indices[pieces.indices.to_numpy()]
            indices = indices[len(pieces.dictionary) :]
            starts = self._offsets[chunk_indices]
            lengths = self._offsets[chunk_indices + 1] - starts
            ids.append(self._ids[arrays.concat_ranges(starts, lengths)])
            counts.append(np.diff(arrays.lengths_to_offsets(lengths)[text_offsets]))
        self._forget_overflow()
        return np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(counts))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded pieces and return them with per-text offsets."""
        data, offsets = arrays.flatten_strings(texts)
        is_boundary = self._cutter.sure_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.pack(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encoding.ids, np.uint32)
            for chunk_slice in arrays.iter_chunk_slices(texts, BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk_slice].to_pylist(), add_special_tokens=False
            )
        ]
        offsets = arrays.lengths_to_offsets([len(ids) for ids in encoded])
        return np.concatenate([np.zeros(0, np.uint32), *encoded]), offsets

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any unseen pieces, then return each distinct piece's cache index."""
        # Build the hash table on the incoming pieces, which are far fewer than the cached ones.
        matches = pc.index_in(self._pieces, pieces)
        indices = np.full(len(pieces), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        new_pieces = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._pieces) + np.arange(len(new_pieces))

        # Amortize per-text overhead by concatenating pieces where a token boundary is guaranteed.
        data, offsets = arrays.flatten_strings(new_pieces)
        needs_split = ~self._cutter.sure_cuts(data)[offsets]
        needs_split[::PIECES_PER_TEXT] = True
        ids, _ = self._encode_whole(
            arrays.pack(data, offsets[needs_split]).cast(pa.string())
        )
        ends = np.searchsorted(
            arrays.lengths_to_offsets(self._cutter.token_bytes[ids]), offsets[1:]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
        return indices

    def _forget_overflow(self) -> None:
        count = (
            np.searchsorted(
                arrays.flatten_strings(self._pieces)[1], REMEMBERED_BYTES, "right"
            )
            - 1
        )
        self._pieces, self._offsets = self._pieces[:count], self._offsets[: count + 1]
        self._ids = self._ids[: self._offsets[-1]]


class _ByteLevelSplitter:
    """Finds a byte-level tokenizer's guaranteed token boundaries and stores token byte lengths."""

    def __init__(self, config: dict) -> None:
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= self._added
        self.token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self.token_bytes[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]

        # Boundary flags. 1: a letter, then an ASCII non-letter. 2: visible ASCII, then whitespace.
        by_last_bytes = np.zeros((256, 256), np.uint8)
        by_last_bytes[ord("!") : ord("~") + 1] = 2
        self._by_next_byte = np.zeros(256, np.uint8)
        self._by_next_byte[:128] = 1
        self._by_next_byte[list(b" \t\r\n")] = 3
        for letter in _LETTER.findall("".join(map(chr, range(0x800)))):
            by_last_bytes[tuple(letter.encode()[::-1])] |= 1
            self._by_next_byte[letter.encode()[0]] = 0
        self._by_last_bytes = by_last_bytes.ravel()

    def sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 byte offsets that no token can span. Both ends are False."""
        padded = np.append(np.uint8(0), data)
        last_bytes = np.ndarray((max(len(data) - 1, 0),), "<u2", padded, strides=(1,))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            self._by_last_bytes[last_bytes] & self._by_next_byte[data[1:]]
        )
        text = data.tobytes()
        for token in self._added.values():
            start = -1
            while (start := text.find(token, start + 1)) >= 0:
                is_boundary[start + 1 : start + len(token)] = False
        return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer is lossless BPE with the standard byte-level pre-tokenizer regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
