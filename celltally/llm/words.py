"""Tokenize a batch of texts into words and word shingles, represented as numpy arrays.

All separators are ASCII, so texts are split as UTF-8 bytes and never decoded.
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that maps every byte not matching the pattern to a space."""
    return bytes(
        byte if re.match(word_byte_pattern, bytes([byte])) else _SPACE
        for byte in range(256)
    )


NON_SPACE = _build_translation_table(rb"[^\x20\x09-\x0D]")
LOWER_NON_SPACE = NON_SPACE.lower()
LOWER_ALPHANUMERIC = _build_translation_table(rb"[0-9A-Za-z\x80-\xFF]").lower()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of `width` consecutive words, in order."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts by applying `translation_table` and splitting on spaces."""
        raw = to_utf8_bytes(texts)
        # The padding lets `hashes` read eight bytes at the start of any word.
        data = b" ".join([b"", *raw, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in raw)])),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        if len(long_word_idx := np.flatnonzero(lengths > 8)):
            extra_chunks = (lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, extra_chunks)
            offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunks = (
                uint64_view[self.starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            hashes[long_word_idx] += np.add.reduceat(
                mix64(mix64(chunks) + offsets.view(np.uint64)),
                np.cumsum(extra_chunks) - extra_chunks,
            )
        return hashes + lengths.view(np.uint64) * _FIRST

    def strings(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the words at `positions` as strings, or all words by default."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_separators.take(
            2 * (np.arange(len(self.starts)) if positions is None else positions)
        )

    def by_text(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one row per word into one array per text."""
        return [word_values[start:end] for start, end in pairwise(self.bounds.tolist())]
