"""Zstandard dictionaries for efficiently compressing small records individually."""

from collections.abc import Sequence

import zstandard

MAX_DICTIONARY_BYTES = 110 * 1024
COMPRESSION_LEVEL = 3


def train_dictionary(samples: Sequence[bytes]) -> bytes:
    """Train a dictionary of at most 5% of the total sample size. Return empty bytes if there are too few samples."""
    size = min(sum(map(len, samples)) // 20, MAX_DICTIONARY_BYTES)
    try:
        return zstandard.train_dictionary(
            size, list(samples), k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, _load_dictionary(dictionary), write_checksum=True
    )


def create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor for frames written with `create_compressor`."""
    return zstandard.ZstdDecompressor(_load_dictionary(dictionary))


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
