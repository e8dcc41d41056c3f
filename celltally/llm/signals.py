"""Text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from celltally.llm.runtime import apply_to_column
from celltally.llm.words import NON_SPACE, Words, hash_shingles, to_utf8_bytes

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def compute_text_signals(spark: SparkSession, text: Column | str) -> Column:
    """Compute a struct of SIGNALS over the full text, all 0 for null input. Words are split on ASCII whitespace.

    - `word_chars`: number of code points in words.
    - `n_symbols`, `n_capitals`, `n_digits`: number of characters in SYMBOLS, A-Z and 0-9, respectively.
    - `n_lines`: number of non-blank lines; `n_dup_lines`: how many of those duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated shingle of REPEAT_WINDOW words.
    """
    return apply_to_column(
        spark,
        _compute_batch_signals,
        text,
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def _compute_batch_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, NON_SPACE)
    rows = [
        _compute_document_signals(text, hashes)
        for text, hashes in zip(to_utf8_bytes(texts), words.by_text(words.hashes()))
    ]
    return pa.array(rows, pa.struct([(name, pa.int64()) for name in SIGNALS]))


def _compute_document_signals(text: bytes, word_hashes: np.ndarray) -> dict[str, int]:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(word_hashes),
        "word_chars": len(text) - count_bytes(_SPACES_AND_CONTINUATION_BYTES),
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(word_hashes),
        "n_lines": len(lines),
        "n_capitals": count_bytes(_CAPITALS),
        "n_digits": count_bytes(_DIGITS),
    }


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    shingles = hash_shingles(word_hashes, REPEAT_WINDOW)
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(shingles, duplicates))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
