"""Tokenize full texts into token ids packed as little-endian integers."""

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from celltally.llm.words import NON_SPACE, Words

MAX_CACHED_WORDS = 1_500_000
MAX_CACHED_WORD_BYTES = 32
_SEPARATOR = "\x7f"

# If this text encodes to the same ids whole and word by word, the tokenizer splits on whitespace and discards it.
_PROBE_TEXT = " It's  a\ttest,\nisn't\r\nit ?\x0b1 2\x0c3 . . E \u0301 New York "


@dataclass(frozen=True)
class Encoding:
    """A broadcast `tokenizers` definition and the end-of-document token id. Only the driver needs the file."""

    definition: Broadcast[str]
    digest: str
    id_bytes: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Load a tokenizer file. Relative paths are resolved against TOKENIZER_DIR, if set."""
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        digest = sha256(definition.encode()).hexdigest()
        return cls(
            spark.sparkContext.broadcast(definition),
            digest,
            2 if max_id < 1 << 16 else 4,
            end_id,
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as token ids of width `id_bytes`, followed by `end_id`.

        No other special tokens are added. Null text is treated as empty.
        """
        cache_key = (self.digest, self.id_bytes)
        if cache_key not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[cache_key] = _Encoder(self.definition.value, self.id_bytes)
        end_token = self.end_id.to_bytes(self.id_bytes, "little")
        return [ids + end_token for ids in _encoder_cache[cache_key].encode(texts)]


def widen_to_uint32(ids: bytes, id_bytes: int) -> bytes:
    """Convert packed token ids to little-endian uint32."""
    return np.frombuffer(ids, f"<u{id_bytes}").astype("<u4").tobytes()


class _Encoder:
    """Per-worker tokenizer. If tokens never span whitespace, each distinct word is tokenized once and cached."""

    def __init__(self, definition: str, id_bytes: int):
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_bytes = id_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        separator_ids, text_ids, *word_ids = self._tokenize(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        can_cache_words = len(separator_ids) == 1 and np.array_equal(
            text_ids, np.concatenate(word_ids)
        )
        self._separator = separator_ids
        self._cache = _WordCache() if can_cache_words else None

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._cache is None:
            return [
                ids.tobytes() for ids in self._tokenize(texts.fill_null("").to_pylist())
            ]
        words = Words.of(texts, NON_SPACE)
        dict_encoded = words.strings().dictionary_encode()
        word_indices = np.empty(len(dict_encoded.dictionary), np.int64)
        word_indices[dict_encoded.indices.to_numpy()] = np.arange(len(dict_encoded))
        hashes = replace(
            words, starts=words.starts[word_indices], ends=words.ends[word_indices]
        ).hashes()
        ids_by_word = self._ids_of_words(dict_encoded.dictionary, hashes).take(
            dict_encoded.indices
        )
        ids_by_text = pa.LargeListArray.from_arrays(words.bounds, ids_by_word)
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _ids_of_words(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        hit_indices, cached_ids = self._cache.find(words, hashes)
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_ids = self._tokenize_words(words.take(miss_indices).to_pylist())
        self._cache.add(words.take(miss_indices), hashes[miss_indices], new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _tokenize_words(self, words: list[str]) -> pa.Array:
        """Tokenize words in separator-delimited batches, since one call per word is slow.

        Falls back to tokenizing words individually if any of them contains the separator token.
        """
        lines = [
            f" {_SEPARATOR} ".join([*batch, ""]) for batch in _iter_batches(words, 64)
        ]
        ids = np.concatenate([self._separator[:0], *self._tokenize(lines)])
        word_ends = np.flatnonzero(ids == self._separator)
        if len(word_ends) != len(words):
            return pa.array(
                [word_ids.tobytes() for word_ids in self._tokenize(words)],
                pa.large_binary(),
            )
        buffers = [
            np.append(0, word_ends - np.arange(len(word_ends))) * self._id_bytes,
            np.delete(ids, word_ends),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _tokenize(self, strings: list[str]) -> Iterator[np.ndarray]:
        for batch in _iter_batches(strings, 32):
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoded.ids, f"<u{self._id_bytes}")


def _iter_batches(strings: list[str], size: int) -> Iterator[list[str]]:
    return (strings[start : start + size] for start in range(0, len(strings), size))


class _WordCache:
    """Cache of token ids by word, stored in flat arrays that use a third of the memory of a dict.

    When the cache is full, the newer half is evicted. Lookups search by hash and then compare the words, so a hash
    collision costs time but never returns wrong ids.
    """

    def __init__(self):
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the cache hits in `words`, and their token ids."""
        query_indices = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[query_indices])
        in_bounds = positions < len(self._hashes)
        query_indices = query_indices[in_bounds]
        cache_rows = self._rows[positions[in_bounds]]
        is_hit = pc.equal(
            self._words.take(cache_rows), words.take(query_indices)
        ).to_numpy(zero_copy_only=False)
        return query_indices[is_hit], self._ids.take(cache_rows[is_hit])

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache the token ids of words no longer than MAX_CACHED_WORD_BYTES."""
        half_capacity = MAX_CACHED_WORDS // 2
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )[:half_capacity]
        if len(self._words) + len(cacheable) > MAX_CACHED_WORDS:
            is_retained = self._rows < half_capacity
            self._words, self._ids = (
                self._words[:half_capacity],
                self._ids[:half_capacity],
            )
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        positions = np.searchsorted(self._hashes, hashes[cacheable])
        self._hashes = np.insert(self._hashes, positions, hashes[cacheable])
        self._rows = np.insert(
            self._rows, positions, len(self._words) + np.arange(len(cacheable))
        )
        self._words = pa.concat_arrays([self._words, words.take(cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.take(cacheable)])


# Persists across tasks, since Spark reuses its Python workers.
_encoder_cache: dict[tuple[str, int], _Encoder] = {}
