"""Bottom-k sketches of shingle sets (Broder; Cohen and Kaplan) and near-duplicate detection within a bounded batch."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from celltally.llm.binomial import compute_cdf
from celltally.llm.words import LOWER_NON_SPACE, Words, hash_shingles

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, min_overlap int, sketch array<long>"
)
_MISSING_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and sketch parameters.

    Two texts match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `similarity`. A sketch keeps the `k` smallest shingle hashes. Sketch filtering has a false negative rate of at most
    `miss_probability` for a pair exactly at the threshold, and never introduces false positives.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    k: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self):
        if not 0 < self.similarity < 1 or self.shingle_words < 1:
            raise ValueError(
                "similarity must lie between 0 and 1, and a shingle needs a word"
            )
        if self._sampled_overlap < 1:
            raise ValueError("k is too small for this similarity and miss_probability")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A too-short text has one; a null has none."""
        words = Words.of(texts, LOWER_NON_SPACE)
        return [self._shingle_set(hashes) for hashes in words.by_text(words.hashes())]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return one `SKETCH_SCHEMA` struct per text. `fingerprint` is a 128-bit hash of the full shingle set."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        columns = {
            "n_shingles": sizes,
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "min_overlap": self.min_overlap(sizes).astype(np.int32),
            "sketch": pa.array(
                [shingles[: self.k] for shingles in shingle_sets], pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def min_intersection(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size required for a match, given the union size."""
        return -(-union_sizes * self._ratio.numerator // self._ratio.denominator)

    def min_overlap(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap a match needs among the union's k smallest hashes, given a lower bound on its size."""
        return np.minimum(self.min_intersection(union_sizes), self._sampled_overlap)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)

    @cached_property
    def _sampled_overlap(self) -> int:
        """Binomial overlap cutoff: the union's sketch is a random sample, with hashes shared at the Jaccard rate."""
        return int(
            np.count_nonzero(
                compute_cdf(self.k, self.k, self.similarity) <= self.miss_probability
            )
        )

    def _shingle_set(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(max(len(word_hashes), 1), self.shingle_words)
        hashes = np.sort(hash_shingles(word_hashes, width).view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class ComparisonBlock:
    """Texts compared in one task. Candidates are found by inverted index, filtered by sketch and verified exactly."""

    def __init__(
        self,
        rule: SimilarityConfig,
        texts: pa.Array,
        index_keys: Sequence[Sequence[int]],
    ):
        shingle_sets = rule.shingle_sets(texts)
        self._rule, self._listed = rule, index_keys
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._sketches = np.full((len(shingle_sets), rule.k), _MISSING_SENTINEL)
        for row, shingles in zip(self._sketches, shingle_sets):
            row[: len(shingles)] = shingles[: rule.k]
        unique_hashes, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._shingles = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(unique_hashes), bool)

    def connect(
        self, components: np.ndarray, is_probe: np.ndarray, is_indexed: np.ndarray
    ) -> np.ndarray:
        """Merge the `components` of probe texts with those of matching indexed texts, keeping the smallest label.

        Texts already in the same component are skipped, so a near-duplicate cluster takes one pass, not all pairs.
        """
        components = components.copy()
        is_pending = is_indexed.copy()
        inverted_index = self._inverted_lists(is_indexed)
        for text_idx in np.flatnonzero(is_probe):
            is_pending[text_idx] = False
            is_eligible = is_pending & (components != components[text_idx])
            if not is_eligible.any():
                continue
            has_overlap = np.zeros_like(is_eligible)
            for key in inverted_index.keys() & self._listed[text_idx]:
                has_overlap[inverted_index[key]] = True
            candidates = np.flatnonzero(is_eligible & has_overlap)
            for predicate in (
                self._sizes_allow,
                self._estimate_allows,
                self._is_linked,
            ):
                candidates = (
                    candidates[predicate(text_idx, candidates)]
                    if len(candidates)
                    else candidates
                )
            if len(candidates):
                matched_labels = components[np.append(candidates, text_idx)]
                components[np.isin(components, matched_labels)] = matched_labels.min()
        return components

    def _inverted_lists(self, is_indexed: np.ndarray) -> dict[int, np.ndarray]:
        inverted_index = defaultdict(list)
        for text_idx in np.flatnonzero(is_indexed).tolist():
            for key in self._listed[text_idx]:
                inverted_index[key].append(text_idx)
        return {key: np.array(postings) for key, postings in inverted_index.items()}

    def _sizes_allow(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        probe_size = self._sizes[text_idx]
        candidate_sizes = self._sizes[candidates]
        return np.minimum(probe_size, candidate_sizes) >= self._rule.min_intersection(
            np.maximum(probe_size, candidate_sizes)
        )

    def _estimate_allows(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Check whether enough of each union's k smallest hashes (its sketch) appear in both texts' sketches."""
        candidate_sketches = self._sketches[candidates]
        merged = np.sort(
            np.hstack(
                [
                    candidate_sketches,
                    np.broadcast_to(self._sketches[text_idx], candidate_sketches.shape),
                ]
            )
        )
        in_both = (merged[:, 1:] == merged[:, :-1]) & (
            merged[:, 1:] != _MISSING_SENTINEL
        )
        rank = np.arange(2, merged.shape[1] + 1) - np.cumsum(in_both, axis=1)
        overlap = np.count_nonzero(in_both & (rank <= self._rule.k), axis=1)
        return overlap >= self._rule.min_overlap(
            np.maximum(self._sizes[text_idx], self._sizes[candidates])
        )

    def _is_linked(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        self._marks[self._shingles[text_idx]] = True
        is_shared = self._marks[
            np.concatenate(
                [self._shingles[candidate] for candidate in candidates.tolist()]
            )
        ]
        self._marks[self._shingles[text_idx]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return intersection_sizes >= self._rule.min_intersection(
            self._sizes[text_idx] + sizes - intersection_sizes
        )
