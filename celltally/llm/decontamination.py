"""Find benchmark passages in documents with a prefix-filtered set join (Chaudhuri et al.; Xiao et al., PPJoin).

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. A document span that
meets the containment threshold must contain one of the first few shingles (the prefix), so only those are joined.
The match position determines the window's alignment. If the aligned window is within bounds, the words are compared.

The benchmark is never broadcast. Bloom filters of bounded size keep most document shingles out of the shuffles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from celltally.llm.bloom import BloomFilter
from celltally.llm.runtime import Batches, map_partitions, split_text_batches, workspace
from celltally.llm.words import LOWER_ALPHANUMERIC, Words, concat_ranges, hash_shingles
from celltally.storage import StagingTables, materialize

_PROBE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching benchmark passages and flagging documents as contaminated.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. It matches a document
    span of equal length that has at least `containment_percent` of its `shingle_words`-word shingles at the same
    offsets; 100 requires identical words. A document is contaminated when matching spans cover at least `hit_percent`
    of its words, and at least one word.
    """

    window_words: int = 13
    hit_percent: int = 5
    containment_percent: int = 100
    shingle_words: int = 4

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment_percent <= 100
        ):
            raise ValueError(
                "windows and shingles need a word, and containment_percent must be from 1 to 100"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `contaminated`, `items`, `spans` and `version` (the text hash) for each row.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. `items` holds the sorted string
    ids of the items with a matching window. `spans` holds the runs of matched words, as `start` and `end` positions.

    Texts and items are never truncated, and null or empty ones have no words. Duplicate documents produce identical
    rows, duplicate items count once, a null `doc_id` is processed normally, and a null `item_id` becomes an empty
    string. Other columns are ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(*_document_key_columns(), "text")
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    with workspace(spark) as staging:
        extract_windows = partial(_extract_benchmark_windows, rule=rule)
        windows = map_partitions(
            items,
            extract_windows,
            "item_id string, words array<string>, tokens array<long>",
        )
        windows = staging.write(
            windows.distinct().withColumn("width", size("words") - size("tokens") + 1)
        )
        widths = [row.width for row in windows.select("width").distinct().collect()]
        prefixes = staging.write(
            _select_prefix_shingles(
                windows, _count_corpus_shingles(texts, windows, widths, staging), rule
            )
        )
        probes = staging.write(_build_probes(texts, prefixes, widths, rule))
        # Staging the hits stops them from dictating the join's partitioning, so Spark can split a skewed key.
        hits = staging.write(_merge(_occurrences(probes, prefixes, rule)))
        all_documents = probes.filter(col("token").isNull()).select(
            _document_key_struct(), "n_words"
        )
        n_hit = coalesce("n_hit", lit(0))
        return materialize(
            all_documents.join(hits, "key", "left").select(
                "key.doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                (
                    (n_hit > 0) & (100 * n_hit >= rule.hit_percent * col("n_words"))
                ).alias("contaminated"),
                *(coalesce(name, array()).alias(name) for name in ("items", "spans")),
                "key.version",
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    report = find_contamination(documents, benchmark, rule)
    contaminated = materialize(
        report.filter("contaminated").select(_document_key_struct()).distinct()
    )
    keyed_documents = documents.select(
        struct(*_document_key_columns()).alias("key"), struct("*").alias("document")
    )
    return keyed_documents.join(contaminated, "key", "left_anti").select("document.*")


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _document_key_struct() -> Column:
    return struct("doc_id", "version").alias("key")


def _count_corpus_shingles(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int], staging: StagingTables
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across all documents."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(windows.select(explode("tokens")))
    )

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            for tokens, _, _ in _iter_matching_shingles(
                Words.of(batch["text"], LOWER_ALPHANUMERIC), widths, bloom_filter
            ):
                yield pa.record_batch(
                    list(np.unique(tokens, return_counts=True)), ["token", "count"]
                )

    counts = map_partitions(
        texts.select("text"), count_shingles, "token long, count long"
    )
    return staging.write(counts.groupBy("token").agg(F.sum("count").alias("count")))


def _select_prefix_shingles(
    windows: DataFrame, counts: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Select each window's rarest shingles (one more than the allowed mismatches), with their `offset` in the window."""
    by_frequency = sort_array(
        collect_list(struct(coalesce("count", lit(0)), "token", "offset"))
    )
    min_matches = ceil(F.count("*") * rule.containment_percent / 100)
    return (
        windows.select(
            "item_id", "words", "width", posexplode("tokens").alias("offset", "token")
        )
        .join(counts, "token", "left")
        .groupBy("item_id", "words", "width")
        .agg(
            min_matches.alias("needed"),
            F.slice(
                by_frequency, 1, (F.count("*") - min_matches + 1).cast("int")
            ).alias("prefix"),
        )
        .withColumn("prefix", explode("prefix"))
        .select("item_id", "words", "width", "needed", "prefix.token", "prefix.offset")
    )


def _build_probes(
    texts: DataFrame,
    prefixes: DataFrame,
    widths: Sequence[int],
    rule: ContaminationConfig,
) -> DataFrame:
    """Return the document shingles that may match a prefix token, each with its `position` and surrounding words.

    Also emit one row with a null token for every document.
    """
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(prefixes.select("token"))
    )
    column_names = [
        "doc_id",
        "version",
        "n_words",
        "token",
        "position",
        "context_start",
        "context",
    ]

    def generate_probes(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"], LOWER_ALPHANUMERIC)
            doc_columns = [
                batch["doc_id"],
                batch["version"],
                pa.array(np.diff(words.bounds)),
            ]
            null_columns = [
                pa.nulls(len(batch), data_type)
                for data_type in (*[pa.int64()] * 3, pa.list_(pa.string()))
            ]
            yield pa.record_batch([*doc_columns, *null_columns], column_names)
            for tokens, positions, doc_indices in _iter_matching_shingles(
                words, widths, bloom_filter
            ):
                doc_starts = words.bounds[doc_indices]
                context_starts = np.maximum(
                    positions - rule.window_words + 1, doc_starts
                )
                context = _build_word_lists(
                    words,
                    context_starts,
                    np.minimum(
                        positions + rule.window_words, words.bounds[doc_indices + 1]
                    )
                    - context_starts,
                )
                matched_doc_columns = [
                    column.take(doc_indices) for column in doc_columns
                ]
                yield pa.record_batch(
                    [
                        *matched_doc_columns,
                        tokens,
                        positions - doc_starts,
                        context_starts - doc_starts,
                        context,
                    ],
                    column_names,
                )

    return map_partitions(
        texts,
        generate_probes,
        ", ".join(
            [*(f"{name} long" for name in column_names[:-1]), "context array<string>"]
        ),
    )


def _occurrences(
    probes: DataFrame, prefixes: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return the `start` and `end` of each document span that matches a window, deduplicated across repeated rows."""
    length = size("words")
    start = col("position") - col("offset")
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )
    span_words = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), length
    )

    def shingle_matches_at(index: Column) -> Column:
        return F.slice(span_words, index, col("width")) == F.slice(
            "words", index, col("width")
        )

    if rule.containment_percent == 100:
        is_contained = span_words == col("words")
    else:
        is_contained = size(
            F.filter(sequence(lit(1), length - col("width") + 1), shingle_matches_at)
        ) >= col("needed")
    verified = probes.join(prefixes, "token").filter(when(in_bounds, is_contained))
    return verified.select(
        _document_key_struct(),
        "item_id",
        start.alias("start"),
        (start + length).alias("end"),
    ).distinct()


def _merge(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect its matched item ids."""
    window_spec = Window.partitionBy("key").orderBy("start", "end", "item_id")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", coalesce(col("start") > previous_max_end, lit(True))
        )
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("items"),
        )
        .groupBy("key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _extract_benchmark_windows(batches: Batches, rule: ContaminationConfig) -> Batches:
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"], LOWER_ALPHANUMERIC)
        hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, rule.window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            width = min(length, rule.shingle_words)
            window_counts = word_counts[items] - length + 1
            starts = concat_ranges(words.bounds[items], window_counts)
            item_indices = np.repeat(items, window_counts)
            shingles = hash_shingles(hashes, width).view(np.int64)
            for batch_slice in _iter_probe_slices(len(starts)):
                tokens = shingles[
                    starts[batch_slice, None] + np.arange(length - width + 1)
                ]
                word_lists = _build_word_lists(
                    words, starts[batch_slice], np.full(len(tokens), length)
                )
                columns = [
                    batch["item_id"].take(item_indices[batch_slice]),
                    word_lists,
                    pa.array(list(tokens)),
                ]
                yield pa.record_batch(columns, ["item_id", "words", "tokens"])


def _iter_matching_shingles(
    words: Words, widths: Sequence[int], bloom_filter: Broadcast[BloomFilter]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (hashes, start positions, document indices) for shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        shingles = hash_shingles(hashes, width)
        positions = bloom_filter.value.matches(shingles)
        doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        in_bounds = positions + width <= words.bounds[doc_indices + 1]
        positions = positions[in_bounds]
        doc_indices = doc_indices[in_bounds]
        for batch_slice in _iter_probe_slices(len(positions)):
            yield shingles[positions[batch_slice]].view(np.int64), positions[
                batch_slice
            ], doc_indices[batch_slice]


def _iter_probe_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _PROBE_BATCH_SIZE)
        for start in range(0, count, _PROBE_BATCH_SIZE)
    )


def _build_word_lists(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    strings = words.strings(concat_ranges(starts, lengths)).cast(pa.string())
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), strings
    )
