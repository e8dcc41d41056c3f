import random
import re

import pytest
from celltally.llm import bloom, decontamination
from celltally.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from celltally.llm.queries import get_benchmark_overlap
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table, words

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, rule):
    doc_words = split(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items if split(item_text)
    ):
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        shingle_offsets = range(window_size - shingle_size + 1)
        for window in (
            item_words[offset : offset + window_size]
            for offset in range(len(item_words) - window_size + 1)
        ):
            for start in range(len(doc_words) - window_size + 1):
                num_matches = sum(
                    doc_words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in shingle_offsets
                )
                if 100 * num_matches >= rule.containment_percent * len(shingle_offsets):
                    hit_positions.update(range(start, start + window_size))
                    matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        len(doc_words),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
        sorted(matched_item_ids),
        sorted(hit_positions),
    )


@pytest.mark.parametrize(
    ("percent", "filter_bits"), [(100, bloom.MAX_BITS), (100, 64), (60, bloom.MAX_BITS)]
)
def test_hits_match_brute_force_search(spark, monkeypatch, percent, filter_bits):
    monkeypatch.setattr(bloom, "MAX_BITS", filter_bits)
    rng = random.Random(0)
    rule = ContaminationConfig(containment_percent=percent)
    long_item = words(rng, 24)
    short_item = words(rng, 13)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:20])),
        (2, " ".join(short_item)),
        (2, " ".join(short_item)),
    ]
    items += [
        (3, "One!"),
        (4, "a, a"),
        (None, "x y z 1 2 3 4"),
        (5, "q " * 15),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ", ".join(words(rng, 3) + long_item[start : start + size])
            for start in (0, 4, 11)
            for size in (12, 13, 20)
        ),
        *(" ".join(short_item + words(rng, count)) for count in (247, 248)),
        " ".join([*long_item[:12], "changed", *long_item[13:]]),
        *(
            " ".join(short_item[:6]),
            " ".join(short_item[6:]),
            " ".join(short_item[::-1]),
            " ".join(short_item * 2 + ["gap"] + short_item),
        ),
        *("X-Y z_1 2 3 4", "q " * 40, "q " * 12),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (3, "one"), (3, "one two")]
    results = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items), rule
    ).collect()
    actual = [
        (
            *row[:5],
            [position for start, end in row.spans for position in range(start, end)],
        )
        for row in results
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, *reference_contamination(text, items, rule))
            for doc_id, text in rows
        ],
    )


def test_phrase_common_to_all_documents_is_not_used_as_join_key(spark, monkeypatch):
    rng = random.Random(1)
    common_phrase = "which of the following is true"
    probe_counts = []
    original_occurrences = decontamination._occurrences

    def occurrences_spy(probes, *args):
        probe_counts.append(probes.filter("token IS NOT NULL").count())
        return original_occurrences(probes, *args)

    monkeypatch.setattr(decontamination, "_occurrences", occurrences_spy)
    item_text = f"{common_phrase} {random_text(rng, 7)}"
    rows = [
        (0, f"{'filler ' * 500_000}{item_text}"),
        *((i, f"{common_phrase} {i}") for i in range(1, 2000)),
    ]
    result_df = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, [(1, item_text)])
    )
    matched_df = result_df.filter("n_hit > 0").select(
        "doc_id", "n_words", "n_hit", "contaminated"
    )
    assert_rows_equal(matched_df, [(0, 500_013, 13, False)])
    assert probe_counts[0] < 20


def test_occurrences_in_duplicate_rows_are_merged_once(spark, monkeypatch):
    original_merge = decontamination._merge
    merge_input_counts = []

    def merge_spy(occurrences):
        merge_input_counts.append(occurrences.count())
        return original_merge(occurrences)

    monkeypatch.setattr(decontamination, "_merge", merge_spy)
    item_text = random_text(random.Random(2), 15)
    docs = documents(spark, [(None, item_text)] * 3_000).repartition(4)
    result_df = find_contamination(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, item_text)])
    )
    assert_rows_equal(
        result_df.groupBy("doc_id", "n_hit", "contaminated").count(),
        [(None, 15, True, 3_000)],
    )
    assert merge_input_counts == [3]


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark,
        [
            (1, "the answer"),
            (1, "no leak"),
            (None, "The answer."),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "the answer")])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select("doc_id", "text"),
        [(1, "no leak"), (None, None), (2, ""), (2, "")],
    )
    assert drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [])).count() == 6
    assert drop_contaminated(documents(spark, []), benchmark).count() == 0
