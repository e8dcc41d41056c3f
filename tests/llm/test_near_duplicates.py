import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from celltally.llm import near_duplicates
from celltally.llm.bottom_k import SimilarityConfig, ComparisonBlock
from celltally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from celltally.llm.queries import get_near_duplicate_groups
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words


def all_pairs_components(texts, percent):
    shingles = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingles.append(
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    component_ids = list(range(len(shingles)))
    for (a, x), (b, y) in combinations(enumerate(shingles), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= percent * (len(x) + len(y) - overlap):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(shingles))
    ]


def apply_random_edits(rng, base, num_edits):
    edited = list(base)
    for position in rng.sample(range(len(base)), num_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited)


@pytest.mark.parametrize(("percent", "cell_documents"), [(85, 1024), (85, 6), (80, 20)])
def test_components_match_all_pairs_reference(spark, percent, cell_documents):
    rng = random.Random(percent + cell_documents)
    base, passage, sliding_base, long_base = (
        words(rng, count) for count in (300, 100, 1500, 60_000)
    )
    numbered = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(rng, base, rng.randrange(9)) for _ in range(150)),
        *(" ".join(passage + words(rng, rng.randrange(3, 40))) for _ in range(80)),
        *(" ".join(sliding_base[start : start + 200]) for start in range(0, 1300, 13)),
        *(" ".join(numbered[:count]) for count in (104, percent + 4)),
        *(
            " ".join(f"x{word}" for word in numbered[:count])
            for count in (104, percent + 3)
        ),
        *(apply_random_edits(rng, long_base, 100) for _ in range(2)),
        *(random_text(rng, rng.randrange(1, 80)) for _ in range(60)),
        *(" ".join(base).upper(), "ONE", "\u00c9", "\u00e9"),
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(percent / 100),
        cell_documents,
    )
    assert_rows_equal(result.drop("version"), all_pairs_components(texts, percent))


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of texts in each comparison block (`tile`)."""
    block_sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(assignments, *args):
        block_sizes.extend(
            row["count"] for row in assignments.groupBy("tile").count().collect()
        )
        return original_compare(assignments, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return block_sizes


def test_large_component_is_connected_with_bounded_blocks_and_linear_work(spark, tiles):
    rng = random.Random(2)
    base = words(rng, 200)
    docs = documents(
        spark,
        enumerate(
            [apply_random_edits(rng, base, 1) for _ in range(1200)]
            + [" ".join(base)] * 600
        ),
    )
    assert_rows_equal(
        find_near_duplicates(docs, cell_documents=30).groupBy("component_id").count(),
        [(0, 1800)],
    )
    assert max(tiles) < 100 and sum(tiles) < 3 * 1200


def test_variants_similar_only_to_source_are_connected_with_linear_work(spark, tiles):
    rng = random.Random(7)
    base = words(rng, 300)
    docs = documents(
        spark,
        enumerate(
            [*(apply_random_edits(rng, base, 6) for _ in range(2000)), " ".join(base)]
        ),
    )
    assert_rows_equal(
        find_near_duplicates(docs, cell_documents=50).groupBy("component_id").count(),
        [(0, 2001)],
    )
    assert sum(tiles) < 3 * 2001


def test_documents_dominated_by_shared_boilerplate_require_linear_work(spark, tiles):
    rng = random.Random(6)
    passage = random_text(rng, 100)
    texts = [f"{passage} {random_text(rng, rng.randint(15, 50))}" for _ in range(1000)]
    docs = documents(
        spark, enumerate(texts + [f"{text} again" for text in texts[:500]])
    )
    assert (
        find_near_duplicates(docs, cell_documents=30)
        .filter("component_id = doc_id % 1000")
        .count()
        == 1500
    )
    assert sum(tiles) < 3 * 1500


def test_sketch_estimate_prunes_dissimilar_candidates():
    rng = random.Random(3)
    base = words(rng, 400)
    texts = [
        " ".join(base),
        apply_random_edits(rng, base, 2),
        " ".join(base[:100] + words(rng, 300)),
    ]
    block = ComparisonBlock(SimilarityConfig(), pa.array(texts), [[0]] * 3)
    assert block._estimate_allows(0, np.array([1, 2])).tolist() == [True, False]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text, other_text = (random_text(random.Random(seed), 50) for seed in (4, 5))
    rows = [
        (2, text),
        (1, text.replace("a", "A")),
        (3, other_text),
        (3, other_text),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs = documents(
        spark, [*rows, (None, text), (6, "first version"), (6, "second version")]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.schema.simpleString() == docs.schema.simpleString()
    assert_rows_equal(
        deduped.select("doc_id", "version"),
        [(doc_id, "extra") for doc_id in (1, 3, None, 4, 5, 6, 6)],
    )
    assert_rows_equal(
        deduped.filter("doc_id = 6").select("text"),
        [("first version",), ("second version",)],
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(0.5, k=8)
