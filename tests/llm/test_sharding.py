import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from celltally.llm.queries import get_document_shards
from celltally.llm.sharding import assign_shards, shard_documents
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table

SIZED = "doc_id long, size long"
LINKS = "doc_id long, neighbour long"


def get_shard_sizes(rows):
    """Return the total size per shard from (size, shard, slot) rows, asserting that slots are contiguous."""
    sizes, slots = Counter(), defaultdict(list)
    for size, shard, slot in rows:
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    rng = random.Random(0)
    hot_text = random_text(rng, 30)
    small_groups = [random_text(rng, 30) for _ in range(40)]
    texts = (
        [hot_text] * 1500
        + small_groups * 3
        + [random_text(rng, rng.randrange(60)) for _ in range(3000)]
    )
    assignments = shard_documents(
        documents(spark, enumerate(texts)), shards=8
    ).collect()
    sizes = get_shard_sizes((row.size, row.shard, row.slot) for row in assignments)
    mean_size = sizes.total() / 8
    assert (
        len(sizes) == 8
        and 0.98 * mean_size < min(sizes.values())
        and max(sizes.values()) < 1.02 * mean_size
    )

    shard_sizes_by_text = defaultdict(Counter)
    for row in assignments:
        shard_sizes_by_text[texts[row.doc_id]][row.shard] += row.size
    assert max(shard_sizes_by_text[hot_text].values()) > 0.9 * mean_size
    assert all(len(shard_sizes_by_text[text]) == 1 for text in small_groups)


def test_communities_are_colocated_when_all_shards_are_at_capacity(spark):
    rng = random.Random(1)
    edges = [
        edge
        for start in range(0, 1600, 8)
        for edge in combinations(range(start, start + 8), 2)
    ]
    edges += [(rng.randrange(1600), rng.randrange(1600)) for _ in range(200)]
    nodes = table(spark, SIZED, [(i, rng.randint(1, 20)) for i in range(1600)])
    assignments = rows_of(
        assign_shards(nodes, table(spark, LINKS, edges), 4).select(
            "document.*", "shard", "slot"
        )
    )
    sizes = get_shard_sizes(row[1:] for row in assignments)
    shard_by_doc = {row[0]: row[2] for row in assignments}
    assert max(sizes.values()) <= 1.02 * sizes.total() / 4
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.1 * len(edges)


def test_all_edge_case_rows_are_assigned_deterministically(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "\u00e9" * 2_000_000]),
        (3, "one"),
        (None, "one"),
        (None, None),
    ]
    docs = documents(spark, rows)
    assignments = shard_documents(docs)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        assignments.drop("shard", "slot"),
        [(i, len(content) + 1, zlib.crc32(content)) for i, content in contents],
    )
    assert set(
        get_shard_sizes(rows_of(assignments.select("size", "shard", "slot")))
    ) <= set(range(16))
    assert_rows_equal(shard_documents(docs.repartition(3)), rows_of(assignments))
    assert shard_documents(documents(spark, [])).count() == 0


def test_tolerates_invalid_edges_and_sizes(spark):
    nodes = table(spark, SIZED, [(1, None), (2, -4), (3, 0)]).selectExpr(
        "*", "map(1, 2) AS shard"
    )
    edges = table(spark, LINKS, [(1, 1), (1, None), (1, 99), (1, 2), (2, 1), (1, 2)])
    assert_rows_equal(
        assign_shards(nodes, edges, 1).select("shard", "slot"), [(0, 0), (0, 1), (0, 2)]
    )


def test_corpus_shards_are_balanced(spark, data_dir):
    sizes = get_shard_sizes(
        rows_of(get_document_shards(spark, data_dir).select("size", "shard", "slot"))
    )
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
