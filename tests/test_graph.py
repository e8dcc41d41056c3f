"""Test graph algorithms on topologies the random cross-check data lacks: long chains, large hubs, planted communities."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from celltally.graph.circles import generate_candidate_pairs, find_similar_pairs
from celltally.graph.communities import calling_communities, propagate_labels
from celltally.graph.edges import symmetrize_edges, routing
from celltally.graph.fraud_distance import find_nearest_sources
from celltally.graph.influence import compute_page_rank
from celltally.graph.rings import find_rings
from celltally.graph.triangles import count_triangles
from celltally.storage import StagingTables
from tests.builders import make_dataframe, stored
from tests.compare import assert_rows_equal, get_physical_plan, rows_of


def make_edges_df(spark, pairs):
    return spark.createDataFrame(pa.table(list(zip(*pairs)), names=["src", "dst"]))


def test_routing_splits_hub_across_partitions_without_reshuffling_edges(spark):
    edges = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS src", "id + 1 AS dst"
    )
    with routing(edges) as send:
        received = send(spark.range(1).selectExpr("id", "'hello' AS greeting"))
        rows_per_task = Counter(
            row.task
            for row in received.withColumn("task", spark_partition_id()).collect()
        )
        assert re.search(
            r"SortMergeJoin.*\n.*Filter.*\n.*InMemoryTableScan",
            get_physical_plan(received),
        )
    assert rows_per_task.total() == 100_000
    assert max(rows_per_task.values()) < 40_000


def test_page_rank_with_hub_matches_python_reference(spark):
    pairs = (
        [("hub", f"n{i}") for i in range(1500)]
        + [(f"n{i}", f"n{i // 2}") for i in range(1, 900)]
        + [("n1", "hub")]
    )
    out_degree = Counter(src for src, _ in pairs)
    in_degree = Counter(dst for _, dst in pairs)
    scores = dict.fromkeys(in_degree, 1 / len(in_degree))
    for _ in range(3):
        dangling_mass = sum(
            score for number, score in scores.items() if not out_degree[number]
        )
        next_scores = dict.fromkeys(scores, (0.15 + 0.85 * dangling_mass) / len(scores))
        for src, dst in pairs:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    expected = [
        (number, score, in_degree[number], out_degree[number])
        for number, score in scores.items()
    ]
    assert_rows_equal(
        compute_page_rank(make_edges_df(spark, pairs), iterations=3), expected
    )


def test_long_chain_of_shared_devices_forms_single_ring(spark):
    numbers = [f"n{i:03d}" for i in range(200)]
    random.Random(1).shuffle(numbers)
    number_imei_pairs = [
        (number, f"3{i + step}") for i, number in enumerate(numbers) for step in (0, 1)
    ]
    number_imei_pairs += [
        ("alone", "7"),
        ("alone", "000"),
        ("n000", "000"),
        ("", "7"),
        (None, "7"),
        ("alone", None),
        ("n000", None),
    ]
    history = make_dataframe(
        spark,
        "cdr_history",
        (stored(None, caller=number, imei=imei) for number, imei in number_imei_pairs),
    )
    assert_rows_equal(
        find_rings(history), [(number, "n000", 200, 201) for number in numbers]
    )


def test_nearest_source_search_traverses_full_chain_and_breaks_ties_by_number(spark):
    chain = ["z", *(f"n{i}" for i in range(1, 14)), "a"]
    edges = symmetrize_edges(make_edges_df(spark, [*pairwise(chain), ("far", "away")]))
    actual = find_nearest_sources(edges, spark.sql("VALUES 'z', 'a', 'a', 'hermit'"))
    expected = [
        (number, min(i, 14 - i), "z" if i < 7 else "a")
        for i, number in enumerate(chain)
    ]
    assert_rows_equal(actual, [*expected, ("hermit", 0, "hermit")])


def test_nearest_source_search_on_long_paths_matches_bfs_in_few_iterations(spark):
    rng = random.Random(3)
    pairs = [(i, i - rng.randint(1, 3)) for i in range(3, 700)] + [
        (i, i + 2) for i in range(0, 690, 7)
    ]
    neighbours = defaultdict(set)
    nearest = {source: (0, source) for source in (0, 1, 500)}
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    queue = sorted(nearest)
    for number in queue:
        for neighbour in neighbours[number] - nearest.keys():
            nearest[neighbour] = (nearest[number][0] + 1, nearest[number][1])
            queue.append(neighbour)
    actual = find_nearest_sources(
        symmetrize_edges(make_edges_df(spark, pairs)), spark.sql("VALUES 0L, 1L, 500L")
    )
    assert_rows_equal(
        actual,
        [
            (number, *distance_and_source)
            for number, distance_and_source in nearest.items()
        ],
    )
    assert (
        max(nearest.values())[0] > 80
        and len({path.rpartition("/")[0] for path in actual.inputFiles()}) < 10
    )


def test_candidate_pairs_scale_near_linearly_with_popular_contacts(spark):
    def make_contact_edges(count):
        """Give each number 12 of 300 popular contacts. Numbers 0-399 form pairs sharing 8 (Jaccard similarity 1/2)."""
        rng = random.Random(count)
        samples = [rng.sample(range(300), 16) for _ in range(count)]
        contact_lists = (
            samples[i - 1][4:] if i < 400 and i % 2 else samples[i][:12]
            for i in range(count)
        )
        return make_edges_df(
            spark,
            [
                (number, contact)
                for number, contacts in enumerate(contact_lists)
                for contact in contacts
            ],
        )

    with StagingTables(spark) as staging:
        small_count, large_count = (
            generate_candidate_pairs(
                staging.write(make_contact_edges(n)), Fraction(1, 2), 5, staging
            ).count()
            for n in (10_000, 40_000)
        )
    assert large_count < 8 * small_count and large_count < 100 * 40_000
    similar_pairs = {
        row[:2] for row in rows_of(find_similar_pairs(make_contact_edges(10_000)))
    }
    assert (
        len(similar_pairs & {(number, number + 1) for number in range(0, 400, 2)})
        >= 0.92 * 200
    )


def test_counts_triangles_in_wheel_graph(spark):
    rim = [f"n{i:04d}" for i in range(2000)]
    pairs = [
        *(("hub", number) for number in rim),
        *pairwise(rim),
        (rim[0], rim[-1]),
        ("x", "y"),
    ]
    expected = [("hub", 2000, 2000, 2 / 1999), ("x", 1, 0, None), ("y", 1, 0, None)]
    assert_rows_equal(
        count_triangles(make_edges_df(spark, pairs)),
        expected + [(number, 3, 2, 2 / 3) for number in rim],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    contact_sets = {
        f"n{i}": {"111", *map(str, rng.sample(range(14), rng.randrange(3, 11)))}
        for i in range(90)
    }
    contact_sets |= {
        f"gateway{i}": {"111", *map(str, range(i * 150, i * 150 + 1500))}
        for i in range(5)
    }
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(contact_sets.items()), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) >= threshold * len(x | y)
    ]
    edges = make_edges_df(
        spark,
        [
            (number, contact)
            for number, contacts in contact_sets.items()
            for contact in contacts
        ],
    )
    assert_rows_equal(find_similar_pairs(edges, threshold), expected)


def test_label_propagation_is_deterministic_and_does_not_merge_cliques_through_hub(
    spark,
):
    cliques = [
        [f"f{clique_id:03d}-{member}" for member in range(4)]
        for clique_id in range(300)
    ]
    pairs = [
        pair for clique in cliques for pair in combinations([*clique, "gateway"], 2)
    ]
    edges = symmetrize_edges(make_edges_df(spark, pairs))
    assignments = rows_of(propagate_labels(edges))
    assert all(
        community == number[:4] + "-0"
        for number, community, _ in assignments
        if number != "gateway"
    )
    assert_rows_equal(propagate_labels(edges.repartition(3)), assignments)
