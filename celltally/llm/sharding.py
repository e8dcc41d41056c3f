"""Size-balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom).

Linked documents are initially distributed evenly. Each iteration proposes moving them to the shard with most of their
neighbours, and each shard accepts the highest-gain moves up to its quota. Unlinked documents are then assigned to
balance the shards. Only built-in Spark operations are used, and only a few aggregates per shard reach the driver.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    expr,
    floor,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    max_by,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from celltally.llm.ranking import with_running_total
from celltally.llm.runtime import workspace
from celltally.storage import StagingTables, materialize


def shard_documents(
    documents: DataFrame, shards: int = 16, tolerance: float = 0.02
) -> DataFrame:
    """Run `assign_shards`, linking identical texts and using each text's UTF-8 byte length plus one as its size.

    Returns `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each row. Null texts are treated as empty, and a
    text is never split across shards. Duplicate rows each get a slot, and extra columns are ignored.
    """
    content = coalesce("text", lit("")).cast("binary")
    with workspace(documents.sparkSession) as staging:
        metadata = staging.write(
            documents.select(
                "doc_id",
                (length(content).cast("long") + 1).alias("size"),
                crc32(content).alias("text_crc32"),
                unhex(sha2(content, 256)).alias("content"),
            )
        )
        assignments = assign_shards(
            metadata.drop("content"),
            build_group_edges(metadata, "content", staging),
            shards,
            tolerance,
        )
    return assignments.select("document.*", "shard", "slot")


def build_group_edges(
    documents: DataFrame, group_col: str, staging: StagingTables
) -> DataFrame:
    """Link each document to its group's minimum `doc_id`, keeping the edge count linear in the group size."""
    groups = documents.groupBy(group_col).agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("members")
    )
    return documents.join(
        staging.write(groups.filter("members > 1")), group_col
    ).select("doc_id", "neighbour")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    shards: int = 16,
    tolerance: float = 0.02,
    max_iterations: int = 8,
) -> DataFrame:
    """Return each row as `document`, with a zero-based `shard` and a contiguous, zero-based `slot` in that shard.

    `documents` needs `doc_id` and `size`; it is scanned several times and shuffled, so exclude text columns. `links`
    needs `doc_id` and `neighbour`. No move takes a shard more than `tolerance` above the mean shard size, so larger
    groups are split. A shard's final size exceeds that limit by at most one document.

    Ties between shards favour the current shard and are otherwise broken by hash. Links are deduplicated; self-loops
    and links with a null or unknown endpoint are ignored. Linked rows with the same id move together, and rows with a
    null id are unlinked. A null or negative size is treated as 0. Extra columns are preserved in the `document`
    struct. Empty input returns no rows.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("there must be a shard, and some tolerance")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    row_struct = struct("*")
    records = documents.select(
        row_struct.alias("document"),
        xxhash64(row_struct.cast("string")).alias("digest"),
        "doc_id",
        size,
    )
    mean_size = _bytes(records) / shards
    with workspace(documents.sparkSession) as staging:
        pairs = links.select("doc_id", "neighbour").filter("doc_id != neighbour")
        edges = staging.write(
            pairs.union(pairs.select("neighbour", "doc_id")).distinct()
        )
        degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
        nodes = staging.write(
            records.groupBy("doc_id")
            .agg(F.sum("size").alias("size"))
            .join(degrees, "doc_id")
        )
        initial_assignments = _distribute_by_capacity(
            nodes, [_bytes(nodes) / shards] * shards, "doc_id"
        )
        nodes = staging.replace(
            nodes, initial_assignments.withColumn("refused", lit(False))
        )
        for iteration in range(max_iterations):
            moves = staging.write(
                _find_candidate_moves(edges, nodes, iteration, staging)
            )
            if moves.isEmpty():
                break
            decisions = _apply_shard_quotas(
                moves,
                _compute_shard_sizes(nodes, "shard"),
                mean_size,
                tolerance,
                staging,
            )
            nodes = staging.replace(nodes, _apply_moves(nodes, decisions))

        assignments = staging.write(
            records.join(nodes.select("doc_id", "shard"), "doc_id", "left")
        )
        # Assign large documents first so that smaller ones can correct the remaining imbalance.
        for min_fraction in (tolerance**0.5, tolerance, 0):
            assignments = _assign_pending_rows(
                assignments,
                col("shard").isNull() & (col("size") >= min_fraction * mean_size),
                shards,
                staging,
            )
        numbered = with_running_total(
            assignments, "slot", lit(1), ["digest"], within=["shard"]
        )
        return materialize(numbered.select("document", "shard", "slot"))


def _find_candidate_moves(
    edges: DataFrame, nodes: DataFrame, iteration: int, staging: StagingTables
) -> DataFrame:
    """Find documents whose move to a `target` shard would reduce the edge cut, with the reduction as `gain`.

    Neighbours that move simultaneously could swap shards indefinitely. To prevent this, the gain is computed as if
    lower-degree neighbours had already moved, so leaf nodes move to their hub and the hub stays. A document whose
    move was just rejected proposes no move, so its neighbours move to its shard instead.
    """
    is_current_shard = col("target") == col("shard")
    best_shard = max_by(
        "target",
        struct("count", is_current_shard, xxhash64("doc_id", "target", lit(iteration))),
    )
    proposals = staging.write(
        edges.join(
            nodes.select("doc_id", "shard").toDF("neighbour", "target"), "neighbour"
        )
        .groupBy("doc_id", "target")
        .count()
        .join(nodes, "doc_id")
        .groupBy("doc_id", "size", "degree", "shard", "refused")
        .agg(when(col("refused"), col("shard")).otherwise(best_shard).alias("target"))
        .withColumn(
            "turn", struct("degree", xxhash64("doc_id", lit(iteration)), "doc_id")
        )
    )
    neighbour_proposals = proposals.select(
        "doc_id", struct("shard", "target", "turn")
    ).toDF("neighbour", "their")
    expected_neighbour_shard = expr("if(their.turn < turn, their.target, their.shard)")
    return (
        edges.join(proposals.filter(~is_current_shard), "doc_id")
        .join(neighbour_proposals, "neighbour")
        .groupBy("doc_id", "size", "shard", "target")
        .agg(
            (
                count_if(expected_neighbour_shard == col("target"))
                - count_if(expected_neighbour_shard == col("shard"))
            ).alias("gain")
        )
        .filter("gain > 0")
    )


def _apply_shard_quotas(
    moves: DataFrame,
    shard_sizes: Counter[int],
    mean_size: float,
    tolerance: float,
    staging: StagingTables,
) -> DataFrame:
    """Flag each move as `admitted` if it fits the target shard's quota, prioritizing by gain per byte.

    Outgoing moves free capacity, so shards can swap documents even when all are full. A shard that would overflow has
    its quota reduced to reach the mean size. This can overfill other shards, so the check is repeated; quotas only
    decrease, which guarantees termination.
    """
    decisions, ranked_moves, quotas = moves.withColumn("admitted", lit(True)), None, {}
    while True:
        incoming, outgoing = (
            _compute_shard_sizes(decisions.filter("admitted"), shard_col)
            for shard_col in ("target", "shard")
        )
        retained = {shard: shard_sizes[shard] - outgoing[shard] for shard in +incoming}
        oversized_shards = [
            shard
            for shard in retained
            if retained[shard] + incoming[shard] > mean_size * (1 + tolerance)
        ]
        if not oversized_shards:
            return decisions
        if ranked_moves is None:
            tiered_moves = moves.withColumn(
                "tier", floor(log2((col("size") + 1) / col("gain")))
            )
            ranked_moves = staging.write(
                with_running_total(
                    tiered_moves, "ahead", col("size"), ["doc_id"], ["target"], ["tier"]
                )
            )
        quotas |= {shard: mean_size - retained[shard] for shard in oversized_shards}
        quota = map_from_arrays(lit(list(quotas)), lit(list(quotas.values())))[
            col("target")
        ]
        decisions = ranked_moves.withColumn(
            "admitted", quota.isNull() | (col("ahead") + col("size") <= quota)
        )


def _apply_moves(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    new_shard = when(col("admitted"), col("target")).otherwise(col("shard"))
    joined = nodes.join(moves.select("doc_id", "target", "admitted"), "doc_id", "left")
    return joined.withColumns(
        {"shard": new_shard, "refused": col("admitted").eqNullSafe(False)}
    ).select(nodes.columns)


def _assign_pending_rows(
    df: DataFrame, is_pending: Column, shards: int, staging: StagingTables
) -> DataFrame:
    """Assign pending rows to shards by water-filling: the smallest shards are filled to a common size."""
    totals = _compute_shard_sizes(
        df.filter(is_pending | col("shard").isNotNull()), "shard"
    )
    if None not in totals:
        return df
    shard_sizes = [totals[shard] for shard in range(shards)]
    target_size = min(
        (totals[None] + cumulative_size) / count
        for count, cumulative_size in enumerate(accumulate(sorted(shard_sizes)), 1)
    )
    assigned = _distribute_by_capacity(
        df.filter(is_pending),
        [max(target_size - size, 0.0) for size in shard_sizes],
        "digest",
    )
    return staging.replace(df, df.filter(~is_pending).unionByName(assigned))


def _bytes(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _compute_shard_sizes(df: DataFrame, shard_col: str) -> Counter[int | None]:
    return Counter(dict(df.groupBy(shard_col).sum("size").collect()))


def _distribute_by_capacity(
    df: DataFrame, capacities: Sequence[float], id_col: str
) -> DataFrame:
    """Order rows by a hash of `id_col` and assign each `shard` a contiguous range sized to its capacity."""
    offsets_df = with_running_total(df, "before", col("size"), [id_col])
    shard = _bucketize(
        col("before") + col("size") / 2, list(accumulate(capacities[:-1]))
    )
    return offsets_df.withColumn("shard", shard).drop("before")


def _bucketize(
    position: Column, bounds: Sequence[float], first_bucket: int = 0
) -> Column:
    """Build a binary search expression that counts the ascending `bounds` less than or equal to `position`."""
    if not bounds:
        return lit(first_bucket)
    middle = len(bounds) // 2
    lower_bucket = _bucketize(position, bounds[:middle], first_bucket)
    upper_bucket = _bucketize(position, bounds[middle + 1 :], first_bucket + middle + 1)
    return when(position < bounds[middle], lower_bucket).otherwise(upper_bucket)
