"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. A single hash function maps each text to a set of shingle hashes, whose k smallest values form its sketch. Documents
   with identical sets are deduplicated to one representative.
2. Representatives are added to the posting lists of their rarest sketch values, using enough values that any matching
   pair shares a list. Boilerplate values are frequent, so they are rarely indexed.
3. The minimum document id across a representative's posting lists is a blocking key (`family`). So is the minimum
   across its shorter lists, which keeps a small cluster together within a large one. Families are split into buckets
   (`cells`) of bounded size, and each bucket is compared with its parent in a tree. This connects a cluster of near
   duplicates in linear time.
4. Posting lists that still span multiple components are resolved exactly. A document is pruned if too few of its
   shingles occur in any other component, as when documents only share a long passage. If many remain, they are first
   compared with their family's hubs, which connects copies that match their source but not each other. The remaining
   buckets are compared whenever they share a posting list, unless both belong to the same component.

Within a comparison block (`tile`), the sketch of the union filters candidate pairs and the full sets verify them; see
`bottom_k.ComparisonBlock`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from celltally.graph.components import find_connected_components
from celltally.llm.bottom_k import SKETCH_SCHEMA, SimilarityConfig, ComparisonBlock
from celltally.llm.runtime import (
    Batches,
    apply_to_column,
    map_partitions,
    split_text_batches,
    workspace,
)
from celltally.storage import StagingTables, materialize

DOCUMENTS_PER_BUCKET = 1024
# A document with more shingles than this counts as multiple documents when sizing buckets.
SHINGLES_PER_DOCUMENT = 512
# A component with at least this many representatives gets dedicated buckets.
LARGE_COMPONENT_SIZE = 16

_MAX_BUCKETS_WITHOUT_HUBS = 4
_HUBS_PER_FAMILY = 16
_POSTING_LIST_LENGTH_BOUNDS = [*(16**exponent for exponent in range(1, 8)), 2**62]
_SIZE_CLASS_RATIO = 1.02
_DOCUMENT_KEY = ["doc_id", "version"]


def find_near_duplicates(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    cell_documents: int = DOCUMENTS_PER_BUCKET,
) -> DataFrame:
    """Return one row per `doc_id`, with `n_shingles`, `component_id`, `kept` and `version` (the text hash).

    Words are split on ASCII whitespace, with A to Z lowercased. `component_id` is the minimum id in the connected
    component, and that document is kept. The similarity threshold is inclusive. Texts are never truncated; those
    without words, including nulls, match nothing.

    Rows with the same id are treated as one document, using the text with the largest hash. Rows with a null id are
    excluded. Other columns are ignored, and empty input produces no rows. A task holds two buckets of about
    `cell_documents` texts at a time; this setting doesn't affect the result.
    """
    spark = documents.sparkSession
    texts = documents.filter(col("doc_id").isNotNull()).select(
        *_document_key_columns(), "text"
    )
    sketch = apply_to_column(spark, rule.sketch, "text", SKETCH_SCHEMA).alias(
        "sketched"
    )
    with workspace(spark) as staging:
        sketches = staging.write(
            texts.select(*_DOCUMENT_KEY, sketch).select(*_DOCUMENT_KEY, "sketched.*")
        )
        max_version = F.max(struct("version", "n_shingles", "fingerprint")).alias(
            "latest"
        )
        members = (
            sketches.groupBy("doc_id").agg(max_version).select("doc_id", "latest.*")
        )
        representatives = staging.write(_deduplicate_sketches(members, sketches))
        candidates = staging.write(_find_candidates(representatives, texts, staging))
        components = _find_duplicate_components(
            candidates, rule, cell_documents, staging
        ).toDF("original", "root")
        component_id = coalesce("root", "original", "doc_id")
        is_kept = col("doc_id") == component_id
        return materialize(
            members.join(
                representatives.select("fingerprint", col("doc_id").alias("original")),
                "fingerprint",
                "left",
            )
            .withColumn("original", coalesce("original", "doc_id"))
            .join(components, "original", "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
                "version",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row from each cluster found by `find_near_duplicates`, preserving all columns.

    Only verified duplicates are dropped. Texts that weren't compared, because their id is null or shared with another
    text, are therefore kept once per id.
    """
    duplicates = find_near_duplicates(documents, rule).filter("NOT kept")
    keyed_documents = documents.select(
        *_document_key_columns(), struct("*").alias("document")
    )
    return (
        keyed_documents.join(duplicates, _DOCUMENT_KEY, "left_anti")
        .dropDuplicates(_DOCUMENT_KEY)
        .select("document.*")
    )


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _deduplicate_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the sketch of the document with the minimum id for each distinct shingle set."""
    representative_keys = (
        members.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("version", "doc_id").alias("version"),
        )
    )
    return sketches.join(
        representative_keys, _DOCUMENT_KEY, "left_semi"
    ).dropDuplicates(_DOCUMENT_KEY)


def _find_candidates(
    representatives: DataFrame, texts: DataFrame, staging: StagingTables
) -> DataFrame:
    """Return the representatives that share enough sketch values with others, with text, `listed` values and `families`.

    Uses prefix filtering: matching sketches share at least `min_overlap` values, so under a global ordering each sketch
    can omit its last `min_overlap - 1` values and the first shared value is still indexed for both.
    """
    sketch_values = representatives.select(
        "doc_id", "min_overlap", explode("sketch").alias("value")
    )
    posting_stats = sketch_values.groupBy("value").agg(
        count("*").alias("count"), F.min("doc_id").alias("head")
    )
    by_frequency = sort_array(collect_list(struct("count", "value", "head")))
    prefix = F.slice(
        by_frequency,
        1,
        greatest(count("*") - col("min_overlap") + 1, lit(0)).cast("int"),
    )

    def get_min_doc_id(max_list_length: Column) -> Column:
        return array_min(
            F.filter("rarest", lambda entry: entry["count"] <= max_list_length)["head"]
        )

    families = array_distinct(
        array_compact(transform(lit(_POSTING_LIST_LENGTH_BOUNDS), get_min_doc_id))
    )
    return (
        sketch_values.join(staging.write(posting_stats.filter("count > 1")), "value")
        .groupBy("doc_id", "min_overlap")
        .agg(prefix.alias("rarest"))
        .filter(size("rarest") > 0)
        .select(
            "doc_id", families.alias("families"), col("rarest.value").alias("listed")
        )
        .join(representatives.select(*_DOCUMENT_KEY, "n_shingles"), "doc_id")
        .join(texts, _DOCUMENT_KEY)
        .dropDuplicates(_DOCUMENT_KEY)
        .select("doc_id", "n_shingles", "families", "listed", "text")
    )


def _find_duplicate_components(
    candidates: DataFrame,
    rule: SimilarityConfig,
    cell_documents: int,
    staging: StagingTables,
) -> DataFrame:
    """Return an edge from each matched representative to the minimum id in its connected component."""
    doc_weight = greatest(col("n_shingles") / SHINGLES_PER_DOCUMENT, lit(1.0))
    bucket_count = ceil(F.sum(doc_weight) / cell_documents).alias("cells")

    members = candidates.withColumn("family", explode("families"))
    members = members.join(
        staging.write(members.groupBy("family").agg(bucket_count)), "family"
    )
    components = find_connected_components(
        _compare(_assign_tree_blocks(members), rule), staging
    )

    primary_members = members.filter("family = array_min(families)").drop("text")
    texts = candidates.select("doc_id", "text")
    while (
        unresolved := _find_unresolved_members(primary_members, components, staging)
    ) is not None:
        remaining = _apply_size_filter(
            _with_max_match_size(staging.write(unresolved), texts, rule, staging),
            staging,
        )
        remaining = staging.write(
            _with_comparison_group(remaining, components, staging)
        )
        group_pairs = staging.write(_find_group_pairs(remaining, bucket_count))
        if not (max_buckets := group_pairs.agg(F.max("cells")).first()[0]):
            break
        if max_buckets > _MAX_BUCKETS_WITHOUT_HUBS:
            edges = staging.write(
                _compare(
                    _assign_hub_blocks(remaining, bucket_count).join(texts, "doc_id"),
                    rule,
                )
            )
            if edges.count() > cell_documents:
                components = find_connected_components(components.union(edges), staging)
                continue
        edges = staging.write(
            _compare(
                _assign_group_pair_blocks(
                    remaining.join(group_pairs, "group").join(texts, "doc_id")
                ),
                rule,
            )
        )
        return (
            components
            if edges.isEmpty()
            else find_connected_components(components.union(edges), staging)
        )
    return components


def _bucket_id() -> Column:
    return pmod(xxhash64("doc_id"), col("cells"))


def _explode_bucket_ids(bucket_count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(bucket_count_col) - 1))


def _assign_tree_blocks(members: DataFrame) -> DataFrame:
    """Assign blocks per family: block `n` compares bucket `n` with half of bucket `n // 2`; block 0 self-joins bucket 0."""
    bucket_id = _bucket_id()
    block_id = col("number")
    child_offset = pmod(F.hash("doc_id"), lit(2))
    roles = {
        "probing": block_id == bucket_id,
        "indexed": shiftright(block_id, 1) == bucket_id,
    }
    return (
        members.withColumn(
            "number",
            explode(array_distinct(array(bucket_id, 2 * bucket_id + child_offset))),
        )
        .filter(block_id < col("cells"))
        .withColumns(
            {"tile": struct("family", "number"), "component": col("doc_id"), **roles}
        )
    )


def _find_unresolved_members(
    families: DataFrame, components: DataFrame, staging: StagingTables
) -> DataFrame | None:
    """Return the members, with their `component`, of posting lists that may hold undetected matches, or None if none do."""
    members = families.join(components.toDF("doc_id", "component"), "doc_id", "left")
    members = staging.write(
        members.withColumn("component", coalesce("component", "doc_id"))
    )
    postings = members.withColumn("value", explode("listed"))
    in_single_bucket = (F.min("family") == F.max("family")) & (F.max("cells") == 1)
    is_unresolved = (F.min("component") != F.max("component")) & ~in_single_bucket
    unresolved_lists = staging.write(
        postings.groupBy("value").agg(is_unresolved.alias("open")).filter("open")
    )
    return (
        None
        if unresolved_lists.isEmpty()
        else _aggregate_by_member(postings.join(unresolved_lists, "value", "left_semi"))
    )


def _aggregate_by_member(postings: DataFrame, *extra_cols: str) -> DataFrame:
    return postings.groupBy("doc_id").agg(
        *(
            F.min(name).alias(name)
            for name in ("n_shingles", "family", "component", *extra_cols)
        ),
        collect_list("value").alias("listed"),
    )


def _with_max_match_size(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig, staging: StagingTables
) -> DataFrame:
    """Add `reach`: the size of the largest shingle set in another component that a member could match.

    At best, such a set contains all of the member's shingles except those exclusive to the member's own component.
    """
    summarize = partial(_summarize_shingle_components, rule=rule)
    schema = "shingle long, low long, high long, holders array<long>"
    shingle_stats = staging.write(
        map_partitions(
            members.select("doc_id", "component").join(texts, "doc_id"),
            summarize,
            schema,
        )
    )
    exclusive_shingles = (
        shingle_stats.groupBy("shingle")
        .agg((F.min("low") == F.max("high")).alias("private"))
        .filter("private")
    )
    exclusive_postings = (
        shingle_stats.filter("low = high")
        .join(exclusive_shingles, "shingle", "left_semi")
        .select(explode("holders").alias("doc_id"))
    )
    max_overlap = col("n_shingles") - coalesce("count", lit(0))
    # Round up so that floating-point error cannot cause a missed match.
    max_match_size = ceil(max_overlap * (1 + 1 / rule.similarity)) - col("n_shingles")
    return staging.write(
        members.join(
            exclusive_postings.groupBy("doc_id").count(), "doc_id", "left"
        ).withColumn("reach", max_match_size)
    )


def _summarize_shingle_components(batches: Batches, rule: SimilarityConfig) -> Batches:
    """Yield each batch's distinct shingles with their min and max component ids and, if those are equal, their doc ids."""
    for batch in split_text_batches(batches):
        shingle_sets = rule.shingle_sets(batch["text"])
        doc_rows = batch.drop_columns("text").take(
            np.repeat(
                np.arange(len(shingle_sets)),
                [len(shingles) for shingles in shingle_sets],
            )
        )
        by_shingle = (
            pa.table(doc_rows)
            .append_column("shingle", [np.concatenate(shingle_sets)])
            .group_by("shingle", use_threads=False)
        )
        stats = by_shingle.aggregate(
            [("component", "min"), ("component", "max"), ("doc_id", "list")]
        )
        low = stats["component_min"]
        high = stats["component_max"]
        doc_ids = pc.if_else(pc.equal(low, high), stats["doc_id_list"], None)
        yield from pa.table(
            {"shingle": stats["shingle"], "low": low, "high": high, "holders": doc_ids}
        ).to_batches()


def _apply_size_filter(members: DataFrame, staging: StagingTables) -> DataFrame:
    """Keep a member on a posting list only if it and some member of that list are within each other's max match size.

    Each list is aggregated into size classes, whose number stays small regardless of the list's length.
    """
    postings = members.withColumn("value", explode("listed"))
    size_classes = (
        postings.groupBy("value", floor(log(_SIZE_CLASS_RATIO, "n_shingles")))
        .agg(
            struct(
                F.min("n_shingles").alias("smallest"), F.max("reach").alias("reach")
            ).alias("size_class")
        )
        .groupBy("value")
        .agg(collect_list("size_class").alias("classes"))
    )
    has_compatible_size = "exists(classes, other -> other.smallest <= reach AND n_shingles <= other.reach)"
    return _aggregate_by_member(
        postings.join(staging.write(size_classes), "value").filter(has_compatible_size),
        "reach",
    )


def _with_comparison_group(
    members: DataFrame, components: DataFrame, staging: StagingTables
) -> DataFrame:
    """Add the `group` used to bucket each member: its component if that is large, otherwise its family."""
    component_sizes = components.groupBy(col("low").alias("component")).count()
    in_large_component = col("count").isNotNull()
    group = struct(
        in_large_component.alias("connected"),
        when(in_large_component, col("component")).otherwise(col("family")),
    )
    large_components = staging.write(
        component_sizes.filter(col("count") + 1 >= LARGE_COMPONENT_SIZE)
    )
    return members.join(large_components, "component", "left").withColumn(
        "group", group
    )


def _find_group_pairs(members: DataFrame, bucket_count: Column) -> DataFrame:
    """Pair each group with the `other` groups that share a posting list, and with itself if it spans multiple components."""
    groups = members.groupBy("group").agg(
        bucket_count, (F.min("component") != F.max("component")).alias("mixed")
    )
    group_postings = members.select(
        explode("listed").alias("value"), "group"
    ).distinct()
    pairs = (
        group_postings.join(group_postings.toDF("value", "other"), "value")
        .select("group", "other")
        .distinct()
    )
    other_groups = groups.select("group", "cells").toDF("other", "other_cells")
    return (
        pairs.join(groups, "group")
        .filter("group != other OR mixed")
        .join(other_groups, "other")
    )


def _assign_hub_blocks(members: DataFrame, bucket_count: Column) -> DataFrame:
    """Assign blocks that pair each bucket with its family's hubs: the members with the lowest share of exclusive shingles."""
    members_with_counts = members.join(
        members.groupBy("family").agg(bucket_count), "family"
    )
    member_struct = struct("doc_id", "component", "listed", "family", "cells")
    hubs = (
        members_with_counts.groupBy(
            "family", pmod(F.hash("doc_id"), lit(_HUBS_PER_FAMILY))
        )
        .agg(
            max_by(
                member_struct, struct(col("reach") / col("n_shingles"), "doc_id")
            ).alias("hub")
        )
        .select(
            "hub.*",
            _explode_bucket_ids("hub.cells").alias("cell"),
            lit(True).alias("probing"),
        )
    )
    indexed_members = members_with_counts.withColumns(
        {"cell": _bucket_id(), "probing": lit(False)}
    ).select(hubs.columns)
    return hubs.union(indexed_members).withColumns(
        {"tile": struct("family", "cell"), "indexed": ~col("probing")}
    )


def _assign_group_pair_blocks(paired_members: DataFrame) -> DataFrame:
    """Assign a block to every combination of a group's buckets with the buckets of its paired groups."""
    own_bucket = struct(col("group").alias("group"), _bucket_id().alias("cell"))
    other_bucket = struct(col("other").alias("group"), col("other_cell").alias("cell"))
    return (
        paired_members.repartition("doc_id")
        .withColumn("other_cell", _explode_bucket_ids("other_cells"))
        .withColumns(
            {
                "tile": sort_array(array(own_bucket, other_bucket)),
                "probing": own_bucket >= other_bucket,
                "indexed": own_bucket <= other_bucket,
            }
        )
    )


def _compare(seats: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compare the documents in each block and return `high` to `low` edges between the components it connects."""

    def connect_block(table: pa.Table) -> pa.Table:
        block = ComparisonBlock(
            rule, table["text"].combine_chunks(), table["listed"].to_pylist()
        )
        old_labels = table["component"].to_numpy()
        new_labels = block.connect(
            old_labels, table["probing"].to_numpy(), table["indexed"].to_numpy()
        )
        return pa.table(
            {
                "high": old_labels[old_labels != new_labels],
                "low": new_labels[old_labels != new_labels],
            }
        )

    block_rows = seats.select(
        col("tile").cast("string"), "component", "probing", "indexed", "listed", "text"
    )
    return block_rows.groupBy("tile").applyInArrow(connect_block, "high long, low long")
