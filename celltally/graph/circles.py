"""Find pairs of numbers with nearly identical contact sets, such as a churned subscriber back under a new number.

Uses prefix filtering: with contacts sorted by ascending frequency, two similar sets must share a prefix contact (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection"). Low-frequency prefix contacts generate candidates
through an exact self-join. That join would be quadratic for sets made up largely of popular contacts, so those use
MinHash LSH instead. Contact sets are never collected into arrays, regardless of their size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from celltally.functions.records import coalesce_zero
from celltally.graph.bands import generate_lsh_band_keys, compute_minhash_signatures
from celltally.graph.edges import build_directed_edges
from celltally.operators.ordered import with_window_columns, sum_before
from celltally.operators.skew import join_lookup
from celltally.sources.tables import read_table
from celltally.storage import StagingTables, materialize

# A contact that appears in more prefixes than this is treated as a hot key.
MAX_CIRCLES_PER_CONTACT = 128
_CIRCLES_PER_SALT = 2_000


def find_similar_pairs(
    edges: DataFrame, threshold: Fraction = Fraction(1, 2), min_contacts: int = 5
) -> DataFrame:
    """Return pairs of numbers with at least `min_contacts` contacts whose exact Jaccard similarity meets `threshold`.

    A pair can be missed only if its rarest shared contact is a hot key, and then at the rate `bands.MISS_RATE`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    with StagingTables(edges.sparkSession) as staging:
        edges = staging.write(edges)
        candidates = _prune_candidate_pairs(
            generate_candidate_pairs(edges, threshold, min_contacts, staging), threshold
        )
        contacts = join_lookup(candidates, edges.toDF("small", "dst"), "small", "inner")
        overlap = col("shared_contacts")
        return materialize(
            join_lookup(
                contacts, edges.toDF("large", "dst"), ["large", "dst"], "left_semi"
            )
            .groupBy("small", "large", "both_sizes")
            .agg(count("*").alias("shared_contacts"))
            .filter(_meets_jaccard_threshold(overlap, col("both_sizes"), threshold))
            .select(
                least("small", "large").alias("number_a"),
                greatest("small", "large").alias("number_b"),
                overlap,
                (overlap / (col("both_sizes") - overlap)).alias("similarity"),
            )
        )


def generate_candidate_pairs(
    edges: DataFrame, threshold: Fraction, min_contacts: int, staging: StagingTables
) -> DataFrame:
    """Return a row per match of a smaller contact set `a` and a larger one `b` on a rare contact or LSH band key."""
    prefixes = _select_prefix_contacts(edges, threshold, min_contacts, staging)
    hot_keys = staging.write(
        prefixes.groupBy("dst").count().filter(col("count") > MAX_CIRCLES_PER_CONTACT)
    )
    rare_prefixes = join_lookup(prefixes, hot_keys, "dst", "left_anti")
    candidates = (
        rare_prefixes.toDF("dst", "a")
        .join(rare_prefixes.toDF("dst", "b"), "dst")
        .select("a", "b")
    )
    if not hot_keys.isEmpty():
        full_set = (
            col("circle").withField("remaining", col("circle.size")).alias("circle")
        )
        hot_sets = staging.write(
            join_lookup(prefixes, hot_keys, "dst", "left_semi")
            .select("circle.src", full_set)
            .distinct()
        )
        signatures = staging.write(
            compute_minhash_signatures(join_lookup(edges, hot_sets, "src", "left_semi"))
            .join(hot_sets, "src")
            .drop("src")
        )
        candidates = candidates.union(
            _join_on_band_keys(
                generate_lsh_band_keys(signatures, float(threshold)), staging
            )
        )
    return candidates.filter("a < b")


def _join_on_band_keys(band_keys: DataFrame, staging: StagingTables) -> DataFrame:
    """Self-join on LSH band keys, salting large buckets because identical contact sets share every key."""
    salt_counts = band_keys.groupBy("key").agg(
        ceil(count("*") / _CIRCLES_PER_SALT).cast("int").alias("salts")
    )
    with_salt_counts = join_lookup(
        band_keys, staging.write(salt_counts.filter("salts > 1")), "key"
    ).fillna(1, ["salts"])
    salted = with_salt_counts.select(
        "key", pmod(F.hash("circle.src"), "salts"), "circle"
    ).toDF("key", "salt", "a")
    replicated = with_salt_counts.select(
        "key", explode(sequence(lit(0), col("salts") - 1)), "circle"
    )
    return salted.join(replicated.toDF("key", "salt", "b"), ["key", "salt"]).select(
        "a", "b"
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap and combined size meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _select_prefix_contacts(
    edges: DataFrame, threshold: Fraction, min_contacts: int, staging: StagingTables
) -> DataFrame:
    """Return each set's prefix: the contacts that could be the rarest one it shares with a similar set.

    `remaining` counts the set's contacts from this one onward. `bits` is a 64-bit bitmap of its hashed contacts.
    """
    set_stats = edges.groupBy("src").agg(
        count("*").alias("size"),
        bit_or(expr("shiftleft(1L, pmod(hash(dst), 64))")).alias("bits"),
    )
    in_degrees = edges.groupBy("dst").agg(count("*").alias("popularity"))
    eligible_edges = join_lookup(
        edges, set_stats.filter(col("size") >= min_contacts), "src", "inner"
    )
    contacts = staging.write(join_lookup(eligible_edges, in_degrees, "dst"))
    ranked = with_window_columns(
        contacts, ["src"], ["popularity", "dst"], rarer=sum_before(lit(1))
    )
    remaining = col("size") - coalesce_zero("rarer")
    is_prefix_contact = (col("popularity") > 1) & _meets_jaccard_threshold(
        remaining, col("size") + remaining, threshold
    )
    set_summary = struct("size", "src", remaining.alias("remaining"), "bits")
    return staging.write(
        ranked.filter(is_prefix_contact).select("dst", set_summary.alias("circle"))
    )


def _prune_candidate_pairs(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct (`small`, `large`) pairs that pass the size, positional and bitmap filters."""
    size_sum = col("a.size") + col("b.size")
    # Each bit set in only one bitmap implies at least one contact that isn't shared.
    bitmap_bound = floor(
        (size_sum - bit_count(col("a.bits").bitwiseXOR(col("b.bits")))) / 2
    )
    max_overlap = least("a.remaining", "b.remaining", bitmap_bound)
    return (
        candidates.filter(_meets_jaccard_threshold(max_overlap, size_sum, threshold))
        .select(
            col("a.src").alias("small"),
            col("b.src").alias("large"),
            size_sum.alias("both_sizes"),
        )
        .distinct()
    )


def similar_contact_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_similar_pairs` on the call and SMS history in `data_dir`."""
    return find_similar_pairs(
        build_directed_edges(read_table(spark, data_dir, "cdr_history"))
    )
