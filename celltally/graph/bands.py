"""MinHash LSH (Broder; Indyk and Motwani) with an adaptive band length that keeps buckets small."""

import random
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, get, xxhash64

NUM_HASHES = 64
MAX_BAND_LENGTH = 6
# Target false negative rate for pairs exactly at the similarity threshold. It is far lower for more similar pairs.
MISS_RATE = 0.03

_MAX_COMPARISONS_PER_KEY = 2
_TRIAL_BANDS = 8


def compute_minhash_signatures(edges: DataFrame) -> DataFrame:
    """Compute a MinHash `signature` per `src`: the minimum of each of `NUM_HASHES` hashes over its `dst` values."""
    min_hashes_sql = ", ".join(
        f"min(xxhash64({seed}, contact))" for seed in range(NUM_HASHES)
    )
    hashed_edges = edges.select("src", xxhash64("dst").alias("contact"))
    return hashed_edges.groupBy("src").agg(
        expr(f"array({min_hashes_sql})").alias("signature")
    )


def generate_lsh_band_keys(signatures: DataFrame, threshold: float) -> DataFrame:
    """Explode each `signature` into one `key` per band. Rows meeting the similarity threshold very likely share a key.

    Uses the shortest band length that yields few collisions per key on average. Band length and band count increase
    with the row count, so the number of comparisons grows only slightly faster than linearly.
    """
    band_length = next(
        (
            length
            for length in range(2, MAX_BAND_LENGTH)
            if _is_selective(signatures, length)
        ),
        MAX_BAND_LENGTH,
    )
    return _keys(signatures, band_length, _count_required_bands(band_length, threshold))


def _is_selective(signatures: DataFrame, band_length: int) -> bool:
    bucket_sizes = _keys(signatures, band_length, _TRIAL_BANDS).groupBy("key").count()
    return (
        bucket_sizes.selectExpr("sum(count * (count - 1) / 2) / sum(count)").first()[0]
        or 0
    ) <= _MAX_COMPARISONS_PER_KEY


def _keys(signatures: DataFrame, band_length: int, num_bands: int) -> DataFrame:
    rng = random.Random(band_length)
    band_indices_sql = ", ".join(
        f"array{tuple(rng.sample(range(NUM_HASHES), band_length))}"
        for _ in range(num_bands)
    )
    band_key = xxhash64(
        "band", *(get("signature", get("band", i)) for i in range(band_length))
    )
    banded_signatures = signatures.withColumn(
        "band", explode(expr(f"array({band_indices_sql})"))
    )
    return banded_signatures.withColumn("key", band_key).drop("band", "signature")


def _count_required_bands(band_length: int, threshold: float) -> int:
    """Return the minimum number of bands that keeps the false negative rate at `threshold` within `MISS_RATE`.

    Each hash matches with probability equal to the pair's Jaccard similarity, and a band is a random subset of hashes.
    """

    def false_negative_rate(num_bands: int) -> float:
        return sum(
            comb(NUM_HASHES, num_matches)
            * threshold**num_matches
            * (1 - threshold) ** (NUM_HASHES - num_matches)
            * (1 - comb(num_matches, band_length) / comb(NUM_HASHES, band_length))
            ** num_bands
            for num_matches in range(NUM_HASHES + 1)
        )

    num_bands = next(
        (n for n in range(1, 5_000) if false_negative_rate(n) <= MISS_RATE), None
    )
    if num_bands is None:
        raise ValueError(
            f"{NUM_HASHES} hashes can't tell a similarity of {threshold} from chance in these circles"
        )
    return num_bands
