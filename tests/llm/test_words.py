"""Test the NumPy helpers against plain Python reference implementations."""

import re
from math import comb

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from celltally.llm.binomial import clopper_pearson_upper_bound
from celltally.llm.ranking import with_running_total
from celltally.llm.words import LOWER_ALPHANUMERIC, NON_SPACE, Words
from tests.compare import assert_rows_equal, rows_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aB \n\x00,\u00e9\U0001f600", max_size=60)
        | st.text("ab", max_size=40)
    )
)
def test_tokenization_matches_regex_and_hashes_do_not_collide(texts):
    for alphabet, pattern, normalized_b in (
        (NON_SPACE, r"[^ \t-\r]+", "B"),
        (LOWER_ALPHANUMERIC, r"[^\0-/:-`{-\x7f]+", "b"),
    ):
        expected = [
            re.findall(pattern, (text or "").replace("B", normalized_b))
            for text in texts
        ]
        words = Words.of(pa.array(texts, pa.string()), alphabet)
        strings = words.strings().to_pylist()
        hashes = words.hashes().tolist()
        assert words.by_text(strings) == expected
        assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 200), (40, 50)])
def test_binomial_cdf_at_upper_bound_equals_alpha(failures, trials):
    rate = clopper_pearson_upper_bound(failures, trials, 0.05)
    tail = sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(5, 5, 0.05)
        == 1
    )


def test_running_total_matches_window_sum(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 40) AS key", "id % 2 AS tier", "id % 7 AS weight"
    )
    window_spec = Window.partitionBy("key").orderBy(
        "tier", xxhash64(lit("total"), "id")
    )
    expected = df.select("id", F.sum("weight").over(window_spec) - col("weight"))
    totals = with_running_total(df, "total", col("weight"), ["id"], ["key"], ["tier"])
    assert_rows_equal(totals.select("id", "total"), rows_of(expected))
