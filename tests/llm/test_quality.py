import random
import re
from collections import Counter
from importlib.resources import files

import pytest

from celltally.llm.binomial import clopper_pearson_upper_bound
from celltally.llm.quality import calibrate_quality
from celltally.llm.queries import get_quality_verdicts
from celltally.llm.tables import read_corpus_table
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, random_text, words

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_text_with_symbols(rng, symbol_ratio):
    return " ".join(
        word + "#" * (position < 100 * symbol_ratio)
        for position, word in enumerate(words(rng, 100))
    )


def test_edge_case_signals_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rng = random.Random(0)
    boundary_text = f"a b c d e {random_text(rng, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text.replace(" a b", "\na b"),
        "x " * 11,
        random_text(rng, 500_000),
    ]
    rows = [*enumerate(texts), (None, boundary_text), (3, "one")]
    docs = documents(spark, rows)
    verdicts = calibrate_quality(docs, labels(spark, [])).judge(docs)
    expected = [(doc_id, *reference_signals(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        verdicts.select("document.doc_id", *BASE_SIGNAL_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert verdicts.select("document.*").columns == docs.columns


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert calibrate_quality(docs, labels(spark, [(1, 1, 0)])).judge(docs).count() == 0


def test_cutoffs_satisfy_holdout_risk_bound_per_stratum(spark):
    rng = random.Random(1)
    # Samplers return symbols per word. In `code`, bad documents far outnumber and overlap good ones, favoring overly strict cutoffs.
    groups = [
        ("plain", 1, 400, lambda: 0),
        ("plain", 0, 40, lambda: 0.5),
        (None, 1, 400, lambda: 0),
        (None, 0, 40, lambda: 0.5),
        (
            "code",
            1,
            400,
            lambda: (
                rng.uniform(0, 0.3) if rng.random() < 0.9 else rng.uniform(0.3, 0.7)
            ),
        ),
        ("code", 0, 1500, lambda: rng.uniform(0.35, 0.95)),
        ("rare", 1, 30, lambda: 0),
        ("rare", 0, 30, lambda: 0.5),
    ]
    rows = [
        (make_text_with_symbols(rng, sampler()), lang, label)
        for lang, label, count, sampler in groups
        for _ in range(count)
    ]
    docs = documents(spark, [(i, text, lang) for i, (text, lang, _) in enumerate(rows)])
    label_rows = [(i, label, 0) for i, (*_, label) in enumerate(rows)]
    quality = calibrate_quality(
        docs,
        labels(
            spark,
            [*label_rows, *label_rows[:50], (0, 0, 0), (None, 1, 0), (1, None, 0)],
        ),
    )

    cutoffs = {row.stratum: row for row in quality.cutoffs.collect()}
    assert cutoffs.keys() == {"plain", None, "code"}
    for row in cutoffs.values():
        assert (
            row.risk_bound
            == clopper_pearson_upper_bound(
                row.false_rejections, row.tested, (1 - 0.95) / 4
            )
            <= 0.05
        )
    assert (
        cutoffs["plain"].cutoffs.symbols < 0.5 < cutoffs["code"].cutoffs.symbols < 0.8
    )
    rejected = Counter(
        rows[i][1:]
        for (i,) in rows_of(
            quality.judge(docs).filter("NOT kept").select("document.doc_id")
        )
    )
    assert rejected["plain", 0] == rejected[None, 0] == 40 and rejected["code", 0] > 400
    assert (
        rejected["plain", 1] == rejected["rare", 0] == 0 and rejected["code", 1] <= 20
    )


def test_signals_match_sql(spark, data_dir):
    sql = (files("celltally.llm") / "base_quality_signals.sql").read_text()
    assert (
        assert_matches_sql(
            get_quality_verdicts(spark, data_dir).select(
                "doc_id", *BASE_SIGNAL_COLUMNS
            ),
            data_dir,
            sql,
        )
        > 0
    )


def test_held_out_accuracy(spark, large_data_dir):
    docs, labels_df = (
        read_corpus_table(spark, large_data_dir, name)
        for name in ("documents", "labels")
    )
    verdicts = (
        calibrate_quality(docs, labels_df.filter("doc_id % 3 > 0"))
        .judge(docs)
        .filter("NOT base_failed")
    )
    holdout = verdicts.select("document.doc_id", "kept").join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    pass_rates = dict(
        rows_of(
            holdout.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_rejects_zero_max_false_rejection(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        calibrate_quality(
            documents(spark, []), labels(spark, []), max_false_rejection=0
        )
