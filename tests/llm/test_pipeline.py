import random

import pytest

from corpus_pipeline import STAGES, run
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, labels, random_text, table


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return a synthetic corpus directory and the document IDs that each filtering stage should drop."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("corpus")
    clean = [random_text(rng, 120) for _ in range(500)]
    benchmark_text = random_text(rng, 30)
    bad_texts_by_stage = [
        [
            None,
            "",
            "too short",
            *(random_text(rng, 50).replace(" ", "### ") for _ in range(30)),
        ],
        [
            f"{random_text(rng, 60)} grawlix {random_text(rng, 60)} quimp"
            for _ in range(80)
        ],
        [clean[0], f"{clean[1]} the end", clean[2].replace(" ", "\n")],
        [f"{random_text(rng, 100)} {benchmark_text}"],
    ]
    texts, dropped_ids = [*clean, " ".join(f"n{i}word" for i in range(100_000))], []
    for bad_texts in bad_texts_by_stage:
        dropped_ids.append(set(range(len(texts), len(texts) + len(bad_texts))))
        texts += bad_texts
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    documents(
        spark, [*rows, rows[7], (None, random_text(rng, 50), None)]
    ).write.parquet(f"{folder}/documents.parquet")
    label_rows = [
        (i, int(i not in dropped_ids[0]), int(i in dropped_ids[1]))
        for i in range(len(texts))
    ]
    labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
    table(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder), dropped_ids


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in df.select("doc_id").collect()}


def test_each_stage_drops_only_expected_documents(spark, corpus, tmp_path):
    folder, dropped_ids = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected in zip(STAGES, dropped_ids):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        filtered = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered.schema == docs.schema and filtered.exceptAll(docs).isEmpty()
        assert collect_doc_ids(docs) - collect_doc_ids(filtered) == expected
        docs = filtered
    assert docs.count() == len(collect_doc_ids(docs))
    assert collect_doc_ids(run(spark, folder)) == collect_doc_ids(docs)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name, stage):
    assert stage(spark, documents(spark, []), corpus[0]).count() == 0


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("toxicity", [1, 2, 3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_nulls_duplicates_and_long_texts_in_isolation(
    spark, corpus, name, expected
):
    rng = random.Random(1)
    rows = [
        (1, None, None),
        (2, "", "en"),
        *[(3, random_text(rng, 80), "en")] * 2,
        (None, random_text(rng, 80), None),
    ]
    docs = documents(
        spark, [*rows, (4, " ".join(f"n{i}word" for i in range(100_000)), None)]
    )
    result = dict(STAGES)[name](spark, docs, corpus[0])
    assert_rows_equal(
        (result.filter("start = 0") if name == "packing" else result).select("doc_id"),
        list(zip(expected)),
    )
