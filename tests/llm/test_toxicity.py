import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from celltally.llm.queries import get_toxicity_scores
from celltally.llm.tables import read_corpus_table
from celltally.llm.text_cnn import CnnSettings, TextCnn, hash_words, train_cnn
from celltally.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity,
    calibrate_language_thresholds,
)
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    table,
    words,
)

# Placeholder words used instead of real insults.
INSULTS = ("grawlix", "jarns", "quimp")


def make_toxic_text(rng, num_clean_words):
    tokens = [*words(rng, num_clean_words), *rng.sample(INSULTS, 2)]
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [
        (i, make_toxic_text(rng, 40) if i % 4 == 0 else random_text(rng, 40), "en")
        for i in range(800)
    ]
    edge_cases = [(1000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    label_rows = [(i, 1, int(i % 4 == 0 and i < 1000)) for i, *_ in rows + edge_cases]
    return documents(spark, rows + rows[:9] + edge_cases), labels(
        spark, [*label_rows, (1, 1, 1), (None, 1, 1), (2, 1, None)]
    )


def random_network(rng, width):
    """Build a random TextCnn with six importance-weighted buckets, seven 3-dimensional embeddings and four filters."""
    weights = (rng.normal(size=shape) / 3 for shape in ((7, 3), (4, width, 3), 4, 4, 1))
    return TextCnn(np.arange(6), np.append(rng.normal(size=6), 0), *weights)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = random_network(rng, width=2)
    texts = [model.condensed(rng.integers(0, 7, (length, 3))) for length in (0, 1, 9)]
    classes = np.array([0.0, 1.0, 0.0])

    def compute_loss():
        scores = np.array([model._probability(model._pool(text)[0]) for text in texts])
        return -np.mean(np.log(np.where(classes == 1, scores, 1 - scores)))

    for parameter, gradient in zip(model.parameters(), model.gradients(texts, classes)):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_max_pooling_on_condensed_text_matches_full_text(width):
    rng = np.random.default_rng(width)
    padding = np.full((width, 3), 6)
    for length in [0, 1, 2, *rng.integers(3, 60, 100), 200_000]:
        model = random_network(rng, width)
        rows = rng.integers(0, 7, (length, 3))
        rows[rng.random(length) < 0.8, :2] = 6
        embedded = model._embed(np.concatenate([padding, rows, padding]))
        windows = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=0)
        feature_maps = (
            np.einsum("pdw,fwd->pf", windows, model.filters) + model.filter_bias
        )
        assert model._pool(model.condensed(rows))[0] == pytest.approx(
            feature_maps.max(axis=0).clip(0)
        )


def test_flags_multiple_insults_but_not_a_single_insult():
    rng = random.Random(2)
    *seen, unseen_a, unseen_b, unseen_c = (f"grawlix{i}" for i in range(33))

    def make_text(insults):
        return " ".join(
            f"{random_text(rng, 8)} {insult}" for insult in [*insults, "", "", ""][:4]
        )

    toxic = [make_text(rng.sample(seen, 3)) for _ in range(200)]
    clean = [make_text([insult]) for insult in [*seen * 3, *[""] * 700]]
    tokenized, buckets = hash_words(pa.array(toxic + clean))
    model = train_cnn(
        tokenized.by_text(buckets), np.repeat([True, False], [len(toxic), len(clean)])
    )
    single_insult_scores = model.score(
        pa.array([make_text([insult]) for insult in seen])
    ).to_numpy()
    multi_insult_scores = model.score(
        pa.array([make_text(rng.sample(seen, 4)) for _ in range(100)])
    ).to_numpy()
    assert single_insult_scores.max() < DEFAULT_THRESHOLD <= multi_insult_scores.min()
    assert (
        model.score(pa.array([make_text([unseen_a, unseen_b, unseen_c])]))[0].as_py()
        >= DEFAULT_THRESHOLD
    )


def test_scores_cover_full_text_and_depend_only_on_words(spark, examples):
    rng = random.Random(1)
    classifier = fit_toxicity(*examples)
    toxic_text = make_toxic_text(rng, 30)
    toxic = [
        (1, toxic_text, "en"),
        (1, toxic_text, "en"),
        (None, toxic_text, None),
        (2, f"{'plain ' * 400_000} JARNS, quimp!", "fr"),
    ]
    clean = [
        (3, random_text(rng, 50), "en"),
        *((10 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = documents(spark, toxic + clean)
    predictions = classifier.judge(docs).collect()
    assert_rows_equal([row.document[:3] for row in predictions if row.toxic], toxic)
    scores = {row.document.doc_id: row.score for row in predictions}
    assert (
        scores[1] == scores[None]
        and scores[10] == scores[11]
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert {row.threshold for row in predictions if row.document.lang != "en"} == {
        DEFAULT_THRESHOLD
    }
    assert [lang for lang, _ in rows_of(classifier.thresholds)] == ["en"]
    assert list(predictions[0].document.asDict()) == docs.columns


def test_training_is_bounded_and_deterministic(spark, examples, monkeypatch):
    docs, labels_df = examples
    models = [
        fit_toxicity(df, labels_df, 50, 2_000).model.value
        for df in (docs, docs.repartition(3))
    ]
    assert models[0].score(pa.array(["quimp ba"])) == models[1].score(
        pa.array(["quimp ba"])
    )

    def interrupt_training(texts, classes, settings):
        raise InterruptedError(sum(map(len, texts)), classes.sum(), (~classes).sum())

    monkeypatch.setattr("celltally.llm.toxicity.train_cnn", interrupt_training)
    with pytest.raises(InterruptedError) as exc_info:
        fit_toxicity(docs, labels_df, 50, 2_000)
    total_words, *class_sizes = exc_info.value.args
    assert 1_900 < total_words <= 2_000 and max(class_sizes) <= 50


def test_flags_nothing_without_training_data(spark):
    classifier = fit_toxicity(
        documents(spark, []), labels(spark, []), settings=CnnSettings(widths=(2, 5))
    )
    assert_rows_equal(
        classifier.judge(documents(spark, [(1, "quimp", "en")])).select("toxic"),
        [(False,)],
    )
    assert classifier.judge(documents(spark, [])).count() == 0


def test_language_threshold_is_midpoint_between_class_scores(spark):
    scores_by_lang = {"de": (0.105, 0.305), None: (0.605, 0.905)}
    rows = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in (False, True)
    ] * 10
    rows += [("rare", True, 0.9), ("rare", False, 0.1)]
    scored = table(spark, "lang string, label boolean, score double", rows)
    assert_rows_equal(
        calibrate_language_thresholds(scored), [("de", 0.2), (None, 0.75)]
    )


def test_held_out_accuracy(spark, large_data_dir):
    labels_df = read_corpus_table(spark, large_data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    rows = (
        get_toxicity_scores(spark, large_data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    toxic, clean = (
        np.array([row.score for row in rows if row.held_out and row.label == label])
        for label in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() > 0.93
    assert (toxic >= DEFAULT_THRESHOLD).mean() > 0.8 and (
        clean >= DEFAULT_THRESHOLD
    ).mean() < 0.015
