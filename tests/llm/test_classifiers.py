"""Test toxicity and quality models on held-out texts. Toxic and low-quality texts are synthetic."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    documents,
    create_table_df,
    edge_case_documents,
    random_words,
    sample_table,
)
from tests.support import data_folder, rows_of
from tidebook.llm import quality, queries
from tidebook.llm import toxicity as bags
from tidebook.llm.fitting import SampleLimits, labelled_sample
from tidebook.llm.quality import grade_quality, train_quality_model
from tidebook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model


def make_comment(seed: int, insult: str = "") -> str:
    return " ".join([*random_words(seed, 80, 300), insult, insult])


def make_graded_text(seed: int, grade: int) -> str:
    """Generate a text in which lower grades have more uppercase words ending in ``!!``."""
    words = random_words(seed, 90, 300)
    n_uppercase = {10: 90, 20: 45, 30: 15, 50: 0}[grade]
    return " ".join(
        [f"{word.upper()}!!" for word in words[:n_uppercase]] + words[n_uppercase:]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = [
        (doc_id, make_comment(doc_id, "blockhead" if doc_id % 4 == 0 else ""))
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)] + [
        (None, 1),
        (900, 0),
        (901, None),
    ]
    labels = with_conflicting_columns(create_table_df(spark, "labels", labels))
    return train_toxicity_model(documents(spark, docs + edge_case_documents()), labels)


def test_unseen_misspellings_are_classified_as_toxic(spark, toxicity):
    spellings = ["blockhead", "BLOCKHEAD!", "blockheadz", "blokhead", "", "bread"]
    docs = documents(
        spark, [(i, make_comment(1_000, word)) for i, word in enumerate(spellings)]
    )
    predictions = rows_of(score_toxicity(docs, toxicity), "doc_id", "predicted")
    assert [prediction for _, prediction in predictions] == [1, 1, 1, 1, 0, 0]
    non_toxic_df = drop_toxic(docs, toxicity)
    assert non_toxic_df.columns == docs.columns and rows_of(non_toxic_df, "doc_id") == [
        (4,),
        (5,),
    ]


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(
    spark, toxicity
):
    long_toxic_text = " ".join(random_words(1, 50_000, 300) + ["blockhead"] * 2_000)
    docs = documents(spark, [*edge_case_documents(), (1, long_toxic_text)])
    rows = rows_of(score_toxicity(docs, toxicity), "doc_id", "score")
    assert len(rows) == len(edge_case_documents()) + 1 and rows[0][1] > 0.7
    assert (
        all(0 <= score < 0.5 for _, score in rows[1:])
        and dict(rows)[900] == dict(rows)[901]
    )
    at_threshold_df = score_toxicity(
        docs.where("doc_id = 900"), toxicity, dict(rows)[900]
    )
    assert at_threshold_df.first().predicted == 1


@pytest.mark.parametrize("labels", [[], [(903, 1)], [(900, 0), (901, 1)]])
def test_uninformative_labels_produce_constant_model(spark, labels):
    docs = documents(spark, edge_case_documents())
    labels = create_table_df(spark, "labels", labels)
    scores_df = score_toxicity(docs, train_toxicity_model(docs, labels))
    assert set(rows_of(scores_df, "score", "predicted")) == {(0.5, 0)}
    grades_df = grade_quality(
        docs, train_quality_model(docs, labels, "toxic"), min_grade=1
    )
    assert (
        len(set(rows_of(grades_df, "expected_grade", "tail_probability", "kept"))) == 1
    )


def test_labelled_sample_is_bounded_balanced_and_deterministic(spark):
    docs = documents(spark, [(doc_id, f"{doc_id:010d}") for doc_id in range(400)] * 2)
    labels = create_table_df(
        spark, "labels", [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1_000)]
    )
    texts, targets = labelled_sample(
        docs, labels, "toxic", SampleLimits(rows=60, text_bytes=505)
    )
    assert (
        len(set(texts.to_pylist())) == len(targets) == 50 and 15 <= targets.sum() <= 35
    )
    resampled_texts, _ = labelled_sample(
        docs.repartition(5), labels, "toxic", SampleLimits(rows=50)
    )
    assert resampled_texts == texts


def test_recovers_ordinal_grades_with_monotonic_tail_probabilities(spark):
    grades = [10, 20, 30, 50]
    docs = [
        (doc_id, make_graded_text(doc_id, grades[doc_id % 4])) for doc_id in range(440)
    ]
    labels = create_table_df(
        spark, "labels", [(doc_id, None, grades[doc_id % 4]) for doc_id in range(400)]
    )
    model = train_quality_model(documents(spark, docs), labels, "quality")
    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()

    held_out_df = documents(spark, docs[400:] + edge_case_documents())
    columns = "doc_id", "expected_grade", "tail_probability", "kept"
    lenient, strict = (
        rows_of(grade_quality(held_out_df, model, min_grade), *columns)
        for min_grade in (20, 25)
    )
    assert len(strict) == 40 + len(edge_case_documents())
    for (doc_id, expected_grade, strict_tail, is_kept), (*_, lenient_tail, _) in zip(
        strict, lenient
    ):
        assert 10 <= expected_grade <= 50 and 0 <= strict_tail <= lenient_tail <= 1
        if doc_id in range(440):
            assert abs(expected_grade - grades[doc_id % 4]) < 4 and is_kept == (
                grades[doc_id % 4] >= 25
            )


@pytest.mark.parametrize(
    ("query", "label", "verdict"),
    [
        (queries.toxicity_scores, "toxic", "predicted"),
        (queries.quality_grades, "quality", "kept"),
    ],
)
def test_per_class_recall_on_held_out_documents(spark, query, label, verdict):
    true_labels = dict(sample_table("labels", "doc_id", label, size="sf0.01"))
    held_out = rows_of(
        query(spark, data_folder("sf0.01")).where("held_out"), "doc_id", verdict
    )
    for target in (0, 1):
        is_correct = [
            prediction == target
            for doc_id, prediction in held_out
            if true_labels.get(doc_id) == target
        ]
        assert len(is_correct) >= 8 and np.mean(is_correct) >= 0.8


def numerical_gradient(loss_fn, params: np.ndarray, index, step: float = 1e-6) -> float:
    """Return the central difference of ``loss_fn``, perturbing ``params[index]`` in place."""
    losses = []
    for delta in (step, -2 * step, step):
        params[index] += delta
        losses.append(loss_fn())
    return (losses[0] - losses[1]) / (2 * step)


def reference_margin(model: bags.ToxicityModel, text: str) -> float:
    """Compute the logit margin by averaging n-gram embeddings and applying the output layer."""

    def hash_to_bucket(ngram: str) -> int:
        hashed = ord(ngram[0])
        for char in ngram:
            hashed = (
                (hashed * 0x9E3779B97F4A7C15 + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
            )
            hashed ^= hashed >> 32
        return hashed % bags.BUCKETS

    embeddings = dict(zip(model.buckets, model.embeddings))
    word_counts = Counter(text.split())
    total = np.zeros(len(model.weights))
    size = bags.PADDING
    for word, count in word_counts.items():
        padded_word = f"<{word.lower().strip(string.punctuation)}>"
        ngrams = [
            padded_word[i : i + n]
            for n in (3, 4, 5)
            for i in range(len(padded_word) - n + 1)
        ]
        weight = count / (1 + (count - 1) / (bags.HALVING_SHARE * word_counts.total()))
        total += weight * sum(
            embeddings.get(hash_to_bucket(ngram), 0) for ngram in ngrams
        )
        size += count * len(ngrams)
    non_toxic_logit, toxic_logit = total / size @ model.weights + model.bias
    return toxic_logit - non_toxic_logit


def test_toxicity_scores_match_reference(spark, toxicity):
    texts = [
        make_comment(7),
        make_comment(8, "Blockhead,"),
        "blockhead " * 40,
        "Ärger! ?",
        "",
    ]
    scores_df = score_toxicity(documents(spark, enumerate(texts)), toxicity)
    expected = [1 / (1 + math.exp(-reference_margin(toxicity, text))) for text in texts]
    assert [
        score for _, score in rows_of(scores_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_toxicity_gradients_match_finite_differences():
    texts = ["you block", "kind words", "kind kind you"]
    is_toxic = np.array([True, False, False])
    rng = np.random.default_rng(0)
    sample = bags._NgramBags.of(pa.array(texts))
    bucket_mask = sample.scales() > 0
    shapes = [(bucket_mask.sum(), 3), (3, 2), 2]
    model = bags.ToxicityModel(
        np.flatnonzero(bucket_mask), *(rng.normal(size=shape) for shape in shapes)
    )

    def compute_loss() -> float:
        margins = np.array([reference_margin(model, text) for text in texts])
        l2_penalty = bags.SOFTMAX_DECAY / 2 * np.square(model.weights).sum()
        return (
            np.logaddexp(0, np.where(is_toxic, -margins, margins)) @ [0.5, 0.25, 0.25]
            + l2_penalty
        )

    grad_args = (
        sample.vectors(model.buckets, model.embeddings),
        is_toxic,
        model.weights,
        model.bias,
    )
    embedding_grad = np.outer(
        sample.spread(bags._margin_gradients(*grad_args))[bucket_mask],
        np.diff(model.weights),
    )
    gradients = [embedding_grad, *bags._softmax_gradients(*grad_args)]
    for params, gradient in zip(
        [model.embeddings, model.weights, model.bias], gradients
    ):
        expected = [
            numerical_gradient(compute_loss, params, index)
            for index in np.ndindex(params.shape)
        ]
        assert gradient.ravel() == pytest.approx(expected, abs=1e-8)


def test_learns_context_words_that_negate_toxicity(spark):
    phrases = ["", "blockhead", "blockhead quoting", ""]
    docs = [
        (doc_id, make_comment(doc_id, phrases[doc_id % 4])) for doc_id in range(280)
    ]
    labels = create_table_df(
        spark, "labels", [(doc_id, int(doc_id % 4 == 1)) for doc_id in range(240)]
    )
    model = train_toxicity_model(documents(spark, docs), labels)
    predictions = rows_of(
        score_toxicity(documents(spark, docs[240:]), model), "doc_id", "predicted"
    )
    assert predictions == [(doc_id, int(doc_id % 4 == 1)) for doc_id in range(240, 280)]


def test_quality_gradients_and_grades_match_cumulative_link_model(spark, monkeypatch):
    grades = [10, 20, 30, 50]
    texts = [make_graded_text(doc_id, grades[doc_id % 4]) for doc_id in range(8)]
    features = quality._extract_features(pa.array(texts))
    gradients = []
    weights = np.random.default_rng(0).normal(0, 0.3, quality.BUCKETS)
    spacing = np.array([-1.0, 0.5, 0.2])

    def fake_minimise(gradient_fn, *_) -> list[np.ndarray]:
        gradients.extend(gradient_fn(weights, spacing))
        return [weights, spacing]

    def predict_proba(row: int) -> np.ndarray:
        row_mask = features.rows == row
        score = features.values[row_mask] @ weights[features.columns[row_mask]]
        thresholds = np.cumsum([spacing[0], *np.log1p(np.exp(spacing[1:]))])
        return -np.diff([1, *(1 / (1 + np.exp(thresholds - score))), 0])

    def compute_loss() -> float:
        return -np.mean([math.log(predict_proba(row)[row % 4]) for row in range(8)])

    monkeypatch.setattr(quality, "minimise", fake_minimise)
    docs = documents(spark, enumerate(texts))
    labels = create_table_df(
        spark, "labels", [(doc_id, None, grades[doc_id % 4]) for doc_id in range(8)]
    )
    model = train_quality_model(docs, labels, "quality", penalty=0)
    indices_to_check = [features.columns[::9], range(3)]
    for params, gradient, indices in zip(
        [weights, spacing], gradients, indices_to_check, strict=True
    ):
        expected = [
            numerical_gradient(compute_loss, params, index) for index in indices
        ]
        assert gradient[indices] == pytest.approx(expected, abs=1e-7)

    actual_rows = rows_of(
        grade_quality(docs, model, 30), "doc_id", "expected_grade", "tail_probability"
    )
    expected_rows = [
        (row, predict_proba(row) @ grades, predict_proba(row)[2:].sum())
        for row in range(8)
    ]
    assert np.array(actual_rows) == pytest.approx(np.array(expected_rows))
    at_threshold_df = grade_quality(
        docs.where("doc_id = 0"), model, 30, min_probability=actual_rows[0][2]
    )
    assert at_threshold_df.first().kept is True
