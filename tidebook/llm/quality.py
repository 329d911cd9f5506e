"""Document quality grading by ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each text a latent score. Ordered thresholds
map the score to grades: ``P(grade >= g) = sigmoid(score - threshold of g)``. All grades share the
weights, so a text's tail probabilities are always monotonic in the grade.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    as_bytes,
    combine_hashes,
    hash_values,
    lengths_to_offsets,
    slices,
    split_words,
)
from tidebook.llm.fitting import (
    SampleLimits,
    SparseMatrix,
    count_matrix,
    labelled_sample,
    minimise,
    sigmoid,
)
from tidebook.llm.frames import apply_to_text, unique_column_name

BUCKETS = 1 << 18

_CHARACTER_KINDS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_KIND_BITS = np.array(
    [
        sum(
            1 << bit for bit, chars in enumerate(_CHARACTER_KINDS) if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ``BUCKETS`` weights, ascending grades and the thresholds between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, texts: pa.Array, min_grade: int) -> pa.StructArray:
        """Return each text's expected grade and ``P(grade >= min_grade)``."""
        tail_probs = _tail_probabilities(
            _extract_features(texts) @ self.weights, self.thresholds
        )
        expected_grade = -np.diff(tail_probs, axis=1) @ self.grades
        min_grade_prob = tail_probs[:, np.searchsorted(self.grades, min_grade)]
        return pa.StructArray.from_arrays(
            [expected_grade, min_grade_prob], ["expected", "tail"]
        )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    column: str = "grade",
    limits: SampleLimits = SampleLimits(),
    penalty: float = 1e-4,
    steps: int = 200,
) -> QualityModel:
    """Fit a model on a sample of the documents labelled in ``ratings``, bounded by ``limits``.

    Grades are integers, and higher is better. Rare grades are sampled first, so probabilities
    reflect the sample's class distribution. ``penalty`` is the L2 regularisation strength relative
    to the mean log-loss. If the sample has only one grade, the model always predicts it; if the
    sample is empty, it always predicts grade 0.
    """
    texts, labels = labelled_sample(docs, ratings, column, limits)
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            np.zeros(BUCKETS), grades if len(grades) else np.zeros(1), np.zeros(0)
        )
    batches = [_extract_features(batch) for batch in slices(texts)]
    batch_ends = np.cumsum([batch.shape[0] for batch in batches])
    rows = np.arange(len(levels))

    def compute_gradients(
        weights: np.ndarray, threshold_params: np.ndarray
    ) -> list[np.ndarray]:
        tail_probs = _tail_probabilities(
            np.concatenate([batch @ weights for batch in batches]),
            _thresholds_from_params(threshold_params),
        )
        p_at_least = tail_probs[rows, levels]
        p_above = tail_probs[rows, levels + 1]
        scale = len(levels) * np.maximum(p_at_least - p_above, 1e-12)
        d_lower = p_at_least * (1 - p_at_least) / scale
        d_upper = p_above * (1 - p_above) / scale
        score_grads = np.split(d_upper - d_lower, batch_ends)
        weight_grad = sum(
            batch.transposed @ grad for batch, grad in zip(batches, score_grads)
        )
        threshold_grad = (
            np.bincount(levels, d_lower)[1:] - np.bincount(levels, d_upper)[:-1]
        )
        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *sigmoid(threshold_params[1:]),
        ]
        return [weight_grad + penalty * weights, param_grad]

    initial_params = [np.zeros(BUCKETS), np.zeros(len(grades) - 1)]
    weights, threshold_params = minimise(
        compute_gradients, initial_params, [0.1, 0.1], steps
    )
    return QualityModel(weights, grades, _thresholds_from_params(threshold_params))


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    ``kept`` is true if that probability is at least ``min_probability``. Texts are not truncated,
    and null text is treated as empty. Rows are scored independently without a shuffle, so
    duplicates are preserved.
    """
    assess = partial(QualityModel.assess, min_grade=min_grade)
    prediction = apply_to_text(
        docs.sparkSession, model, assess, "expected double, tail double"
    )
    temp_column = unique_column_name(docs)
    output_columns = {
        "expected_grade": F.col(temp_column)["expected"],
        "tail_probability": F.col(temp_column)["tail"],
        "kept": F.col(temp_column)["tail"] >= min_probability,
    }
    return (
        docs.withColumn(temp_column, prediction)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _thresholds_from_params(params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first one, then softplus gaps."""
    return np.cumsum([params[0], *np.logaddexp(0, params[1:])])


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= g)`` for each text and grade, plus a final column of zeros."""
    return sigmoid(scores[:, None] - np.array([-np.inf, *thresholds, np.inf]))


def _extract_features(texts: pa.Array) -> SparseMatrix:
    """Build hashed features: words, their shapes, sizes and repeats, text length and diversity."""
    words = split_words(texts)
    shape = (len(texts), BUCKETS)
    text_indices = words.owners
    lengths = words.lengths
    word_sizes = pc.binary_length(words.distinct).to_numpy()
    char_classes = _KIND_BITS[
        np.frombuffer(b"".join(as_bytes(words.distinct)), np.uint8)
    ]
    starts = lengths_to_offsets(word_sizes)[:-1]
    word_shapes = combine_hashes(
        char_classes[starts], np.bitwise_or.reduceat(char_classes, starts)
    )

    word_features = [
        hash_values(words.distinct),
        word_shapes,
        np.minimum(word_sizes, 20),
    ]
    feature_groups = [
        _hash_to_buckets(group, values)[words.codes]
        for group, values in enumerate(word_features)
    ]
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    feature_groups.append(_hash_to_buckets(len(feature_groups), is_repeat))

    entries = []
    for buckets in feature_groups:
        counts = count_matrix(text_indices, buckets, shape)
        # Square roots of relative frequencies have unit L2 norm regardless of text length.
        entries.append(
            (counts.rows, counts.columns, np.sqrt(counts.values / lengths[counts.rows]))
        )
    rows = np.arange(len(texts), dtype=np.int32)
    repetition = np.log(
        (lengths + 1) / (np.bincount(entries[0][0], minlength=len(texts)) + 1)
    )
    entries.append(
        (rows, _hash_to_buckets(len(entries), np.zeros(len(texts))), repetition)
    )
    entries.append(
        (
            rows,
            _hash_to_buckets(len(entries), np.log2(lengths + 1)),
            np.ones(len(texts)),
        )
    )
    return SparseMatrix(*map(np.concatenate, zip(*entries)), shape)


def _hash_to_buckets(group: int, values: np.ndarray) -> np.ndarray:
    hashes = combine_hashes(values.astype(np.uint64), np.uint64(group))
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)
