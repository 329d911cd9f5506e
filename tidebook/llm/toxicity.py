"""Toxicity classifier using a bag of character n-gram embeddings and a linear softmax layer.

Each text is embedded as the average of the character n-gram embeddings of its words, then passed to
a softmax over "civil" and "toxic". The embeddings and softmax layer are trained jointly. A misspelt
insult shares most of its n-grams with the spelling seen in training, so it gets a similar score.

Every n-gram in the sample is a candidate feature for either class. N-grams far outnumber texts, so
the embeddings use a group-lasso penalty, optimised by regularised dual averaging (Xiao, 2010).
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    decode_utf8,
    combine_hashes,
    lengths_to_segment_ids,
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
from tidebook.llm.frames import apply_to_text

BUCKETS = 1 << 20
SHORTEST_GRAM, LONGEST_GRAM = 3, 5

# Zero vectors added to every average, so that a spurious n-gram cannot dominate a short text.
PADDING = 512

# Relative frequency at which a word's weight is halved, so repetition cannot inflate a weak signal.
HALVING_SHARE = 0.05

# Approximate fraction of n-grams that survive a misspelling. Used to augment softmax training data.
MISSPELT_SHARE = 0.5

# Pseudo-count that smooths the per-bucket scale used to normalise gradient steps.
PRIOR_COUNT = 9
SOFTMAX_DECAY = 1e-4

_WORDS_PER_BLOCK = 1 << 15

# A softmax over (civil, toxic) depends only on the difference between its two logits.
_LOGIT_CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class _NgramBags:
    """The texts-by-buckets averaging matrix, factorised to extract each word's n-grams only once.

    Both factors are stored in row blocks to limit peak memory during multiplication.
    """

    text_words: list[SparseMatrix]
    word_grams: list[SparseMatrix]

    @classmethod
    def of(cls, texts: pa.Array) -> _NgramBags:
        vocabs, counts = zip(*map(_word_counts, slices(texts)))
        words = pa.concat_arrays(vocabs).dictionary_encode()
        offsets = range(0, len(words.dictionary) or 1, _WORDS_PER_BLOCK)
        blocks = (
            words.dictionary.slice(offset, _WORDS_PER_BLOCK) for offset in offsets
        )
        ngrams = [_char_ngram_matrix(decode_utf8(block)) for block in blocks]
        ngram_counts = np.concatenate(
            [np.bincount(part.rows, minlength=part.shape[0]) for part in ngrams]
        )
        word_ids = np.split(
            words.indices.to_numpy(), np.cumsum([len(vocab) for vocab in vocabs])
        )
        return cls(
            [_ngram_weights(*part, ngram_counts) for part in zip(counts, word_ids)],
            ngrams,
        )

    def vectors(self, buckets: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Return each text's average embedding, treating buckets not in ``buckets`` as zero."""
        index_map = np.full(BUCKETS, -1, np.int32)
        index_map[buckets] = np.arange(len(buckets))
        per_word = _blockwise_matmul(self.word_grams, index_map, embeddings.T)
        index_map = np.where(per_word.any(axis=0), np.arange(per_word.shape[1]), -1)
        return _blockwise_matmul(self.text_words, index_map, per_word).T

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        per_word = np.concatenate([block @ per_bucket for block in self.word_grams])
        return np.concatenate([block @ per_word for block in self.text_words])

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`average`."""
        return _transposed_matvec(
            self.word_grams, _transposed_matvec(self.text_words, per_text)
        )

    def scales(self) -> np.ndarray:
        """Return the smoothed RMS of each bucket's word weights across texts, or 0 if unused."""
        blocks = self.text_words
        squares = sum(
            np.bincount(part.columns, part.values**2, part.shape[1]) for part in blocks
        )
        sums = _transposed_matvec(self.word_grams, squares)
        prior = (
            PRIOR_COUNT * squares.sum() / max(sum(len(part.rows) for part in blocks), 1)
        )
        return np.sqrt(
            (sums + prior * (sums > 0)) / sum(part.shape[0] for part in blocks)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A softmax layer plus one embedding per entry of ``buckets`` (at most ``BUCKETS``)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        margins = (
            _NgramBags.of(texts).average(self._bucket_margins)
            + self.bias @ _LOGIT_CONTRAST
        )
        return pa.array(sigmoid(margins))

    @cached_property
    def _bucket_margins(self) -> np.ndarray:
        """Per-bucket margins. The layer is linear, so it can be applied before averaging."""
        margins = np.zeros(BUCKETS)
        margins[self.buckets] = self.embeddings @ self.weights @ _LOGIT_CONTRAST
        return margins


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    dimensions: int = 8,
    epochs: int = 20,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit a model on a sample of the labelled documents, bounded by ``limits``.

    A label above 0 means toxic, and class weights are balanced. ``penalty`` is the threshold, in
    standard errors, that an embedding's accumulated gradient must exceed to make it non-zero. If
    either class is missing from the sample, training is skipped and every text scores 0.5.
    """
    texts, label_values = labelled_sample(docs, labels, column, limits)
    toxic = label_values > 0
    if toxic.all() or not toxic.any():
        embeddings = np.zeros((0, dimensions))
        return ToxicityModel(
            np.zeros(0, int), embeddings, np.zeros((dimensions, 2)), np.zeros(2)
        )
    weights = np.random.default_rng(limits.seed).normal(0, 0.1, (dimensions, 2))
    bags = _NgramBags.of(texts)
    # Release memory retained by Arrow's allocator so that NumPy can use it.
    del texts
    pa.default_memory_pool().release_unused()
    return _fit(bags, toxic, weights, epochs, penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted`` (0 or 1).

    Scores at or above ``threshold`` are toxic. Null and empty texts get the bias-only score.
    Rows are scored independently, without a shuffle, so duplicate rows are preserved.
    """
    score = apply_to_text(
        docs.sparkSession, model, ToxicityModel.probabilities, "double"
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return docs.withColumn("score", score).withColumn("predicted", predicted)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts as toxic, leaving the rest unchanged."""
    score = apply_to_text(
        docs.sparkSession, model, ToxicityModel.probabilities, "double"
    )
    return docs.where(score < threshold)


def _fit(
    bags: _NgramBags,
    toxic: np.ndarray,
    weights: np.ndarray,
    epochs: int,
    penalty: float,
) -> ToxicityModel:
    """Train the model, updating the embeddings once and then refitting the softmax each epoch.

    Each embedding moves towards its accumulated negative gradient, soft-thresholded by the penalty.
    """
    scales = bags.scales()
    buckets = np.flatnonzero(scales)
    bias = np.zeros(2)
    vectors = np.zeros((len(toxic), len(weights)))
    embeddings, dual = np.zeros((2, len(buckets), len(weights)))
    noise = np.zeros_like(vectors)
    for epoch in range(epochs):
        errors = _margin_gradients(vectors, toxic, weights, bias)
        direction = weights @ _LOGIT_CONTRAST
        direction /= np.linalg.norm(direction)
        dual -= np.outer(bags.spread(errors)[buckets] / scales[buckets], direction)
        noise += np.outer(errors, direction)
        dual_norms = np.linalg.norm(dual, axis=1)
        threshold = penalty * np.linalg.norm(noise)
        active = dual_norms > threshold
        targets = (
            dual[active]
            * ((1 - threshold / dual_norms[active]) / scales[buckets[active]])[:, None]
        )

        # The softmax layer sets the scale, so normalise the averages to unit RMS norm.
        averages = bags.vectors(buckets[active], targets)
        step_size = 2 / (epoch + 2)
        rms_norm = np.linalg.norm(averages) / np.sqrt(len(toxic)) or 1
        vectors += step_size * (averages / rms_norm - vectors)
        embeddings *= 1 - step_size
        embeddings[active] += step_size * targets / rms_norm

        augmented = np.concatenate([vectors, MISSPELT_SHARE * vectors])
        gradient_fn = partial(_softmax_gradients, augmented, np.tile(toxic, 2))
        weights, bias = minimise(gradient_fn, [weights, bias], [0.1, 0.1], steps=100)
    nonzero = embeddings.any(axis=1)
    return ToxicityModel(buckets[nonzero], embeddings[nonzero], weights, bias)


def _margin_gradients(
    vectors: np.ndarray, toxic: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the gradient of the class-balanced log-loss with respect to each text's margin."""
    class_sizes = np.where(toxic, np.count_nonzero(toxic), np.count_nonzero(~toxic))
    return (sigmoid((vectors @ weights + bias) @ _LOGIT_CONTRAST) - toxic) / (
        2 * class_sizes
    )


def _softmax_gradients(
    vectors: np.ndarray, toxic: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> list[np.ndarray]:
    errors = _margin_gradients(vectors, toxic, weights, bias)
    weight_gradient = (
        np.outer(errors @ vectors, _LOGIT_CONTRAST) + SOFTMAX_DECAY * weights
    )
    return [weight_gradient, errors.sum() * _LOGIT_CONTRAST]


def _transposed_matvec(blocks: list[SparseMatrix], vector: np.ndarray) -> np.ndarray:
    total = np.zeros(blocks[0].shape[1])
    ends = np.cumsum([block.shape[0] for block in blocks])
    for block, part in zip(blocks, np.split(vector, ends)):
        np.add.at(total, block.columns, block.values * part[block.rows])
    return total


def _blockwise_matmul(
    blocks: list[SparseMatrix], index_map: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply a matrix by each vector. ``index_map`` maps columns to vector indices (-1 skips)."""
    ends = np.cumsum([block.shape[0] for block in blocks])
    products = np.zeros((len(vectors), ends[-1]))
    for block, out in zip(blocks, np.split(products, ends, axis=1)):
        indices = index_map[block.columns]
        valid = np.flatnonzero(indices >= 0)
        rows, columns = block.rows[valid].astype(np.intp), indices[valid].astype(
            np.intp
        )
        values = np.broadcast_to(block.values, indices.shape)[valid]
        out[:] = [
            SparseMatrix(rows, columns, values, block.shape) @ vector
            for vector in vectors
        ]
    return products


def _word_counts(texts: pa.Array) -> tuple[pa.Array, SparseMatrix]:
    words = split_words(texts)
    shape = len(texts), len(words.distinct)
    return words.distinct, count_matrix(words.owners, words.codes, shape)


def _ngram_weights(
    counts: SparseMatrix, word_ids: np.ndarray, ngram_counts: np.ndarray
) -> SparseMatrix:
    """Build a texts-by-words matrix of the weight given to each of a word's n-grams in a text."""
    rows = counts.rows
    term_freqs = counts.values
    num_texts = counts.shape[0]
    totals = counts @ ngram_counts[word_ids] + PADDING
    lengths = np.bincount(rows, term_freqs, num_texts)
    repetition_penalty = (term_freqs - 1) / (HALVING_SHARE * lengths[rows])
    weights = term_freqs / (1 + repetition_penalty) / totals[rows]
    return SparseMatrix(
        rows, word_ids[counts.columns], weights, (num_texts, len(ngram_counts))
    )


def _char_ngram_matrix(words: list[str]) -> SparseMatrix:
    """Build the words-by-buckets n-gram matrix of ``<word>``, lower-cased, punctuation trimmed."""
    tokens = [f"<{word.lower().strip(string.punctuation)}>" for word in words]
    word_ids = lengths_to_segment_ids(np.fromiter(map(len, tokens), int, len(tokens)))
    code_points = np.frombuffer("".join(tokens).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = combine_hashes(code_points, code_points)
    rows = []
    columns = []
    for offset in range(1, LONGEST_GRAM):
        hashes = combine_hashes(hashes[:-1], code_points[offset:])
        if offset + 1 >= SHORTEST_GRAM:
            within_word = word_ids[: len(hashes)] == word_ids[offset:]
            rows.append(word_ids[offset:][within_word].astype(np.uint16))
            columns.append(
                (hashes[within_word] & np.uint64(BUCKETS - 1)).astype(np.int32)
            )
    return SparseMatrix(
        np.concatenate(rows), np.concatenate(columns), 1.0, (len(words), BUCKETS)
    )
