"""Test the class bigram model against directly computed counts on synthetic texts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_documents,
    sample_table,
    split_on_whitespace,
)
from tests.support import create_df_from_columns, data_folder, rows_of
from tidebook.llm import frames, language_model, queries
from tidebook.llm.batches import pack_numbers
from tidebook.llm.bigrams import (
    HOT_SIDES,
    SEQUENCE_SCHEMA,
    SIDES,
    count_bigrams,
    unpack_shards,
)
from tidebook.llm.class_maps import BroadcastClasses, build_class_map
from tidebook.llm.language_model import (
    ClassSettings,
    encode_corpus,
    score_corpus,
    train_class_model,
)
from tidebook.llm.word_classes import exchange_classes
from tidebook.workers import prepare_workers
from tidebook.workspace import materialize

GRAMMAR = [["the", "a", "some"], ["cat", "dog", "bird", "fish"], ["runs", "sleeps"]]


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    membership = np.eye(num_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    pair_counts = class_bigrams(bigrams, classes, classes.max() + 1)
    nonzero_counts = pair_counts[pair_counts > 0]
    class_totals = pair_counts.sum(axis=1)[pair_counts.any(axis=1)]
    return nonzero_counts @ np.log(nonzero_counts) - 2 * class_totals @ np.log(
        class_totals
    )


def run_exchange_clustering(
    spark,
    word_ids: np.ndarray,
    initial_classes: list[int],
    shards: int,
    sweeps: int,
    hot: tuple[int, ...] = (),
) -> tuple:
    """Cluster a cyclic sequence of word IDs and return the classes and class bigram counts."""
    prepare_workers(spark)
    sequences = spark.createDataFrame(
        [(pack_numbers(word_ids), list(hot))], SEQUENCE_SCHEMA
    )
    bigrams_df = materialize(count_bigrams(sequences, shards), "bigrams")
    num_classes = max(initial_classes) + 1
    classes_df = create_df_from_columns(
        spark, number=range(len(initial_classes)), kind=initial_classes
    )
    class_map, pair_counts = exchange_classes(
        build_class_map(classes_df, bigrams_df, shards, num_classes), sweeps
    )
    return (
        np.array(
            [
                class_id
                for _, class_id in rows_of(class_map.classify(classes_df.drop("kind")))
            ]
        ),
        pair_counts,
    )


@pytest.mark.parametrize("shards", [1, 5])
def test_exchange_clustering_converges_to_local_optimum(spark, shards):
    word_ids = np.random.default_rng(3).zipf(1.3, 3_000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)
    classes, pair_counts = run_exchange_clustering(
        spark, word_ids, [0, *[1, 2, 3, 4] * 6], shards, sweeps=50
    )
    assert (pair_counts == class_bigrams(bigrams, classes, 5)).all()
    assert (classes == 0).tolist() == [True] + [False] * 24
    for word_id, target_class in itertools.product(range(1, 25), range(1, 5)):
        reassigned = np.where(np.arange(25) == word_id, target_class, classes)
        assert (
            log_likelihood(bigrams, reassigned)
            <= log_likelihood(bigrams, classes) + 1e-6
        )


@pytest.mark.parametrize("fan_out", [3, 256])
def test_hot_word_bigrams_are_balanced_across_shards_without_loss(spark, fan_out):
    prepare_workers(spark)
    shards, vocab_size, hot_word_id = 11, 1_100, 7
    sequences = np.random.default_rng(8).integers(0, vocab_size, (4, 3_000))
    sequences[:, ::2] = hot_word_id
    rows = [
        (pack_numbers(sequence), [hot_word_id])
        for sequence in [*sequences, sequences[0, :0]]
    ]
    table = count_bigrams(
        spark.createDataFrame(rows, SEQUENCE_SCHEMA), shards, fan_out
    ).toArrow()

    expected = np.zeros((vocab_size, vocab_size))
    actual = np.zeros((2, vocab_size, vocab_size))
    shard_sizes = {}
    np.add.at(expected, (np.roll(sequences, 1, axis=1), sequences), 1)
    for shard_id, sides, _ in unpack_shards(table.to_batches(), SIDES + HOT_SIDES):
        shard_sizes[shard_id] = sum(len(side.rows) for side in sides)
        for counts, regular_side, hot_side in zip(actual, sides[:2], sides[2:]):
            counts[
                regular_side.rows * shards + shard_id, regular_side.words
            ] += regular_side.counts
            counts[hot_side.words, hot_side.rows * shards + shard_id] += hot_side.counts
    assert (actual[0] == expected).all() and (actual[1] == expected.T).all()
    assert len(table) == len(shard_sizes) == shards
    assert max(shard_sizes.values()) < 1.2 * min(shard_sizes.values())


@pytest.mark.parametrize("shards", [4, 25])
def test_splitting_hot_words_preserves_class_assignments(spark, shards):
    word_ids = np.random.default_rng(4).zipf(1.3, 3_000) % 25
    initial_classes = [0, *[1, 2, 3, 4] * 6]
    # Drop consecutive repeats so that a hot word alone in its shard has no neighbours stored there.
    word_ids = word_ids[word_ids != np.roll(word_ids, 1)]
    unsplit_classes, _ = run_exchange_clustering(
        spark, word_ids, initial_classes, shards, sweeps=1
    )
    split_classes, pair_counts = run_exchange_clustering(
        spark, word_ids, initial_classes, shards, sweeps=1, hot=(0, 1, 2, 5)
    )
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)
    assert list(split_classes) == list(unsplit_classes) != initial_classes
    assert (pair_counts == class_bigrams(bigrams, split_classes, 5)).all()


def test_class_bigram_counts_are_updated_incrementally(spark, monkeypatch):
    original_count_all = BroadcastClasses._count_all
    calls = []

    def spy_count_all(classes):
        calls.append(classes)
        return original_count_all(classes)

    monkeypatch.setattr(BroadcastClasses, "_count_all", spy_count_all)
    word_ids = np.random.default_rng(6).zipf(1.3, 3_000) % 25
    initial_classes = [0, *[1, 2, 3, 4] * 6]
    classes, pair_counts = run_exchange_clustering(
        spark, word_ids, initial_classes, shards=7, sweeps=2, hot=tuple(range(12))
    )
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)
    assert len(calls) == 1 and list(classes[:12]) != initial_classes[:12]
    assert (pair_counts == class_bigrams(bigrams, classes, 5)).all()


def test_scoring_training_corpus_skips_vocabulary_join(spark):
    docs = documents(
        spark, [*sample_table("documents", "doc_id", "text")[:30], (-3, None)]
    )
    corpus = encode_corpus(docs, F.col("doc_id") % 3 != 1, block_bytes=10_000)
    model = train_class_model(corpus, ClassSettings(classes=8, max_sweeps=1))
    original_scores = score_corpus(corpus, model)
    copy_scores = score_corpus(corpus.select("*"), model)
    vocab_files = set(model.vocabulary.inputFiles())
    assert vocab_files.isdisjoint(original_scores.inputFiles()) and vocab_files <= set(
        copy_scores.inputFiles()
    )
    assert rows_of(original_scores) == rows_of(copy_scores)


def test_lookup_partition_count_scales_with_vocabulary_bytes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LOOKUP_BYTES", 100_000)
    corpus = spark.range(2, numPartitions=2)
    vocabulary = spark.range(500).select(
        F.lpad("id", 1_000, "x").cast("binary").alias("word")
    )
    assert language_model._num_lookup_partitions(corpus, vocabulary) == 11
    assert language_model._num_lookup_partitions(corpus, vocabulary.limit(0)) == 2


def test_tied_gains_prefer_current_class_then_lowest_class(spark):
    classes, _ = run_exchange_clustering(
        spark, np.tile([0, 1, 2], 50), [0, 3, 3], shards=1, sweeps=3
    )
    assert list(classes) == [0, 1, 3]


def test_vocabulary_over_broadcast_threshold_gets_same_classes(spark, monkeypatch):
    sample = sample_table("documents", "doc_id", "text")[:30]
    # Skew the data so that one word accounts for nearly half of all tokens.
    rows = [(doc_id, text.replace(" ", " um ")) for doc_id, text in sample]
    corpus = encode_corpus(documents(spark, rows), block_bytes=10_000)
    num_tokens = sum(len(split_on_whitespace(text)) + 1 for _, text in rows)
    settings = ClassSettings(classes=8, max_sweeps=1)
    broadcast_model = train_class_model(corpus, settings, shard_tokens=num_tokens // 6)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(BroadcastClasses, "with_rows", None)
    distributed_model = train_class_model(
        corpus, settings, shard_tokens=num_tokens // 6
    )
    assert rows_of(distributed_model.vocabulary) == rows_of(broadcast_model.vocabulary)
    assert (
        distributed_model.tokens == num_tokens
        and (distributed_model.transitions == broadcast_model.transitions).all()
    )
    score, base_score = (
        score_corpus(corpus, distributed_model)
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert score > base_score + num_tokens / 10


def test_classes_match_parts_of_speech_and_scores_match_formula(spark):
    rng = random.Random(5)
    texts = [" ".join(map(rng.choice, GRAMMAR * 2)) for _ in range(200)]
    settings = ClassSettings(classes=4, ending_groups=1, smoothing=1.0)
    model = train_class_model(
        encode_corpus(documents(spark, enumerate(texts))), settings
    )
    class_by_word = {bytes(row.word): row.kind for row in model.vocabulary.collect()}
    assert sorted(
        tuple({class_by_word[word.encode()] for word in pos_words})
        for pos_words in GRAMMAR
    ) == [
        (1,),
        (2,),
        (3,),
    ]

    tokens = [token for text in texts for token in [*split_on_whitespace(text), b""]]
    token_counts = Counter(tokens)
    class_totals = Counter(map(class_by_word.get, tokens))
    vocab_sizes = Counter(class_by_word.values())
    transitions = Counter(itertools.pairwise(map(class_by_word.get, [b"", *tokens])))

    def class_weights(token: bytes) -> dict[int, float]:
        """Return the token's class membership probabilities.

        Unseen words use each class's share of the nine known words, smoothed with one pseudocount.
        """
        oov_weights = {
            class_id: (vocab_sizes[class_id] + (vocab_sizes[class_id] + 1) / 12) / 10
            for class_id in (1, 2, 3)
        }
        return {class_by_word[token]: 1} if token in class_by_word else oov_weights

    def joint_probability(prev_class: int, class_id: int, token: bytes) -> float:
        transition_prob = (
            transitions[prev_class, class_id]
            + (class_totals[class_id] + 1) / (len(tokens) + 4)
        ) / (class_totals[prev_class] + 1)
        return transition_prob * (
            (token_counts[token] + 1)
            / (class_totals[class_id] + vocab_sizes[class_id] + 1)
            if token
            else 1
        )

    def bigram_probability(prev_token: bytes, token: bytes) -> float:
        class_pairs = itertools.product(
            class_weights(prev_token).items(), class_weights(token).items()
        )
        return sum(
            p * q * joint_probability(prev_class, class_id, token)
            for (prev_class, p), (class_id, q) in class_pairs
        )

    eval_texts = ["The cat runs", "runs cat the", "", "the newt runs", "wholly unheard"]
    scores = score_corpus(encode_corpus(documents(spark, enumerate(eval_texts))), model)
    doc_bigrams = (
        itertools.pairwise([b"", *split_on_whitespace(text), b""])
        for text in eval_texts
    )
    expected = [
        sum(math.log10(bigram_probability(*bigram)) for bigram in bigrams)
        for bigrams in doc_bigrams
    ]
    assert [score for _, score in rows_of(scores, "doc_id", "score")] == pytest.approx(
        expected
    )
    assert expected[0] > expected[1] + 5


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    templates = ["the n{}ing sleeps", "we v{}ing it"]
    texts = [template.format(i) for i in range(2_500) for template in templates]
    corpus = encode_corpus(documents(spark, enumerate(texts)), block_bytes=5_000)
    model = train_class_model(corpus)
    class_by_word = {bytes(row.word): row.kind for row in model.vocabulary.collect()}
    noun_classes, verb_classes = (
        {class_by_word[b"%c%ding" % (prefix, n)] for n in range(2_500)}
        for prefix in b"nv"
    )
    assert noun_classes.isdisjoint(verb_classes)


def test_counts_are_exact_across_blocks_with_edge_case_rows(spark, as_if_large):
    rows = [row[:2] for row in edge_case_documents()] + sample_table(
        "documents", "doc_id", "text"
    )
    corpus = encode_corpus(
        documents(spark, rows), F.col("doc_id") % 3 != 1, block_bytes=20_000
    )
    scores = score_corpus(corpus, train_class_model(corpus, ClassSettings(8, 20)))

    held_out = {doc_id: doc_id is None or doc_id % 3 == 1 for doc_id, _ in rows}
    tokenized = [(doc_id, [*split_on_whitespace(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not held_out[doc_id]
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = sort_rows(
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized
    )
    actual = rows_of(scores)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])
    assert all(-math.inf < score < 0 for *_, score, _ in actual)


def test_empty_training_set_gives_finite_scores(spark):
    corpus = encode_corpus(documents(spark, [(1, "two words")]), F.lit(False))
    row = score_corpus(corpus, train_class_model(corpus)).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and math.isfinite(
        row.score
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark):
    scores = queries.class_model_scores(spark, data_folder("sf0.01")).where("held_out")
    gains = np.array([row.score - row.base_score for row in scores.collect()])
    assert gains.sum() > 0 and np.mean(gains > 0) > 0.8
