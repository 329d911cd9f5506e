"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

Tasks propose class reassignments (moves) per shard. Each task receives the class bigram count
matrix and looks up the classes of neighbouring words in a class map.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import to_list_array, lengths_to_offsets
from tidebook.llm.bigrams import SIDES, NeighbourCounts, tally
from tidebook.llm.class_maps import CLASS_SCHEMA, ClassMap, Shard

# Concurrent shards cannot see each other's moves, so each sweep is split into this many rounds.
TURNS = 3
# Batch limits for evaluating moves: maximum word count and approximate fraction of all tokens.
STEP_WORDS = 1_024
STEP_SHARE = 1 / 256

_MIN_GAIN = 1e-6


def exchange_classes(
    initial_classes: ClassMap, max_sweeps: int
) -> tuple[ClassMap, np.ndarray]:
    """Run exchange clustering and return the class assignments and class bigram counts.

    The text boundary token starts in class 0, which is reserved for it. Each sweep proposes moving
    every other word to the class with the highest likelihood gain, stopping early once no word
    moves. Ties go to the current class, then to the lowest class ID. If the shards' combined moves
    do not improve the likelihood, half are deferred to the next sweep, so it never decreases.
    """
    classes = initial_classes
    bigrams = initial_classes.class_bigrams()
    num_shards = initial_classes.shards
    num_rounds = min(TURNS, initial_classes.shards)
    bounds = [num_shards * i // num_rounds for i in range(num_rounds + 1)]
    for sweep in range(max_sweeps):
        previous_classes = classes
        # Rotate the shard order by half a round to prioritise shards that may have been deferred.
        shard_rank = (
            F.col("shard") + sweep * (num_shards // (2 * num_rounds) + 1)
        ) % num_shards
        for start, end in itertools.pairwise(bounds):
            proposals = _propose_moves(
                classes, shard_rank.between(start, end - 1), bigrams
            )
            for trial in classes.trials(proposals, shard_rank):
                trial_bigrams = trial.class_bigrams()
                if _log_likelihood_delta(bigrams, trial_bigrams) > 0:
                    classes.release()
                    classes, bigrams = trial, trial_bigrams
                    break
                trial.release()
        if classes is previous_classes:
            break
    return classes, bigrams


def _propose_moves(
    classes: ClassMap, shard_filter: Column, bigrams: np.ndarray
) -> DataFrame:
    """Return proposed classes for shards matching ``shard_filter``, omitting unchanged shards."""

    def propose(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_words, neighbours, current in shards:
            proposed = current.copy()
            _sweep_shard(shard_words, *neighbours, proposed, bigrams)
            new_classes = to_list_array(
                proposed[shard_words].astype(np.int16), np.array([0, len(shard_words)])
            )
            batch = pa.record_batch({"shard": [shard_id], "classes": new_classes})
            yield batch.filter(
                [bool((proposed[shard_words] != current[shard_words]).any())]
            )

    return classes.visit(shard_filter, SIDES, propose, CLASS_SCHEMA)


def _sweep_shard(
    shard_words: np.ndarray,
    following: NeighbourCounts,
    preceding: NeighbourCounts,
    classes: np.ndarray,
    bigrams: np.ndarray,
) -> None:
    """Reassign a shard's words in ``classes`` in place. On conflict, prefer higher-gain moves."""
    word_counts = np.bincount(following.rows, following.counts)
    batch_ids = (
        word_counts.cumsum() // (STEP_SHARE * bigrams.sum())
        + np.arange(len(word_counts)) // STEP_WORDS
    )
    for start, end in itertools.pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(word_counts)]
    ):
        words, old_classes = shard_words[start:end], classes[shard_words[start:end]]
        successors, predecessors = following.between(start, end), preceding.between(
            start, end
        )
        gains = _log_likelihood_gains(
            words, word_counts[start:end], successors, predecessors, classes, bigrams
        )
        gains[:, 0] = -np.inf
        best_classes = gains.argmax(axis=1)
        word_idx = np.arange(len(words))
        net_gains = np.where(
            old_classes > 0,
            gains[word_idx, best_classes] - gains[word_idx, old_classes],
            0,
        )
        candidates = np.argsort(-net_gains, kind="stable")[
            : np.count_nonzero(net_gains > _MIN_GAIN)
        ]
        while len(candidates):
            new_classes = old_classes.copy()
            new_classes[candidates] = best_classes[candidates]
            successors, predecessors = (
                side.where((new_classes != old_classes)[side.rows])
                for side in (successors, predecessors)
            )
            trial_bigrams = bigrams + _apply_moves(
                words, new_classes, successors, predecessors, classes, bigrams.shape
            )
            if _log_likelihood_delta(bigrams, trial_bigrams) > 0:
                bigrams = trial_bigrams
                break
            classes[words] = old_classes
            candidates = candidates[: len(candidates) // 2]


def _apply_moves(
    words: np.ndarray,
    new_classes: np.ndarray,
    successors: NeighbourCounts,
    predecessors: NeighbourCounts,
    classes: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Update ``classes`` in place and return the change in the class bigram counts."""
    old_classes = classes[words]
    left_classes = classes[predecessors.words]
    right_classes = classes[successors.words]
    classes[words] = new_classes
    # If both words of a bigram moved, count it only under the first to avoid double counting.
    counts = predecessors.counts * (left_classes == classes[predecessors.words])
    return (
        tally(
            new_classes[successors.rows],
            classes[successors.words],
            successors.counts,
            shape,
        )
        - tally(old_classes[successors.rows], right_classes, successors.counts, shape)
        + tally(left_classes, new_classes[predecessors.rows], counts, shape)
        - tally(left_classes, old_classes[predecessors.rows], counts, shape)
    )


def _log_likelihood_gains(
    words: np.ndarray,
    word_counts: np.ndarray,
    successors: NeighbourCounts,
    predecessors: NeighbourCounts,
    classes: np.ndarray,
    bigrams: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of adding each word to each class, after removing only that word."""
    num_classes = len(bigrams)
    word_idx = np.arange(len(words))
    old_classes = classes[words]
    following = tally(
        successors.rows,
        classes.take(successors.words),
        successors.counts,
        (len(words), num_classes),
    )
    preceding = tally(
        predecessors.rows,
        classes.take(predecessors.words),
        predecessors.counts,
        (len(words), num_classes),
    )
    class_counts = bigrams.sum(axis=1)
    self_bigrams = successors.where(successors.words == words[successors.rows])
    self_counts = np.bincount(self_bigrams.rows, self_bigrams.counts, len(words))
    following[word_idx, old_classes] -= self_counts
    preceding[word_idx, old_classes] -= self_counts

    cooccurs = (following > 0) | (preceding > 0)
    cooccurs[self_counts > 0] = True
    flat_idx = np.flatnonzero(cooccurs)
    rows = flat_idx // num_classes
    target = flat_idx - rows * num_classes
    source = old_classes.astype(np.intp)[rows]
    right_counts = following.take(flat_idx)
    left_counts = preceding.take(flat_idx)

    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains = _sum_n_log_n_deltas(bigrams.T, len(words), rows, target, right_counts)
    gains += _sum_n_log_n_deltas(bigrams, len(words), rows, target, left_counts)
    gains -= (2 * _n_log_n_delta(class_counts, unique_counts[:, None])).take(
        inverse, axis=0
    )

    # Correct the sums for bigrams within the target class and between the target and source classes.
    diagonal = bigrams.diagonal()[target]
    outgoing = bigrams.take(source * num_classes + target)
    incoming = bigrams.take(target * num_classes + source)
    combined = right_counts + left_counts + self_counts[rows]
    correction = _n_log_n_delta(
        diagonal + right_counts, combined - right_counts
    ) - _n_log_n_delta(diagonal, left_counts)
    for base, removed, added in (
        (incoming, left_counts, following),
        (outgoing, right_counts, preceding),
    ):
        added = added[word_idx, old_classes][rows]
        affected = np.flatnonzero(removed * added > 0)
        base = base[affected]
        removed = removed[affected]
        added = added[affected]
        correction[affected] += _n_log_n_delta(base - removed, added) - _n_log_n_delta(
            base, added
        )
    gains.put(flat_idx, gains.take(flat_idx) + correction)

    right_counts = np.where(target == source, combined, right_counts)
    left_counts = np.where(target == source, 0, left_counts)
    removal_delta = np.bincount(
        rows,
        _n_log_n_delta(outgoing, -right_counts)
        + _n_log_n_delta(incoming, -left_counts),
        len(words),
    )
    gains[word_idx, old_classes] = (
        2 * _n_log_n_delta(class_counts[old_classes], -word_counts) - removal_delta
    )
    return gains


def _sum_n_log_n_deltas(
    bigrams: np.ndarray,
    num_rows: int,
    rows: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """For each ``[w, t]``, sum the n log n deltas of adding count ``[w, c]`` to ``bigrams[c, t]``.

    ``rows``, ``columns`` and ``counts`` form a COO matrix with ``num_rows`` rows, sorted by row.
    """
    singletons = np.flatnonzero(counts == 1)
    repeated = np.flatnonzero(counts > 1)
    baseline = _n_log_n(bigrams)
    sums = _sum_rows_by_group(
        _n_log_n(bigrams + 1) - baseline,
        num_rows,
        rows[singletons],
        columns[singletons],
    )
    if not len(repeated):
        return sums
    keys = counts[repeated].astype(np.int64) * len(bigrams) + columns[repeated]
    keys, inverse = np.unique(keys, return_inverse=True)
    increments, class_ids = np.divmod(keys, len(bigrams))
    deltas = _n_log_n(
        bigrams.take(class_ids, axis=0) + increments[:, None].astype(float)
    )
    deltas -= baseline.take(class_ids, axis=0)
    lengths = np.bincount(rows[repeated], minlength=num_rows)
    offsets = lengths_to_offsets(lengths)
    for length in 1 + np.flatnonzero(np.bincount(lengths)[1:]):
        batch_rows = np.flatnonzero(lengths == length)
        delta_idx = inverse[offsets[batch_rows] + np.arange(length)[:, None]]
        sums[batch_rows] += deltas.take(delta_idx, axis=0).sum(axis=0)
    return sums


def _sum_rows_by_group(
    table: np.ndarray, num_groups: int, group_ids: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` at ``row_idx``, grouped by the ascending ``group_ids``."""
    if len(group_ids) == num_groups and (group_ids == np.arange(num_groups)).all():
        # Fast path: most words occur once, and one row per group needs no matrix multiplication.
        return table.take(row_idx, axis=0)
    indicator = np.zeros((num_groups, len(table)))
    indicator[group_ids, row_idx] = 1
    return indicator @ table


def _log_likelihood_delta(bigrams: np.ndarray, trial_bigrams: np.ndarray) -> float:
    """Return the change in log-likelihood from ``bigrams`` to ``trial_bigrams``."""
    delta = trial_bigrams - bigrams
    return (
        _n_log_n_delta(bigrams, delta).sum()
        - 2 * _n_log_n_delta(bigrams.sum(axis=1), delta.sum(axis=1)).sum()
    )


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray | int) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(np.log(logs, out=logs), counts, out=logs)
