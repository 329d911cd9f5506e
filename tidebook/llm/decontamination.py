"""Find benchmark passages in training documents by winnowing, using only built-in functions.

Each window of ``span`` words contains several k-grams, and the one with the minimum hash is its
fingerprint. The selection depends only on the window, so a document and a benchmark item that share
``span`` consecutive words select the same k-gram. No shared window is missed, although only about a
third of a document's k-grams enter the join. Each fingerprint match is then expanded to the
benchmark windows with that fingerprint and verified word for word.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.guards import InputError
from tidebook.llm.frames import (
    document_key,
    materialize_lookup,
    unique_column_name,
    with_lookup_columns,
)
from tidebook.operators.joins import union_by_name
from tidebook.workspace import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


@dataclass(frozen=True)
class _Winnowing:
    """Winnowing scheme in which texts sharing ``span`` consecutive words share a fingerprint."""

    span: int

    @property
    def gram(self) -> int:
        return self.span // 2 + 1

    def with_choices(self, windows: DataFrame) -> DataFrame:
        """Select a k-gram in the ``span`` words at each ``start`` from :func:`_explode_windows`.

        Adds ``fingerprint`` (the minimum k-gram hash, leftmost on ties), ``lead`` (its word offset
        in the window) and ``is_new`` (false if the previous window selected the same k-gram).
        """
        start = F.col("start")
        fingerprint = F.col("fingerprint")
        # Spark interprets lambdas, so only word hashing uses one and the rest benefits from codegen.
        # Word and k-gram indices start one position before the window.
        word_hashes = {
            f"word{i}": F.get("hashes", start + (i - 1)) for i in range(self.span + 1)
        }
        gram_hashes = {
            f"gram{i}": _gram_hash(list(word_hashes)[i : i + self.gram])
            for i in range(self.span - self.gram + 2)
        }
        previous_gram, *window_grams = map(F.col, gram_hashes)
        offset = F.coalesce(
            *(F.when(gram == fingerprint, i) for i, gram in enumerate(window_grams))
        )
        is_last_gram = F.col("lead") == len(window_grams) - 1
        return (
            windows.withColumns(word_hashes)
            .withColumns(gram_hashes)
            .withColumn(
                "fingerprint",
                F.least(*window_grams) if len(window_grams) > 1 else window_grams[0],
            )
            .withColumn("lead", offset)
            .withColumn(
                "is_new", (start == 0) | (previous_gram <= fingerprint) | is_last_gram
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Flag the words in each document that match a window of a ``benchmark`` item.

    A window is ``window_size`` consecutive words of an item's ``text``, or the whole item if it is
    shorter. Matching is case-insensitive for ASCII letters. Adds ``n_words``, ``n_hit``,
    ``contaminated``, ``item_ids`` (sorted) and ``spans``: the maximal ranges of matched words, as
    zero-based word indices with an exclusive ``end``.

    Null and empty texts have no words and never match. Items with a null ``item_id`` match but are
    omitted from ``item_ids``. Duplicate items count once. Every document row, including duplicates
    and rows with a null id, gets the result for its own full text.
    """

    def build_columns(summary: Column) -> dict[str, Column]:
        return {
            "n_words": _word_count().cast("long"),
            "n_hit": F.zeroifnull(summary["n_hit"]).cast("long"),
            "contaminated": summary.isNotNull(),
            "item_ids": F.coalesce(summary["item_ids"], F.array()),
            "spans": F.coalesce(summary["spans"], F.array()),
        }

    windows, schemes = _benchmark_windows(benchmark, window_size)
    summaries = _summarize_matches(_find_matches(docs, windows, schemes), windows)
    return with_lookup_columns(docs, document_key(), summaries, build_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    key_col = unique_column_name(docs)
    matches = _find_matches(docs, *_benchmark_windows(benchmark, window_size))
    contaminated_keys = matches.select(F.col("key").alias(key_col)).distinct()
    return docs.join(
        materialize_lookup(contaminated_keys, "leaks"),
        document_key() == F.col(key_col),
        "left_anti",
    )


def _benchmark_windows(
    benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, list[_Winnowing]]:
    """Return each item's distinct windows, materialized, and the winnowing schemes used."""
    if window_size < 1:
        raise InputError("a window needs at least one word")
    items = benchmark.select("item_id", _tokenize().alias("words")).where(
        F.size("words") > 0
    )
    # Round the span of short items down to a power of two to limit the number of schemes.
    length = F.least(F.size("words"), F.lit(window_size))
    rounded_length = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    span = F.when(length == window_size, window_size).otherwise(rounded_length)
    items = materialize(items.withColumns({"length": length, "span": span}), "items")
    spans = [row.span for row in items.select("span").distinct().collect()] or [
        window_size
    ]
    schemes = [_Winnowing(span) for span in sorted(spans)]

    windows = union_by_name(*(_item_windows(items, scheme) for scheme in schemes))
    return materialize(windows.distinct(), "windows"), schemes


def _phrases(windows: DataFrame) -> DataFrame:
    """Deduplicate windows by phrase. ``holders`` is a digest of the items containing the phrase."""
    item_digest = F.bit_xor(F.xxhash64("item_id")).alias("holders")
    return windows.groupBy("phrase", "length").agg(item_digest)


def _find_matches(
    docs: DataFrame, windows: DataFrame, schemes: Sequence[_Winnowing]
) -> DataFrame:
    """Return ``key``, ``start`` and the phrase once per match, however many items contain it."""
    phrases = materialize_lookup(_phrases(windows), "phrases")
    extents = windows.groupBy("fingerprint").agg(
        F.collect_set(F.struct("lead", "length")).alias("extents")
    )
    texts = docs.select(document_key().alias("key"), "text")
    start = F.col("position") - F.col("lead")
    candidates = (
        _fingerprints(texts, schemes)
        .join(materialize_lookup(extents, "extents"), "fingerprint")
        .select("key", "position", F.inline("extents"))
        .where(start >= 0)
        .groupBy("key")
        .agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("places"))
    )
    return (
        texts.join(materialize_lookup(candidates, "hits"), "key")
        .select("key", "places", _tokenize().alias("words"))
        .select("key", "words", F.inline("places"))
        .select("key", "start", "length", _phrase())
        .join(phrases, ["phrase", "length"])
    )


def _item_windows(items: DataFrame, scheme: _Winnowing) -> DataFrame:
    """Return each window with its fingerprint and the fingerprint's word offset, ``lead``."""
    windows = scheme.with_choices(
        _explode_windows(items.where(F.col("span") == scheme.span), F.col("length"))
    )
    return windows.select("item_id", "length", _phrase(), "fingerprint", "lead")


def _fingerprints(texts: DataFrame, schemes: Sequence[_Winnowing]) -> DataFrame:
    """Compute every scheme's fingerprints in one scan, deduplicated across adjacent windows."""
    start = F.col("start")
    min_span = min(scheme.span for scheme in schemes)
    windows = _explode_windows(
        texts.select("key", _tokenize().alias("words")), F.lit(min_span)
    )
    selection = F.struct((start + F.col("lead")).alias("position"), "fingerprint")
    col_names = [f"choice{scheme.span}" for scheme in schemes]
    for col_name, scheme in zip(col_names, schemes):
        should_emit = F.col("is_new") & (start + scheme.span <= F.size("hashes"))
        windows = scheme.with_choices(windows).withColumn(
            col_name, F.when(should_emit, selection)
        )
    # Avoid a filter here: predicate pushdown would recompute each hash many times.
    fingerprints = windows.select(
        "key", F.inline(F.when(F.coalesce(*col_names).isNotNull(), F.array(*col_names)))
    )
    return fingerprints.where(F.isnotnull("fingerprint"))


def _explode_windows(texts: DataFrame, length: Column) -> DataFrame:
    """Return one row per ``length``-word window, with its ``start`` and all the word ``hashes``."""
    hashed = texts.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    return hashed.withColumn(
        "start", F.explode(_positions(F.size("hashes") - length + 1))
    )


def _gram_hash(hash_cols: list[str]) -> Column:
    """Combine word hashes with a carry-less polynomial hash, which cannot overflow."""
    terms = (F.shiftleft(hash_col, power) for power, hash_col in enumerate(hash_cols))
    return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)


def _summarize_matches(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the matching item ids, matched word count and matched spans for each document."""
    matched_positions = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda match: F.sequence(match["start"], match["start"] + match["length"] - 1),
    )
    per_document = matches.groupBy("key").agg(
        F.collect_set("holders").alias("holders"),
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("hit"),
    )
    span_starts = F.filter(
        "hit", lambda position, i: ~F.get("hit", i - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        "hit", lambda position, i: ~F.get("hit", i + 1).eqNullSafe(position + 1)
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    n_hit = F.size("hit").alias("n_hit")
    summaries = materialize(
        per_document.select("key", "holders", n_hit, spans.alias("spans")), "found"
    )

    # Join item ids last, once per distinct item set in a document rather than once per phrase.
    representative_phrases = (
        _phrases(windows).groupBy("holders").agg(F.min("phrase").alias("phrase"))
    )
    items_by_digest = windows.join(representative_phrases, "phrase").select(
        "holders", "item_id"
    )
    items_by_document = (
        summaries.select("key", F.explode("holders").alias("holders"))
        .join(materialize_lookup(items_by_digest, "members"), "holders")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return summaries.drop("holders").join(items_by_document, "key")


def _tokenize() -> Column:
    """Split ``text`` into words, normalizing case and separators in one pass to avoid a regex."""
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        "text", string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def _word_count() -> Column:
    """Count words by collapsing each word and its trailing separators to one character.

    A dummy word is prepended to absorb any leading separators.
    """
    # Java regex uses a lookup table for explicitly listed characters but tests ranges sequentially.
    separators = "".join(rf"\x{ord(char):02X}" for char in _SEPARATORS)
    padded = F.concat_ws(" ", F.lit("w"), "text")
    return (
        F.octet_length(
            F.regexp_replace(padded, f"[^{separators}]+[{separators}]*", "w")
        )
        - 1
    )


def _phrase() -> Column:
    return F.concat_ws(
        " ", F.slice("words", F.col("start") + 1, F.col("length"))
    ).alias("phrase")


def _positions(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or null if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))
