"""Remove boilerplate lines shared by many sites, such as cookie notices and licence lines.

Lines are classified by distinct site count, not frequency: a line repeated a million times on one
site is kept. Each task builds a HyperLogLog sketch of sites per line and an aggregation merges the
sketches, which limits per-line state to a few kilobytes. Exact distinct counts are computed only
for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import (
    document_key,
    is_broadcastable,
    materialize_lookup,
    unique_column_name,
    with_lookup_columns,
)
from tidebook.workspace import materialize

# An estimate is trusted if it lies more than this many standard errors from the threshold.
MARGIN_STD_ERRORS = 6

SALT_BUCKETS = 32

_TRIM_CHARS = " \t\r\f\v"


@dataclass(frozen=True)
class BoilerplateSettings:
    """Settings for boilerplate detection.

    A line is boilerplate if it occurs with at least ``min_sites`` distinct values of the ``site``
    column. Sketches have ``2 ** sketch_bits`` registers; smaller ones require more exact counts.
    """

    site: str = "source"
    min_sites: int = 5
    sketch_bits: int = 12

    @property
    def margin(self) -> int:
        return math.ceil(
            MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**self.sketch_bits) * self.min_sites
        )


def find_boilerplate_lines(
    docs: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return one row per boilerplate line.

    Columns: ``line_hash`` (the MD5 of the trimmed line), ``sites`` (the distinct site count) and
    ``exact`` (whether that count is exact or estimated).
    """
    lines = _explode_lines(docs, settings.site)
    return _find_frequent_lines(lines, settings).select("line_hash", "sites", "exact")


def remove_boilerplate(
    docs: DataFrame,
    settings: BoilerplateSettings = BoilerplateSettings(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are always kept,
    and retained lines keep their order and whitespace. With ``keep_first``, a line is kept in the
    lowest-id document that contains it, so a widely copied article is not lost entirely.

    All rows are returned, including duplicates and rows with no lines left. Null text stays null,
    and both null and empty text have zero lines. Null sites do not contribute to site counts, but
    documents with a null site or id are still cleaned. Very long texts are processed in full.
    """
    positions_col = unique_column_name(docs)
    text = F.col("text")
    line_counts = {
        "n_lines": F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        "n_removed": F.zeroifnull(F.array_size(positions_col)).cast("long"),
    }
    marked_docs = _with_removal_positions(docs, positions_col, settings, keep_first)
    return _remove_lines(marked_docs.withColumns(line_counts), positions_col)


def strip_boilerplate(
    docs: DataFrame,
    settings: BoilerplateSettings = BoilerplateSettings(),
    keep_first: bool = False,
    max_loss: float = 1.0,
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but add no columns and drop rows that become blank.

    Any other row that would lose more than the fraction ``max_loss`` of its bytes is left
    unchanged. It is likely an edited copy of a common text, and near-duplicate detection would not
    match the remaining fragment.
    """
    positions_col = unique_column_name(docs)
    marked_docs = _with_removal_positions(docs, positions_col, settings, keep_first)
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: _trim_line(line) != ""
    )
    retained_docs = marked_docs.where(
        F.isnull(positions_col) | (F.size(positions_col) < F.size(non_blank_lines))
    )
    return _remove_lines(retained_docs, positions_col, max_loss)


def _with_removal_positions(
    docs: DataFrame, output_col: str, settings: BoilerplateSettings, keep_first: bool
) -> DataFrame:
    """Add ``output_col`` with the positions of the lines to remove, or null if there are none."""
    lines = _explode_lines(docs, settings.site)
    boilerplate = _find_frequent_lines(lines, settings).select("line_hash", "first_doc")
    lines_to_remove = lines.join(
        materialize_lookup(boilerplate, "boilerplate"), "line_hash"
    )
    if keep_first:
        lines_to_remove = lines_to_remove.where(
            ~F.col("key.doc_id").eqNullSafe(F.col("first_doc"))
        )
    removals = lines_to_remove.groupBy("key").agg(
        F.collect_set("position").alias("positions")
    )
    return with_lookup_columns(
        docs, document_key(), removals, lambda row: {output_col: row["positions"]}
    )


def _remove_lines(
    docs: DataFrame, positions_col: str, max_loss: float = 1.0
) -> DataFrame:
    temp_col = unique_column_name(docs)
    lines = F.col(temp_col)
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
    within_max_loss = F.octet_length(temp_col) >= (1 - max_loss) * F.octet_length(
        "text"
    )
    return (
        docs.withColumn(
            temp_col, F.when(F.isnotnull(positions_col), F.split("text", "\n"))
        )
        .withColumn(temp_col, F.when(F.isnotnull(positions_col), cleaned_text))
        .withColumn(
            "text", F.when(within_max_loss, F.col(temp_col)).otherwise(F.col("text"))
        )
        .drop(temp_col, positions_col)
    )


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Materialize one row per non-blank line."""
    # HLL sketches ignore empty strings, so hash the site values first.
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    lines = docs.select(
        document_key().alias("key"),
        site_hash.alias("site"),
        F.split("text", "\n").alias("lines"),
    ).select("key", "site", F.posexplode_outer("lines").alias("position", "line"))
    trimmed = _trim_line(F.col("line"))
    line_hash = F.unhex(F.md5(trimmed)).alias("line_hash")
    non_blank_lines = lines.where(trimmed != "").select(
        "key", "position", "site", line_hash
    )
    return materialize(non_blank_lines, "lines")


def _find_frequent_lines(lines: DataFrame, settings: BoilerplateSettings) -> DataFrame:
    site_count = F.col("sites")
    lower_bound = settings.min_sites - settings.margin
    upper_bound = settings.min_sites + settings.margin
    estimates = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", settings.sketch_bits)).alias(
            "sites"
        ),
        F.min("key.doc_id").alias("first_doc"),
    )
    estimates = materialize(
        estimates.where(site_count >= lower_bound), "site-estimates"
    )
    borderline = estimates.where(site_count <= upper_bound).select(
        "line_hash", "first_doc"
    )
    exact_counts = (
        _filter_occurrences(
            materialize(borderline, "close-calls"), lines.select("line_hash", "site")
        )
        .groupBy("line_hash", "first_doc")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("exact"))
        .where(site_count >= settings.min_sites)
    )
    return (
        estimates.where(site_count > upper_bound)
        .withColumn("exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _filter_occurrences(candidates: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return occurrences of the candidate lines, avoiding join skew regardless of session config.

    If a shuffle is needed, deduplication handles lines that are frequent on a few sites, and
    salting handles lines that appear on many.
    """
    if is_broadcastable(candidates):
        return occurrences.join(F.broadcast(candidates), "line_hash")
    salted = occurrences.distinct().withColumn(
        "salt", F.pmod("site", F.lit(SALT_BUCKETS))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    return salted.join(candidates.withColumn("salt", all_salts), ["line_hash", "salt"])


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))
