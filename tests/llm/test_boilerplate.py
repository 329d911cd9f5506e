"""Test cross-site boilerplate line removal. The pages are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, sort_rows, edge_case_documents, sample_table
from tests.support import data_folder, rows_of
from tidebook.llm.boilerplate import (
    BoilerplateSettings,
    _filter_occurrences,
    find_boilerplate_lines,
    remove_boilerplate,
    strip_boilerplate,
)
from tidebook.llm.queries import line_dedup

THREE_SITES = BoilerplateSettings(min_sites=3)

PAGES = [
    (1, "Accept cookies\nfirst story\n\nOwn footer\nOwn footer", "a"),
    (2, "second story\n  Accept cookies\r\nTwo sites\nOwn footer", "a"),
    (3, "Accept cookies\n\nTwo sites\nAccept cookies", "b"),
    (4, "Accept cookies\n", ""),
    (5, "Two sites\naccept cookies\nAccept cookies", None),
    (None, "Accept cookies\nno id", "a"),
]


def test_removes_only_lines_meeting_min_distinct_sites(spark):
    cleaned_df = remove_boilerplate(documents(spark, [*PAGES, PAGES[2]]), THREE_SITES)
    assert rows_of(cleaned_df, "doc_id", "n_lines", "n_removed", "text") == [
        (1, 5, 1, "first story\n\nOwn footer\nOwn footer"),
        (2, 4, 1, "second story\nTwo sites\nOwn footer"),
        (3, 4, 2, "\nTwo sites"),
        (3, 4, 2, "\nTwo sites"),
        (4, 2, 1, ""),
        (5, 3, 1, "Two sites\naccept cookies"),
        (None, 2, 1, "no id"),
    ]


def test_strip_keeps_first_occurrence_and_drops_emptied_documents(spark, as_if_large):
    docs = documents(spark, [*PAGES, (6, "", "a"), (7, None, "a")])
    stripped_df = strip_boilerplate(docs, THREE_SITES, keep_first=True)
    texts = dict(rows_of(stripped_df, "doc_id", "text"))
    assert stripped_df.columns == docs.columns and list(texts) == [
        1,
        2,
        3,
        5,
        6,
        7,
        None,
    ]
    assert [doc_id for doc_id, text in texts.items() if "Accept" in (text or "")] == [1]


def test_low_precision_sketches_use_exact_counts_near_threshold(spark):
    site_counts = [1, 2, 90, 98, 99, 100, 101, 110, 600]
    rows = [
        (
            site,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if site < n_sites),
            f"site {site}",
        )
        for site in range(600)
    ]
    boilerplate_df = find_boilerplate_lines(
        documents(spark, rows), BoilerplateSettings(min_sites=100, sketch_bits=7)
    )
    counts_by_hash = {
        hashlib.md5(f"on {n_sites}".encode()).digest(): n_sites
        for n_sites in site_counts
    }
    lines = {
        counts_by_hash[bytes(row.line_hash)]: row for row in boilerplate_df.collect()
    }
    assert sorted(lines) == [100, 101, 110, 600] and not lines[600].exact
    assert all(
        lines[n_sites].exact and lines[n_sites].sites == n_sites
        for n_sites in (100, 101, 110)
    )


def test_preserves_edge_case_rows_and_cleans_long_page_without_truncation(spark):
    long_page = "\n".join(f"line {number}\nAccept cookies" for number in range(30_000))
    docs = documents(spark, [*edge_case_documents(), *PAGES[:4], (999, long_page, "a")])
    rows = rows_of(
        remove_boilerplate(docs, THREE_SITES), "doc_id", "text", "n_removed", "key"
    )
    assert [row[:2] for row in rows if not row[2]] == sort_rows(
        row[:2] for row in edge_case_documents()
    )
    assert (999, long_page.replace("\nAccept cookies", ""), 30_000, "x") in rows


def test_sample_documents_match_reference(spark):
    rows = sample_table("documents", "doc_id", "text", "source")
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in text.encode().split(b"\n"):
            sites_by_line[line.strip()].add(source)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= 5
    }
    expected = []
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if line.encode().strip() not in boilerplate
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(content_lines),
                "\n".join(content_lines),
            )
        )
    assert boilerplate and rows_of(
        line_dedup(spark, data_folder("sf0.001"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("sites", [5, 30_000])
def test_recounting_frequent_line_avoids_partition_skew(spark, as_if_large, sites):
    line_hash = (
        F.when(F.col("id") < 30_000, 0).otherwise(F.col("id")).alias("line_hash")
    )
    occurrences_df = spark.range(60_000).select(
        line_hash, F.xxhash64(F.col("id") % sites).alias("site")
    )
    filtered_df = _filter_occurrences(
        spark.range(60_000).toDF("line_hash"), occurrences_df
    )
    sizes = [
        size
        for _, size in filtered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 30_000 + sites and max(sizes) < 2 * sum(sizes) / len(sizes)
