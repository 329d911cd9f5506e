"""Tests for distributed listing and reading of raw files, using synthetic valid and corrupt data."""

import gzip
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, rows_of, write_file, write_tables
from tidebook.guards import InputError
from tidebook.operators.documents import records
from tidebook.schemas import PRICES
from tidebook.sources import manifest
from tidebook.sources.manifest import FileTree, list_files
from tidebook.sources.raw_zone import RawTree, open_raw_archive

HOUR_PARTITION = "year=2025/month=05/day=01/hour=00"


@pytest.mark.parametrize("mounted", [False, True])
def test_all_data_files_are_listed_and_read_lazily_in_place(spark, tmp_path, mounted):
    bodies = {
        "_backfill/a b.json": "[1,\n2]",
        "_backfill/[x].json": "[3]",
        ".c": "[4]",
        "_d": "",
    }
    bodies |= {
        f"{HOUR_PARTITION}/12:00 100%25 é.json": "[5]",
        f"{HOUR_PARTITION}/deep/and/deeper/e": "[6]",
    }
    for name in (
        *bodies,
        "_SUCCESS",
        f"{HOUR_PARTITION}/_temporary/0/part",
        f"{HOUR_PARTITION}/.e.crc",
    ):
        write_file(tmp_path / name, "?" * len(bodies.get(name, "")))
    location = str(tmp_path)
    if mounted:
        mount_key = "fs.viewfs.mounttable.listed.link./raw"
        spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        location = "viewfs://listed/raw"

    tree = RawTree(spark, location, PRICES)
    files_df = tree.files()
    documents_df = tree.read(files_df)
    # Overwrite the placeholders: a copy made at planning time would still contain them.
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    actual = rows_of(
        documents_df.join(files_df, "file_path"), "body", "size", "file_path"
    )
    assert [row[:2] for row in actual] == sorted(
        (body, len(body)) for body in bodies.values()
    )
    assert all(location in path for *_, path in actual)


def test_file_paths_and_modification_times_match_spark_scan(spark, tmp_path):
    root = tmp_path / "raw zone"
    modified_at = datetime(2026, 3, 8, 2, 30)
    for name in ("plain.json", "a b#c?d%e+f&(g)'é;=@~.json"):
        write_file(root / HOUR_PARTITION / name, "[]")
        os.utime(
            root / HOUR_PARTITION / name,
            (0, modified_at.replace(tzinfo=UTC).timestamp()),
        )
    scanned_paths = rows_of(spark.read.text(str(root)).select("_metadata.file_path"))
    assert rows_of(list_files(spark, str(root))) == [
        (path, modified_at, 2) for (path,) in scanned_paths
    ]


def test_missing_directory_reads_as_empty_and_deleted_file_is_skipped(spark, tmp_path):
    tree = RawTree(spark, str(tmp_path / "raw"), PRICES)
    assert tree.documents().isEmpty()
    for name in "ab":
        write_file(tmp_path / "raw" / HOUR_PARTITION / name, name)
    files_df = tree.files()
    (tmp_path / "raw" / HOUR_PARTITION / "a").unlink()
    assert rows_of(tree.read(files_df), "body") == [("b",)]


def test_skewed_hour_is_split_across_tasks_and_small_hours_stay_colocated(
    spark, tmp_path, monkeypatch
):
    for day, file_count in enumerate([4, 4, 400, 4, 4], start=1):
        for i in range(file_count):
            write_file(
                tmp_path / f"year=2025/month=05/day=0{day}/hour=00/{i}.json", "[{}]"
            )
    monkeypatch.setattr(manifest, "MAX_TASK_BYTES", 40 * manifest.BYTES_PER_FILE)
    tree = RawTree(spark, str(tmp_path), PRICES)
    records_df = records(tree.by_hour(tree.documents()), PRICES)
    tasks_df = records_df.select(
        F.spark_partition_id().alias("task"), F.day("processed_timestamp")
    )
    tasks_pdf = tasks_df.toPandas().set_axis(["task", "day"], axis=1)
    assert len(tasks_pdf) == 416 and tasks_pdf["task"].value_counts().max() < 80
    assert tasks_pdf.groupby("day")["task"].nunique().drop(3).max() <= 2
    assert "Exchange" not in physical_plan(records_df).partition("MapInArrow")[0]


@pytest.mark.parametrize("read_bytes", [1, 2, 5, 1_000])
@pytest.mark.parametrize(
    ("name", "content", "parts"),
    [
        ("a", b"", [b""]),
        ("a", b"[]", [b"[]"]),
        ("a", b"\xef\xbb\xbf[\xff]", [b"[\xff]"]),
        ("a", b"one<end><end>two<end>", [b"one<end>", b"<end>", b"two<end>"]),
        ("a", b"one<end>cut<en", [b"one<end>", b"cut<en"]),
        ("a.gz", gzip.compress(b"one<end>two", mtime=0), [b"one<end>", b"two"]),
        ("a.gz", b"not compressed", [b"not compressed"]),
    ],
)
def test_file_is_split_after_each_delimiter(
    tmp_path, monkeypatch, read_bytes, name, content, parts
):
    monkeypatch.setattr(manifest, "_READ_BYTES", read_bytes)
    (tmp_path / name).write_bytes(content)
    tree = FileTree("mounted:/raw", tmp_path.as_uri())
    assert list(tree.parts(f"mounted:/raw/{name}", b"<end>")) == parts


def test_unpack_restores_files_and_rejects_existing_target_or_path_traversal(
    spark, tmp_path
):
    bodies = {
        f"{HOUR_PARTITION}/a.json": "[{}]",
        f"{HOUR_PARTITION}/_b.gz": "é",
        "by hand/100%20.json": "",
    }
    rows = [
        (f"{PRICES.raw_prefix}/{name}", None, body) for name, body in bodies.items()
    ]
    archive = open_raw_archive(
        spark, write_tables(tmp_path / "in", raw_price_files=rows), PRICES
    )
    target_dir = tmp_path / "tree"
    assert archive.unpack(str(target_dir)) == 3
    files = [file for file in target_dir.rglob("*") if file.is_file()]
    assert {
        str(file.relative_to(target_dir)): file.read_text() for file in files
    } == bodies
    with pytest.raises(InputError, match="already exists"):
        archive.unpack(str(target_dir))
    write_tables(tmp_path / "in", raw_price_files=[("a/../../b.json", None, "[]")])
    with pytest.raises(InputError, match="would not lie below"):
        archive.unpack(str(tmp_path / "other"))
