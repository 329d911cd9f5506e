"""Tests that loads read valid files only once. All files, valid and corrupt, are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import physical_plan, rows_of, write_file
from tidebook.functions.times import timestamp
from tidebook.operators import suspects
from tidebook.operators.documents import records
from tidebook.operators.suspects import SuspectFiles
from tidebook.plans import loading
from tidebook.plans.loading import Loader
from tidebook.schemas import PRICES
from tidebook.sources.lake import Lake
from tidebook.sources.raw_zone import RawTree
from tidebook.streaming.files import load_new_files

MAY = datetime(2025, 5, 1)
HOUR = "year=2025/month=05/day=01/hour=00"


@pytest.fixture
def loader(spark, tmp_path):
    return Loader.in_lake(spark, PRICES, Lake(str(tmp_path)))


def stream(loader: Loader) -> None:
    load_new_files(
        loader.zone, loader.table, loader.quarantine, f"{loader.quarantine}-stream"
    )


def read_quarantined_rows(loader: Loader) -> list[tuple]:
    return rows_of(loader.zone.spark.read.parquet(loader.quarantine), "reason", "body")


@pytest.mark.parametrize(
    ("slot_bits", "damaged", "most"), [(20, 0, 0), (20, 100, 300), (4, 7_000, 21_000)]
)
def test_flags_all_corrupt_files_even_when_hash_slots_are_saturated(
    spark, monkeypatch, slot_bits, damaged, most
):
    monkeypatch.setattr(suspects, "SLOT_BITS", slot_bits)
    files_df = spark.range(21_000).withColumn("file_path", F.hex("id"))
    suspect_files = SuspectFiles()
    suspect_files.watch(files_df, F.col("id") < damaged).write.format("noop").mode(
        "append"
    ).save()
    flagged_ids = {
        file_id for (file_id,) in rows_of(suspect_files.among(files_df), "id")
    }
    assert flagged_ids >= set(range(damaged)) and len(flagged_ids) <= most


@pytest.mark.parametrize("load", [Loader.refresh, stream])
def test_rereads_only_invalid_files(loader, monkeypatch, load):
    bodies = {
        "a.json": '[{"type_id": 1}]',
        "none.json": "[]",
        "cut.json": "[{",
        "_b.json": "",
    }
    for name, body in bodies.items():
        write_file(Path(loader.zone.location, HOUR, name), body)
    write_file(Path(loader.zone.location, "by hand/stray.json"), "[]")
    original_read, files_per_read = RawTree.read, []

    def spy_on_read(raw_tree, files_df):
        files_per_read.append(
            {Path(path).name for (path,) in rows_of(files_df, "file_path")}
        )
        return original_read(raw_tree, files_df)

    monkeypatch.setattr(RawTree, "read", spy_on_read)
    monkeypatch.setattr(suspects, "_SPARE_BITS", suspects.SLOT_BITS)
    load(loader)
    assert files_per_read == [
        {*bodies, "stray.json"},
        {"cut.json", "_b.json", "stray.json"},
    ]
    assert rows_of(loader.table.read(), "type_id") == [(1,)]
    assert read_quarantined_rows(loader) == [
        ("bad_folder", "[]"),
        ("bad_json", "[{"),
        ("empty", ""),
    ]


def test_tracking_suspect_files_parses_json_only_once(loader):
    write_file(Path(loader.zone.location, HOUR, "a.json"), "[]")
    records_df = records(loader.zone.documents(), PRICES, suspects=SuspectFiles())
    assert physical_plan(records_df).count("from_json(") == 1


def test_retry_quarantines_truncated_bundle_line_after_partial_failure(
    spark, loader, monkeypatch
):
    valid_columns = F.lit('[{"type_id": 1}]').alias("body"), timestamp(MAY).alias(
        "capture_hour"
    )
    loader.zone.append(spark.range(1).select(*valid_columns))
    (bundle_path,) = Path(loader.zone.location, HOUR).glob("part-*")
    bundle_path.write_text(bundle_path.read_text() + '{"items":[')
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loading, "set_aside", None)
        stream(loader)
    assert loader.table.read().count() == 1
    stream(loader)
    assert rows_of(loader.table.read(), "type_id") == [(1,)]
    assert read_quarantined_rows(loader) == [("bad_json", '{"items":[')]


def test_quarantines_corrupt_files_when_all_batch_rows_were_bootstrapped(spark, loader):
    timestamp_col = timestamp(MAY).alias(PRICES.time_column)
    loader.adopt(spark.range(1, 2).select(F.col("id").alias("type_id"), timestamp_col))
    for name, body in {"a.json": '[{"type_id": 1}]', "b.json": "<html>"}.items():
        write_file(Path(loader.zone.location, HOUR, name), body)
    stream(loader)
    assert rows_of(loader.table.read(), "type_id", "file_path") == [(1, None)]
    assert read_quarantined_rows(loader) == [("bad_json", "<html>")]
