"""Tests for loading synthetic raw files from disk: reruns, failures and late-arriving files."""

import json
import time
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import data_files, physical_plan, rows_of, write_file
from tidebook.guards import InputError
from tidebook.operators.documents import folder_listing
from tidebook.plans import loading
from tidebook.plans.loading import Loader
from tidebook.schemas import ORDERS, PRICE_KEY, PRICES
from tidebook.sources import raw_zone
from tidebook.sources.hourly import HourlyTable, HourCheckpoint
from tidebook.sources.keyed import KeyedTable
from tidebook.sources.lake import Lake

APRIL = datetime(2025, 4, 30, 12)
MAY = datetime(2025, 5, 1)
LATER = datetime(2025, 5, 2)


@pytest.fixture
def loader(spark, tmp_path):
    return Loader.in_lake(spark, PRICES, Lake(str(tmp_path)))


def land(loader: Loader, hour: datetime, file_name: str, *type_ids: int) -> None:
    records = [
        {"type_id": type_id, "average_price": 1.0, "adjusted_price": 1.0}
        for type_id in type_ids
    ]
    write_raw_file(loader, hour, file_name, json.dumps(records, indent=1))


def write_raw_file(loader: Loader, hour: datetime, file_name: str, text: str) -> None:
    write_file(
        Path(
            loader.zone.location, f"{hour:year=%Y/month=%m/day=%d/hour=%H}", file_name
        ),
        text,
    )


def stored(loader: Loader) -> list[tuple]:
    return rows_of(loader.table.read(), "processed_timestamp", "type_id")


def crash(*_):
    raise ConnectionError


def test_checkpoint_is_chronologically_latest_hour(loader):
    land(loader, APRIL, "a.json", 1)
    land(loader, MAY, "b.json", 2, 2)
    assert loader.refresh() == 3
    checkpoint = json.loads(Path(loader.checkpoint.location).read_text())
    assert checkpoint == {"year": 2025, "month": 5, "day": 1, "hour": 0}
    assert Path(loader.table.location, "year=2025/month=05/day=01/hour=00").is_dir()


def test_resume_reprocesses_checkpoint_hour_and_preserves_history(loader):
    land(loader, APRIL, "a.json", 1)
    land(loader, MAY, "b.json", 2)
    loader.resume()
    land(loader, APRIL, "late.json", 3)
    land(loader, MAY, "rest.json", 4)
    land(loader, LATER, "c.json", 5)
    for _ in range(2):
        loader.resume()
        assert stored(loader) == [(APRIL, 1), (MAY, 2), (MAY, 4), (LATER, 5)]
    assert rows_of(loader.zone.files(MAY), "capture_hour") == [(MAY,), (MAY,), (LATER,)]


@pytest.mark.parametrize(
    ("owner", "step"), [(HourlyTable, "replace_hours"), (HourCheckpoint, "save")]
)
def test_failed_load_can_be_retried(loader, monkeypatch, owner, step):
    land(loader, APRIL, "a.json", 1)
    loader.resume()
    land(loader, MAY, "b.json", 2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, crash)
        loader.resume()
    assert loader.checkpoint.read() == APRIL
    loader.resume()
    assert (stored(loader), loader.checkpoint.read()) == ([(APRIL, 1), (MAY, 2)], MAY)


def test_invalid_files_are_quarantined_once_and_unmodified(spark, loader):
    land(loader, MAY, "good.json", 1)
    write_raw_file(loader, MAY, "cut.json", '[{"type_id": 2}]\n[{"type_')
    loader.refresh()
    write_file(Path(loader.zone.location, "by hand/stray.json"), "[]")
    loader.resume()
    assert stored(loader) == [(MAY, 1)]
    assert rows_of(spark.read.parquet(loader.quarantine), "reason", "body") == [
        ("bad_folder", "[]"),
        ("bad_json", '[{"type_id": 2}]\n[{"type_'),
    ]


def test_full_load_requires_a_valid_file(loader):
    with pytest.raises(InputError, match="no usable file"):
        loader.refresh()
    write_raw_file(loader, MAY, "page.json", "<html>")
    with pytest.raises(InputError, match="no usable file"):
        loader.refresh()
    land(loader, MAY, "nothing.json")
    assert (loader.refresh(), stored(loader), loader.checkpoint.read()) == (0, [], None)


def test_order_load_preserves_region_and_extra_fields(spark, tmp_path):
    loader = Loader.in_lake(spark, ORDERS, Lake(str(tmp_path)))
    body = '[{"order_id": 1, "range": "station", "escrow": 2.5, "tags": ["a"]}]'
    write_raw_file(loader, MAY, "order_data_20250501_000001_10000002.0.json", body)
    loader.refresh()
    row = loader.table.read().first()
    assert (row.region_id, row.range) == (10000002, "station")
    assert row.extra_fields == {"escrow": "2.5", "tags": '["a"]'}


def test_backfill_appends_only_missing_rows(loader):
    land(loader, APRIL, "a.json", 1)
    land(loader, LATER, "b.json", 1)
    loader.refresh()
    files_before = data_files(loader.table.location)
    land(loader, APRIL, "late.json", 1, 2, 2)
    assert (loading.backfill_prices(loader), loading.backfill_prices(loader)) == (1, 0)
    assert stored(loader) == [(APRIL, 1), (APRIL, 2), (LATER, 1)]
    assert (
        files_before < data_files(loader.table.location)
        and loader.checkpoint.read() == LATER
    )


def test_checkpoint_is_not_saved_until_feature_sync_succeeds(
    spark, loader, tmp_path, monkeypatch
):
    feature_table = KeyedTable(spark, str(tmp_path / "features"), PRICE_KEY)
    for day in range(1, 7):
        land(loader, MAY.replace(day=day), "a.json", 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "sync", crash)
        loading.refresh_features(loader, feature_table)
    assert loader.checkpoint.read() is None
    for _ in range(2):
        loading.refresh_features(loader, feature_table)
        assert rows_of(feature_table.read(), *PRICE_KEY) == [
            (1, MAY.replace(day=day)) for day in (5, 6)
        ]


@pytest.mark.parametrize(
    ("text", "hour"),
    [
        ('{"year": "2025", "month": "05", "day": "01", "hour": "00"}', MAY),
        ('{"year": 2025, "month": 2, "day": 30, "hour": 0}', None),
        ('{"year": 2025}', None),
        ("[]", None),
        ("", None),
    ],
)
def test_checkpoint_read_returns_hour_or_none_if_invalid(loader, text, hour):
    write_file(Path(loader.checkpoint.location), text)
    assert loader.checkpoint.read() == hour


def test_pending_hours_prunes_partitions_before_checkpoint(loader):
    for hour in (APRIL, MAY, LATER):
        land(loader, hour, "a.json", 1, 2)
    loader.refresh()
    for file in data_files(f"{loader.table.location}/year=2025/month=04"):
        file.write_text("no longer Parquet")
    loader.checkpoint.save(MAY)
    pending_df = loading.pending_hours(loader.table, loader.checkpoint)
    assert rows_of(pending_df) == [(2025, 5, 1, 0, 2, False), (2025, 5, 2, 0, 2, True)]


def test_folder_listing_does_not_read_file_contents(loader):
    write_raw_file(loader, MAY, "a.json", "[]")
    write_raw_file(loader, MAY, "b.json", "é")
    listing_df = folder_listing(loader.zone.files())
    assert rows_of(listing_df, "capture_hour", "file_count", "total_bytes") == [
        (MAY, 2, 4)
    ]
    assert "content" not in physical_plan(listing_df)


def test_data_files_are_read_regardless_of_name_or_size(spark, loader):
    file_names = [
        "part-1.json",
        "part-00000-a.c000.txt",
        "_b.json",
        ".c.json",
        "d 100%.json",
    ]
    for type_id, file_name in enumerate(file_names):
        land(loader, MAY, file_name, type_id)
    write_raw_file(loader, MAY, "part-2.json", '[{"type_id": 9}]\n[{"ty')
    for file_name in (
        "no bytes.json",
        "_none.json",
        "_SUCCESS",
        "_temporary/0/part-3.txt",
    ):
        write_raw_file(loader, MAY, file_name, "")
    write_file(Path(loader.zone.location, "_old/a.json"), "[]")
    for load in (loader.refresh, loader.resume):
        load()
        assert stored(loader) == [(MAY, type_id) for type_id in range(len(file_names))]
        assert rows_of(spark.read.parquet(loader.quarantine), "reason", "body") == [
            ("bad_folder", "[]"),
            ("bad_json", '[{"type_id": 9}]\n[{"ty'),
            ("empty", ""),
            ("empty", ""),
        ]
    assert rows_of(folder_listing(loader.zone.files()), "file_count") == [(8,)]


@pytest.mark.parametrize("dataset", [PRICES, ORDERS], ids=lambda dataset: dataset.name)
def test_duplicate_json_keys_keep_last_value(spark, tmp_path, dataset):
    loader = Loader.in_lake(spark, dataset, Lake(str(tmp_path)))
    write_raw_file(
        loader, MAY, "a.json", '[{"type_id": 1, "x": 1, "type_id": 2, "x": 2}]'
    )
    loader.refresh()
    row = loader.table.read().first().asDict()
    assert row["type_id"] == 2 and row.get("extra_fields", {"x": "2"}) == {"x": "2"}


def test_wide_record_with_duplicate_keys_loads_within_time_limit(spark, tmp_path):
    loader = Loader.in_lake(spark, ORDERS, Lake(str(tmp_path)))
    json_fields = ", ".join(f'"k{i % 99_000}": {i}' for i in range(100_000))
    write_raw_file(
        loader, MAY, "a.json", f'[{{"order_id": 1, {json_fields}, "order_id": 2}}]'
    )
    start_time = time.monotonic()
    loader.refresh()
    assert time.monotonic() - start_time < 60
    row = loader.table.read().first()
    assert row.order_id == 2
    assert row.extra_fields == {f"k{i % 99_000}": str(i) for i in range(100_000)}


@pytest.mark.parametrize("items", [(1,), ()], ids=["with rows", "without rows"])
def test_load_lists_files_once_and_ignores_files_arriving_mid_run(
    spark, loader, monkeypatch, items
):
    original_list_files = raw_zone.list_files
    listings = []

    def list_then_add_files(*args):
        listings.append(original_list_files(*args))
        land(loader, MAY, "meanwhile.json", 2)
        write_raw_file(loader, MAY, "meanwhile.html", "<html>")
        return listings[-1]

    land(loader, MAY, "a.json", *items)
    monkeypatch.setattr(raw_zone, "list_files", list_then_add_files)
    assert (loader.refresh(), len(listings)) == (len(items), 1)
    assert spark.read.parquet(loader.quarantine).isEmpty()
