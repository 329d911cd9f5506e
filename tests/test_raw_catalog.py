"""Tests for the raw catalog table and its refresh log, using synthetic valid and corrupt files."""

import json
import os
import shutil
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df_from_columns, rows_of, write_file
from tidebook.operators.documents import records
from tidebook.plans.raw_catalog import RawCatalog, next_refresh
from tidebook.schemas import PRICES
from tidebook.sources import storage
from tidebook.sources.json_table import JsonTable, assign_column_names
from tidebook.sources.raw_zone import RawTree


@pytest.fixture
def catalog(spark, tmp_path):
    tree = RawTree(spark, str(tmp_path / "raw zone"), PRICES)
    return RawCatalog(tree, f"crawled_{uuid.uuid4().hex}", str(tmp_path / "it's kept"))


def folder(catalog: RawCatalog, hour: int | str) -> Path:
    partition_value = hour if isinstance(hour, str) else f"{hour:02d}"
    return Path(
        catalog.zone.location, f"year=2025/month=05/day=01/hour={partition_value}"
    )


def land(
    catalog: RawCatalog, hour: int | str, file_name: str, body: object, day: int = 2
) -> None:
    path = folder(catalog, hour) / file_name
    write_file(path, body if isinstance(body, str) else json.dumps(body))
    os.utime(path, (0, datetime(2025, 5, day, tzinfo=UTC).timestamp()))


def table(catalog: RawCatalog, *columns: str) -> list[tuple]:
    return rows_of(catalog.zone.spark.table(catalog.table), *columns)


def crash(*_):
    raise ConnectionError


def test_refresh_adds_partitions_and_fields_without_dropping_existing_ones(
    spark, catalog, caplog
):
    land(catalog, 0, "a.json", [{"type_id": 1}, {}])
    land(catalog, 0, "error.json", {"error": "resting"})
    land(catalog, 0, "none.json", {"items": []})
    land(catalog, 1, "a.json", {"items": [{"type_id": 2, "never_set": None}]})
    land(catalog, "7", "a.json", [{"type_id": 7}])
    assert catalog.refresh().added_fields == [("type_id", "type_id")]
    assert table(catalog, "hour", "type_id") == [(0, "1"), (0, None), (1, "2")]

    shutil.rmtree(folder(catalog, 1))
    land(catalog, 0, "cut.json", '[{"type_id": 8}, {"ty')
    land(catalog, 12, "a.json", [{"type_id": 3, "it's new": True}])
    log_entry = catalog.refresh()
    assert log_entry[2:9] == (2, 1, 1, 0, [("it's new", "it's new")], 2, 4)
    assert (
        log_entry.vanished_hours == [datetime(2025, 5, 1, 1)]
        and "vanished" in caplog.text
    )
    assert spark.sql(f"SHOW PARTITIONS {catalog.table}").count() == 3
    assert table(catalog, "hour", "type_id", "it's new") == [
        (0, "1", None),
        (0, None, None),
        (1, "2", None),
        (12, "3", "true"),
    ]


def test_partition_is_read_in_place_until_spark_incompatible_file_arrives(catalog):
    def refresh_and_get_in_place_flags() -> list[bool]:
        log_entry = catalog.refresh()
        loaded_rows = rows_of(records(catalog.zone.documents(), PRICES), "type_id")
        assert table(catalog, "type_id") == [
            (str(type_id),) for (type_id,) in loaded_rows
        ]
        assert log_entry.record_count == len(loaded_rows)
        return [partition.in_place for partition in log_entry.partitions]

    for hour in range(5):
        land(
            catalog, hour, "a.json", '[{"type_id": 1}, {"type_id": 0, "type_id": 1}]\n'
        )
    assert refresh_and_get_in_place_flags() == [True] * 5 and not list(
        Path(catalog.location).rglob("records")
    )
    land(catalog, 0, "b.json", [{"type_id": 2}])
    land(catalog, 1, "_b.json", [{"type_id": 3}])
    land(catalog, 2, "b.json", '[\n{"type_id": 4}]')
    land(catalog, 3, "b.json", '[{"type_id": 5}] and more')
    hidden_path = Path(
        catalog.zone.location, ".old/year=2025/month=05/day=01/hour=04/a.json"
    )
    write_file(hidden_path, '[{"type_id": 6}]')
    assert refresh_and_get_in_place_flags() == [True, False, False, False, False]
    land(catalog, 1, "c.json", [{"type_id": 7}])
    assert refresh_and_get_in_place_flags() == [False]


def test_many_junk_keys_do_not_block_schema_evolution(spark, catalog):
    land(catalog, 0, "junk.json", [{f"junk_{i}": i for i in range(2_100)}])
    assert catalog.refresh().field_count == 2_100
    land(catalog, 1, "a.json", [{"type_id": 1, "average_price": 2.5, "note": "new"}])
    assert catalog.refresh().field_count == 2_103
    assert table(catalog, "type_id", "average_price", "note", "junk_2099") == [
        ("1", "2.5", "new", None),
        (None, None, None, "2099"),
    ]


def test_every_field_maps_to_a_column_regardless_of_name(spark, catalog):
    field_names = [
        "Type_ID",
        "hour",
        "hour_2",
        "",
        "_corrupt_record",
        "a.b`c",
        "${env:HOME}",
        "items",
    ]
    land(
        catalog,
        0,
        "a.json",
        [{name: f"<{name}>" for name in field_names} | {"Type_ID_2": None}],
    )
    land(catalog, 1, "a.json", [{"type_id": 1, "items": [{"a": 1}]}])
    columns = dict(catalog.refresh().added_fields)
    assert (columns["type_id"], columns["Type_ID"]) == ("type_id", "Type_ID_2")
    edge_case_row, regular_row = (
        row.asDict() for row in spark.table(catalog.table).orderBy("hour").collect()
    )
    assert [edge_case_row[columns[name]] for name in field_names] == [
        f"<{name}>" for name in field_names
    ]
    assert (
        edge_case_row["hour"],
        edge_case_row["type_id"],
        json.loads(regular_row["items"]),
    ) == (0, None, [{"a": 1}])


def test_suffixed_column_names_do_not_collide():
    columns = assign_column_names(["a", "A", "a_2", "A_3", "Day"], taken=["a_3"])
    assert list(columns.values()) == ["a", "A_2", "a_2_2", "A_3_2", "Day_2"]


def test_each_file_is_processed_by_first_scheduled_refresh_after_arrival(catalog):
    for type_id, day in enumerate([2, 3, 4, 9]):
        land(catalog, 0, f"{type_id}.json", [{"type_id": type_id}], day)
    catalog.catch_up(until=datetime(2025, 5, 4))
    assert table(catalog, "type_id") == [("0",)]
    land(catalog, 5, "backdated.json", [{"type_id": 5}], day=1)
    assert catalog.refresh(datetime(2025, 5, 3)) is None
    catalog.catch_up()
    assert rows_of(catalog.log(), "refresh_at", "new_files", "updated_partitions") == [
        (datetime(2025, 5, 3), 1, 0),
        (datetime(2025, 5, 5), 3, 1),
        (datetime(2025, 5, 11), 1, 1),
    ]
    assert len(table(catalog)) == catalog.files().count() == 5


def test_refreshes_are_scheduled_on_odd_days_across_month_boundaries(spark):
    arrival_times = [
        datetime(2026, 1, 30, 23),
        datetime(2026, 1, 31),
        datetime(2026, 2, 27, 0, 0, 1),
    ]
    schedule_df = create_df_from_columns(spark, at=arrival_times).select(
        next_refresh(F.col("at"))
    )
    assert rows_of(schedule_df) == [
        (datetime(2026, *month_day),) for month_day in [(1, 31), (2, 1), (3, 1)]
    ]


@pytest.mark.parametrize(
    ("owner", "step"), [(storage, "write_text"), (JsonTable, "update")]
)
def test_retrying_failed_refresh_does_not_duplicate_files(
    catalog, monkeypatch, owner, step
):
    land(catalog, 0, "_a.json", [{"type_id": 1}])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, crash)
        catalog.refresh()
    catalog.refresh()
    assert catalog.refresh() is None
    assert (table(catalog, "type_id"), rows_of(catalog.log(), "new_files")) == (
        [("1",)],
        [(1,)],
    )


def test_register_rebuilds_table_from_log_without_listing_files(
    spark, catalog, monkeypatch
):
    assert catalog.refresh() is None and table(catalog, "type_id") == []
    land(catalog, 0, "a.json", [{"type_id": 1}])
    land(catalog, 1, "a.json", {"items": [{"note": "x"}]})
    catalog.refresh()
    spark.sql(f"DROP TABLE {catalog.table}")
    monkeypatch.setattr(RawTree, "files", crash)
    catalog.register()
    assert table(catalog, "type_id", "note") == [("1", None), (None, "x")]
