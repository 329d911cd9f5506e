"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import json
import os
import time
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_market import write_edge_case_market
from tests.support import (
    assert_matches_sql,
    data_files,
    create_table_df,
    rows_of,
    write_file,
)
from tidebook.plans.loading import Loader
from tidebook.plans.scoring import score_latest
from tidebook.queries import loading_sql, streams_sql
from tidebook.schemas import ORDER_SNAPSHOT_COLUMNS, ORDERS, PRICES
from tidebook.sources.hourly import HourlyTable
from tidebook.sources.lake import Lake
from tidebook.sources.raw_zone import RawArchive, RawTree
from tidebook.sources.tables import read_hubs, stream_parquet, table_path
from tidebook.streaming import orders, prices
from tidebook.streaming.files import load_new_files


def backdate(file: Path) -> None:
    month_ago = time.time() - 30 * 86_400
    os.utime(file, (month_ago, month_ago))


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_edge_case_market(tmp_path_factory.mktemp("market"))


@pytest.fixture
def replay(market, tmp_path):
    """Replay a table as three shuffled files, running a job after the second and third.

    Between runs, each checkpoint's latest commit is deleted to simulate a crash just after a write.
    The last file's modification time is backdated by a month to simulate a restore.
    """

    def run(table: str, job):
        arrow_table = pq.read_table(table_path(market, table))
        source = tmp_path / "arrivals"
        checkpoint = tmp_path / "checkpoint"
        source.mkdir()
        splits = np.array_split(
            np.random.default_rng(2).permutation(arrow_table.num_rows), 3
        )
        for file_index, row_indices in enumerate(splits):
            pq.write_table(
                arrow_table.take(row_indices), source / f"{file_index}.parquet"
            )
            if file_index == 1:
                job(str(source), str(tmp_path / "output"), str(checkpoint))
                commits = [
                    *checkpoint.rglob("commits/1"),
                    *checkpoint.rglob("commits/.1.crc"),
                ]
                assert commits
                for commit in commits:
                    commit.unlink()
        backdate(source / "2.parquet")
        return job(str(source), str(tmp_path / "output"), str(checkpoint))

    return run


@pytest.mark.parametrize(
    ("table", "track", "statement"),
    [
        (PRICES.table, prices.track_first_prices, streams_sql.STREAM_PRICE_DEDUP),
        (PRICES.table, prices.track_mean_price, streams_sql.STREAM_MEAN_PRICE),
        (PRICES.table, prices.track_features, streams_sql.STREAM_PRICE_FEATURES),
        (ORDERS.table, orders.track_sightings, streams_sql.STREAM_ORDER_SIGHTINGS),
    ],
    ids=["first_prices", "mean_price", "features", "sightings"],
)
def test_streaming_summaries_match_batch_sql(
    spark, market, replay, table, track, statement
):
    def job(source, *output_paths):
        return track(stream_parquet(spark, source, files_per_batch=1), *output_paths)

    assert_matches_sql(replay(table, job), statement, market)


def test_daily_ranges_need_no_state_store(spark, market, replay, tmp_path):
    def job(source, *output_paths):
        orders_df = stream_parquet(spark, source, files_per_batch=1)
        return orders.track_daily_ranges(
            orders_df, read_hubs(spark, market), *output_paths
        )

    assert_matches_sql(
        replay(ORDERS.table, job), streams_sql.STREAM_HUB_DAILY_RANGE, market
    )
    assert not (tmp_path / "checkpoint/state").exists()


def test_each_archived_file_is_loaded_or_quarantined_once(
    spark, market, replay, tmp_path
):
    quarantine = str(tmp_path / "quarantine")

    def job(source, output, checkpoint):
        table = HourlyTable(spark, output, ORDERS)
        load_new_files(
            RawArchive(spark, source, ORDERS), table, quarantine, checkpoint, 1
        )
        return table.read().select(*ORDER_SNAPSHOT_COLUMNS, "file_path")

    assert_matches_sql(
        replay(ORDERS.archive, job), streams_sql.STREAM_ORDER_FILES, market
    )
    quarantine_sql = f"""SELECT * EXCLUDE dataset FROM ({loading_sql.QUARANTINE_RAW_FILES})
                  WHERE dataset = 'orders'"""
    assert_matches_sql(
        spark.read.parquet(quarantine).drop("body"), quarantine_sql, market
    )


def test_late_file_loads_into_its_partition_and_idle_run_writes_nothing(
    spark, tmp_path
):
    tree = RawTree(spark, str(tmp_path / "raw"), PRICES)
    table = HourlyTable(spark, str(tmp_path / "table"), PRICES)

    def land(day: int, item: int, prefix: str = "") -> Path:
        file = Path(
            tree.location,
            f"year=2025/month=05/day={day:02d}/hour=00/{prefix}{item}.json",
        )
        write_file(file, json.dumps([{"type_id": item}], indent=1))
        return file

    def load() -> set[Path]:
        load_new_files(
            tree, table, str(tmp_path / "quarantine"), str(tmp_path / "checkpoint")
        )
        return data_files(tmp_path)

    land(day=1, item=1)
    land(day=9, item=2)
    land(day=9, item=0).write_text("")
    assert load() == load()
    backdate(land(day=1, item=3))
    land(day=9, item=4, prefix="_")
    load()
    load()
    assert rows_of(table.read(), "day", "type_id") == [(1, 1), (1, 3), (9, 2), (9, 4)]
    assert rows_of(spark.read.parquet(str(tmp_path / "quarantine")), "reason") == [
        ("empty",)
    ]


def test_streaming_and_batch_loads_can_interleave_on_adopted_table(spark, tmp_path):
    loader = Loader.in_lake(spark, PRICES, Lake(str(tmp_path)))

    def land(day: int, item: int) -> None:
        folder = Path(loader.zone.location, f"year=2025/month=05/day={day:02d}/hour=00")
        write_file(
            folder / f"{item}.json",
            json.dumps([{"type_id": item, "average_price": 2.5}]),
        )

    def stream() -> None:
        load_new_files(
            loader.zone, loader.table, loader.quarantine, str(tmp_path / "stream")
        )

    historical_rows = [(day, day, 2.5, None, datetime(2025, 5, day)) for day in (1, 2)]
    loader.adopt(create_table_df(spark, PRICES.table, historical_rows))
    land(day=1, item=1)
    expected = [(1, 1), (2, 2)]
    for load, day, item in [
        (stream, 1, 3),
        (stream, 3, 4),
        (loader.resume, 3, 5),
        (stream, 3, 6),
    ]:
        land(day, item)
        load()
        expected.append((day, item))
        assert rows_of(loader.table.read(), "day", "type_id") == sorted(expected)


def test_run_without_new_files_reads_no_raw_or_stored_data(
    spark, tmp_path, monkeypatch
):
    loader = Loader.in_lake(spark, PRICES, Lake(str(tmp_path)))
    hour_dir = Path(loader.zone.location, "year=2025/month=05/day=01/hour=00")
    for name, body in {
        "a.json": "[{}]",
        "_b.json": "[{}]",
        "c.json": "",
        ".d": "<html>",
    }.items():
        write_file(hour_dir / name, body)

    def load() -> set[Path]:
        load_new_files(
            loader.zone, loader.table, loader.quarantine, str(tmp_path / "stream"), 3
        )
        return set(tmp_path.rglob("*"))

    written_paths = load()
    assert (
        loader.table.read().count()
        == spark.read.parquet(loader.quarantine).count()
        == 2
    )
    assert {commit.name for commit in tmp_path.glob("stream/commits/[0-9]*")} == {
        "0",
        "1",
    }
    for file in data_files(loader.table.location) | data_files(loader.quarantine):
        file.write_text("no longer Parquet")
    monkeypatch.setattr(RawTree, "read", None)
    assert load() == written_paths


def test_files_in_ledger_are_retried_after_failed_run(spark, tmp_path, monkeypatch):
    loader = Loader.in_lake(spark, PRICES, Lake(str(tmp_path)))
    hour_dir = Path(loader.zone.location, "year=2025/month=05/day=01/hour=00")

    def load() -> None:
        load_new_files(
            loader.zone, loader.table, loader.quarantine, str(tmp_path / "stream")
        )

    write_file(hour_dir / "_a.json", '[{"type_id": 1}]')
    write_file(hour_dir / "b.json", "")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("tidebook.plans.loading.set_aside", None)
        load()
    write_file(hour_dir / "c.json", '[{"type_id": 2}]')
    load()
    assert rows_of(loader.table.read(), "type_id") == [(1,), (2,)]
    assert rows_of(spark.read.parquet(loader.quarantine), "reason") == [("empty",)]
