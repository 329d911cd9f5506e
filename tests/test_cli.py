"""End-to-end CLI tests, from raw file ingestion to scoring."""

import json
import os

import pytest

from tests.support import assert_matches_sql, data_files, data_folder, rows_of, run_sql
from tidebook import cli
from tidebook.plans.order_tables import open_version_history
from tidebook.queries.loading_sql import ETL_PRICES_INCREMENTAL, ORDER_VERSION_HISTORY
from tidebook.queries.orders_sql import DAILY_TRADE_VOLUMES
from tidebook.sources.keyed import KeyedTable


@pytest.fixture
def run(spark):
    def run_command(*args: str, **paths: object) -> int:
        options = [f"--{name}={path}" for name, path in paths.items()]
        return cli.run(spark, cli.build_parser().parse_args([*args, *options]))

    return run_command


def test_pipeline_from_raw_files_to_scores(spark, run, tmp_path):
    raw = f"{data_folder('sf0.01')}/raw_price_files.parquet"
    prices = tmp_path / "market_prices.parquet"
    data = tmp_path / "data"
    model = tmp_path / "model"
    state_paths = {
        "checkpoint": tmp_path / "mark.json",
        "quarantine": tmp_path / "rejects",
    }
    assert run("load", "prices", "--full", raw=raw, output=prices, **state_paths) == 0
    assert run("prepare", prices=prices, output=data) == 0
    assert run("train", "--rounds=2", "--max-depth=4", data=data, output=model) == 0
    assert run("evaluate", model=model, data=data, output=tmp_path / "report.json") == 0
    assert run("learning-curve", model=model, output=tmp_path / "curve") == 0
    assert run("score", prices=prices, model=model, output=tmp_path / "scores") == 0
    statement = "SELECT count(DISTINCT type_id) AS items FROM market_prices"
    assert run("sql", statement, tables=tmp_path, output=tmp_path / "items") == 0

    report = json.loads((tmp_path / "report.json").read_text())
    assert report["regression_metrics"]["r2"]["value"] > 0.9
    (export_file,) = data_files(tmp_path / "items")
    scored_count = spark.read.parquet(str(tmp_path / "scores")).count()
    assert export_file.read_text().split() == ["items", str(scored_count)]


def test_pipeline_from_recorded_feed_to_reports(spark, run, tmp_path):
    feed = data_folder("sf0.001")
    hubs = f"{feed}/trade_hubs.parquet"
    raw = tmp_path / "raw"
    orders = tmp_path / "orders"
    assert (
        run(
            "collect-orders",
            feed=feed,
            hubs=hubs,
            raw=raw,
            reports=tmp_path / "reports",
        )
        == 0
    )
    assert (
        run("crawl", "orders", raw=os.path.relpath(raw), log=tmp_path / "catalog") == 0
    )
    assert run("list-files", "orders", raw=raw, output=tmp_path / "manifest") == 0
    state_paths = {
        "checkpoint": tmp_path / "loaded",
        "quarantine": tmp_path / "rejects",
    }
    assert run("load-stream", "orders", raw=raw, output=orders, **state_paths) == 0
    assert run("merge-orders", raw=raw, output=tmp_path / "latest") == 0
    state_paths = {"checkpoint": tmp_path / "tracked", "output": tmp_path / "sightings"}
    assert run("track", "sightings", source=orders, **state_paths) == 0
    for exit_code in (0, 1):
        assert (
            run("explore-item", "36", orders=orders, hubs=hubs, output=tmp_path / "36")
            == exit_code
        )

    orders_df = spark.read.parquet(str(orders))
    assert spark.table("raw_orders").count() == orders_df.count() > 0
    assert spark.read.parquet(str(tmp_path / "manifest")).count() == len(
        data_files(raw)
    )
    assert str(raw) in spark.sql("SHOW CREATE TABLE raw_orders").first()[0]
    for name in ("latest", "sightings"):
        per_order_df = KeyedTable(spark, str(tmp_path / name), ["order_id"]).read()
        assert rows_of(per_order_df, "order_id") == rows_of(
            orders_df.select("order_id").distinct()
        )


def test_tracks_features_from_streamed_table(spark, run, tmp_path):
    raw = f"{data_folder('sf0.001')}/raw_price_files.parquet"
    prices = tmp_path / "prices"
    state_paths = {
        "checkpoint": tmp_path / "loaded",
        "quarantine": tmp_path / "rejects",
    }
    assert run("load-stream", "prices", raw=raw, output=prices, **state_paths) == 0
    state_paths = {"checkpoint": tmp_path / "tracked", "output": tmp_path / "features"}
    assert run("track", "features", source=prices, **state_paths) == 0
    items_df = spark.read.parquet(str(prices)).select("type_id").dropna().distinct()
    features_df = KeyedTable(spark, str(tmp_path / "features"), ["type_id"]).read()
    assert rows_of(features_df, "type_id") == rows_of(items_df)


def test_adopts_existing_table(spark, run, tmp_path):
    folder = data_folder("sf0.001")
    raw = f"{folder}/raw_price_files.parquet"
    history = f"{folder}/market_prices.parquet"
    load_paths = {
        name: tmp_path / name for name in ("output", "checkpoint", "quarantine")
    }
    assert run("adopt", "prices", history=history, raw=raw, **load_paths) == 0
    adopted_count = spark.read.parquet(str(load_paths["output"])).count()
    assert adopted_count == run_sql(ETL_PRICES_INCREMENTAL, folder).num_rows
    assert run("backfill", "--since=2026-01-31T12", raw=raw, **load_paths) == 0
    assert (
        run("refresh-features", raw=raw, features=tmp_path / "features", **load_paths)
        == 0
    )
    assert spark.read.parquet(str(load_paths["output"])).count() == adopted_count
    for exit_code in (0, 1):
        assert run("unpack", "prices", raw=raw, output=tmp_path / "tree") == exit_code


def test_builds_version_history_and_daily_trades(spark, run, tmp_path):
    folder = data_folder("sf0.001")
    raw = f"{folder}/raw_order_files.parquet"
    orders = f"{folder}/market_orders.parquet"
    versions = str(tmp_path / "versions")
    trades = str(tmp_path / "trades")
    assert run("merge-versions", raw=raw, output=versions) == 0
    assert (
        run("merge-versions", "--since=2000-01-01T00", orders=orders, output=versions)
        == 0
    )
    history_df = open_version_history(spark, versions).read().drop("captures")
    assert_matches_sql(history_df, ORDER_VERSION_HISTORY, folder)

    assert run("daily-trades", orders=orders, output=trades) == 0
    assert run("daily-trades", "--since=2026-01-20", orders=orders, output=trades) == 0
    assert (
        spark.read.parquet(trades).count()
        == run_sql(DAILY_TRADE_VOLUMES, folder).num_rows
    )


def test_audit_and_drift_report_no_differences_after_full_load(spark, run, tmp_path):
    paths = {}
    for name in ("prices", "orders"):
        raw = f"{data_folder('sf0.001')}/raw_{name[:-1]}_files.parquet"
        state_paths = {
            "checkpoint": tmp_path / f"{name}.json",
            "quarantine": tmp_path / f"bad {name}",
        }
        assert run("load", name, raw=raw, output=tmp_path / name, **state_paths) == 0
        paths |= {name: tmp_path / name, f"raw-{name}": raw}
    audit = str(tmp_path / "audit")
    drift = str(tmp_path / "drift")
    assert run("audit", output=audit, **paths) == 0
    assert (
        run("drift", prices=paths["prices"], raw=paths["raw-prices"], output=drift) == 0
    )

    audit_rows = rows_of(
        spark.read.parquet(f"{audit}/summary"), "dataset", "status", "extra_rows"
    )
    assert set(audit_rows) == {("prices", "loaded", 0), ("orders", "loaded", 0)}
    assert (
        rows_of(spark.read.parquet(drift), "new_rows", "ks_distance") == [(0, None)] * 8
    )


def test_predefined_query_writes_output(spark, run, tmp_path):
    options = [f"--tables={data_folder('sf0.001')}", f"--output={tmp_path / 'top'}"]
    assert run("query", *options, "top_types_by_price") == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_missing_input_logs_error_and_exits_nonzero(run, tmp_path, caplog):
    assert (
        run("explore-prices", prices=tmp_path / "absent", output=tmp_path / "report")
        == 1
    )
    assert "no Parquet file found" in caplog.text
