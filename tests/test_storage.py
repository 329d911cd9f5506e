"""Tests for keyed tables, exports, field types and scratch storage, using synthetic edge cases."""

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    capture_time,
    create_df_from_columns,
    create_table_df,
    physical_plan,
    price_rows,
    rows_of,
    write_file,
)
from tidebook import workspace
from tidebook.guards import InputError, collect_at_most
from tidebook.operators.documents import field_profile
from tidebook.plans.loading import store_features
from tidebook.schemas import ORDERS, PRICE_KEY, PRICES
from tidebook.sources import files, storage
from tidebook.sources.keyed import KeyedTable
from tidebook.sources.raw_zone import RawTree
from tidebook.sources.tables import read_processed


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], max_updates=2)
    table.upsert(create_df_from_columns(spark, key=[1, 2, None], value=[10, 20, 30]))
    return table


@pytest.mark.parametrize(
    ("rewrite_share", "keeps_snapshot"), [(0.25, False), (100.0, True)]
)
def test_compaction_preserves_changes(spark, keyed, rewrite_share, keeps_snapshot):
    keyed = replace(keyed, rewrite_share=rewrite_share)
    keyed.sync(create_df_from_columns(spark, key=[1, None], value=[10, 30]))
    for value in range(4):
        keyed.upsert(create_df_from_columns(spark, key=[None, 3], value=[value, None]))
        assert rows_of(keyed.read()) == [(1, 10), (3, None), (None, value)]
    unused_dirs = " ".join(keyed.unused_folders())
    assert (
        "/0000000002-" in unused_dirs
        and ("/0000000001-" not in unused_dirs) == keeps_snapshot
    )


def test_sync_writes_only_changed_rows(spark, keyed):
    keyed.sync(create_df_from_columns(spark, key=[1, None, 4], value=[10, 31, 40]))
    assert rows_of(keyed.read()) == [(1, 10), (4, 40), (None, 31)]
    changes_df = spark.read.parquet(str(max(Path(keyed.location, "data").iterdir())))
    assert rows_of(changes_df, "key", "_deleted") == [
        (2, True),
        (4, False),
        (None, False),
    ]


def test_sync_detects_values_swapped_between_columns_or_array_positions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    before = {
        "a": [1, 0, 0],
        "b": [None, 0, 0],
        "c": [[], [1], [1, None]],
        "d": [[], [], [2]],
    }
    after = {
        "a": [None, 0, 0],
        "b": [1, 0, 0],
        "c": [[], [], [None, 1]],
        "d": [[], [1], [2]],
    }
    for columns in (before, after):
        df = create_df_from_columns(spark, key=[1, 2, 3], **columns)
        table.sync(df)
        assert rows_of(table.read()) == rows_of(df)


def test_feature_refresh_does_not_shuffle_feature_columns(spark, tmp_path, monkeypatch):
    feature_table = KeyedTable(spark, str(tmp_path), PRICE_KEY)
    plans = []
    prices_df = create_table_df(
        spark, "market_prices", price_rows({1: [1.0] * 6, 2: [2.0] * 6})
    )
    store_features(prices_df, feature_table)
    monkeypatch.setattr(
        KeyedTable, "_apply", lambda _, df, __: plans.append(physical_plan(df))
    )
    store_features(prices_df, feature_table)
    shuffled_columns = re.findall(r"Exchange .*\n.*?Project \[(.*)\]", plans[0])
    assert len(shuffled_columns) == plans[0].count("Exchange") == 2
    assert not any(
        "price_lag" in re.sub(r"xxhash64\(.*\)", "", columns)
        for columns in shuffled_columns
    )


def test_combined_with_includes_only_existing_rows_with_matching_keys(spark, keyed):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    incoming_df = create_df_from_columns(spark, key=[0, 2, None], value=[1, 1, 1])
    assert rows_of(keyed.combined_with(incoming_df, sum_by_key)) == [
        (0, 1),
        (2, 21),
        (None, 31),
    ]


def test_small_batch_with_one_old_key_prunes_scan_and_cleans_up_scratch(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2_000_000, numPartitions=4))
    incoming_df = create_df_from_columns(spark, id=[5, *range(1_999_900, 2_000_100)])
    with workspace.short_lived_scratch(spark):
        merged_df = table.combined_with(incoming_df, lambda df: df)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            assert len(merged_df.collect()) == 201 + 101
        finally:
            spark.conf.unset("spark.sql.adaptive.enabled")
        scratch_file, *_ = (
            file for file in merged_df.inputFiles() if "incoming" in file
        )
    scan = merged_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 101 <= scan.metrics().apply("numOutputRows").value() < 100_000
    assert not storage.exists(spark, scratch_file)


def test_failed_upsert_leaves_table_unchanged(spark, keyed):
    failing_expr = (
        F.when(F.col("id") < 90, 0).otherwise(F.raise_error("lost")).cast("bigint")
    )
    with pytest.raises((Py4JJavaError, SparkRuntimeException)):
        keyed.upsert(
            spark.range(100).select(
                F.col("id").alias("key"), failing_expr.alias("value")
            )
        )
    assert rows_of(keyed.read()) == [(1, 10), (2, 20), (None, 30)]
    keyed.upsert(create_df_from_columns(spark, key=[2], value=[0]))
    assert rows_of(keyed.read()) == [(1, 10), (2, 0), (None, 30)]


def test_write_json_does_not_overwrite_by_default(spark, tmp_path):
    path = str(tmp_path / "state.json")
    storage.write_json(spark, path, "é")
    with pytest.raises(Py4JJavaError, match="already exists"):
        storage.write_json(spark, path, 2)
    assert storage.read_json(spark, path) == "é"


@pytest.mark.parametrize("extension", ["csv", "json", "parquet"])
def test_exports_round_trip(spark, tmp_path, extension):
    df = create_df_from_columns(
        spark,
        text=[None, "", " padded ", 'a "quote", \\ and\na line', "Søvrath", "\\N"],
        number=[0.1 + 0.2, None, 1e-300, 1e22, -0.5, 7.0],
        time=[datetime(2026, 3, 8, 2, 30, 0, 123456)] * 5 + [None],
    )
    path = str(tmp_path / f"export.{extension}")
    files.write_export(df, path)
    assert_same_rows(files.read_export(spark, path, df.schema).toArrow(), df.toArrow())
    assert dict(files.read_export(spark, path).dtypes)["number"] == "double"


def test_read_export_rejects_unsupported_extensions(spark):
    with pytest.raises(InputError, match="unsupported file format"):
        files.read_export(spark, "prices.xlsx")


def test_read_parquet_folder_merges_schemas_by_column_name(spark, tmp_path):
    write_file(tmp_path / "notes.txt", "Not a table.")
    with pytest.raises(InputError, match="no Parquet file"):
        files.read_parquet_folder(spark, str(tmp_path))
    create_df_from_columns(spark, a=[1], b=[2]).write.parquet(str(tmp_path / "batch=1"))
    create_df_from_columns(spark, c=[4], a=[3]).write.parquet(
        str(tmp_path / "deep/batch=2")
    )
    merged_df = files.read_parquet_folder(spark, str(tmp_path))
    assert rows_of(merged_df, *sorted(merged_df.columns)) == [
        (1, 2, None),
        (3, None, 4),
    ]


def test_read_processed_casts_columns_to_dataset_schema(spark, tmp_path):
    prices_df = create_df_from_columns(
        spark, type_id=["123"], processed_timestamp=["2025-04-19 12:00:00"]
    )
    prices_df.write.parquet(str(tmp_path / "prices"))
    orders_df = create_df_from_columns(spark, order_id=[1], price=[5])
    orders_df.write.parquet(str(tmp_path / "orders/year=2025/month=4/day=19/hour=12"))
    assert rows_of(read_processed(spark, str(tmp_path / "prices"), PRICES)) == [
        (123, capture_time(0))
    ]
    orders_df = read_processed(spark, str(tmp_path / "orders"), ORDERS)
    assert rows_of(orders_df, "price", "snapshot_ts") == [(5.0, capture_time(0))]


def test_field_profile_handles_duplicate_json_keys(spark, tmp_path):
    body = r"""[{"a": "1", "a": 1, "b": {"k": 1, "k": 2}, "c": "{", "d\":": true},
                {"a": -2.5, "b": {}, "c": "\\", "d\":": "true", "e": ["x", ":"], "f": null},
                {"a": 3e2, "c": "", "items": [{"a": "no"}]}]"""
    write_file(tmp_path / "year=2025/month=05/day=01/hour=00/a.json", body)
    profile_df = field_profile(
        RawTree(spark, str(tmp_path), ORDERS).documents(), ORDERS
    )
    assert rows_of(
        profile_df, "field_name", "value_kind", "record_count", "string_count"
    ) == [
        ("a", "number", 3, 0),
        ("b", "object", 2, 0),
        ("c", "string", 3, 3),
        ('d":', "mixed", 2, 1),
        ("e", "array", 1, 0),
        ("items", "array", 1, 0),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(InputError, match="at most 2 things"):
        collect_at_most(spark.range(3), 2, "things")
