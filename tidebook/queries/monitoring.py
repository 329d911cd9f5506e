"""Completeness and feature drift checks comparing stored tables with newly ingested raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.plans import monitoring
from tidebook.schemas import ORDERS, PRICES
from tidebook.sources.raw_zone import open_raw_archive
from tidebook.sources.tables import read_orders, read_prices
from tidebook.workspace import new_scratch_path


def audit_processed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tables with raw data; report missing rows and load status per dataset and hour."""
    source_target_pairs = [
        (open_raw_archive(spark, data_dir, PRICES), read_prices(spark, data_dir)),
        (open_raw_archive(spark, data_dir, ORDERS), read_orders(spark, data_dir)),
    ]
    return monitoring.audit_tables(
        source_target_pairs, new_scratch_path(spark, "audit")
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between stored and newly ingested prices."""
    raw_zone = open_raw_archive(spark, data_dir, PRICES)
    return monitoring.price_feature_drift(read_prices(spark, data_dir), raw_zone)
