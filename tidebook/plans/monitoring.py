"""Monitor a running lake for load completeness and feature drift.

Both checks only read the raw zone and the processed tables, and never access a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.times import timestamp
from tidebook.model.encoder import FEATURES
from tidebook.operators import documents as docs
from tidebook.operators import reconciliation
from tidebook.operators.cleaning import (
    PRICE_VALUES,
    CleanPrices,
    capped,
    clean_prices,
    first_prices,
)
from tidebook.operators.drift import feature_drift
from tidebook.operators.features import LAGS, add_features, filter_complete_rows
from tidebook.operators.joins import union_labelled
from tidebook.operators.ordering import top_per_key
from tidebook.schemas import ORDERS, PRICE_KEY, PRICES
from tidebook.sources.files import publish_tables
from tidebook.sources.raw_zone import RawZone
from tidebook.workspace import materialize, run_concurrently, spread

AUDITED_COLUMNS = {
    PRICES.name: PRICES.core_fields,
    ORDERS.name: (*ORDERS.core_fields, "region_id"),
}


def audit_tables(pairs: Sequence[tuple[RawZone, DataFrame]], output: str) -> DataFrame:
    """Reconcile processed tables with their raw zones at record level and return the summary.

    Writes a new report directory containing ``summary``, with one row per dataset and hour, and
    one table of unloaded raw records per dataset, such as ``missing_prices``.
    """
    zones = [zone for zone, _ in pairs]
    results = run_concurrently(
        zones[0].spark, [partial(_compare_record_counts, *pair) for pair in pairs]
    )
    counts = {zone.dataset.name: df for zone, df in zip(zones, results)}
    statuses = {name: reconciliation.hour_statuses(df) for name, df in counts.items()}
    report = {
        "summary": union_labelled("dataset", statuses),
        **{
            f"missing_{name}": reconciliation.missing_records(counts[name])
            for name in counts
        },
    }
    return publish_tables(report, output)["summary"]


def price_feature_drift(prices: DataFrame, zone: RawZone) -> DataFrame:
    """Measure feature drift between the stored prices and those not yet loaded."""
    stored_prices = clean_prices(prices)
    reference_features = filter_complete_rows(add_features(stored_prices.rows))
    return feature_drift(
        reference_features, build_pending_features(stored_prices, zone), FEATURES
    )


def build_pending_features(stored_prices: CleanPrices, zone: RawZone) -> DataFrame:
    """Build features for the hours the next load would add, using the existing price cap.

    As in a real load, raw records for the last stored hour replace that hour. Lag features use the
    stored prices, but only the latest few rows per item are shuffled.
    """
    time_col = F.col(PRICES.time_column)
    columns = [*PRICE_KEY, *PRICE_VALUES]
    last_hour = stored_prices.rows.agg(F.max(time_col)).first()[0]
    boundary = timestamp(last_hour or datetime.min)
    records = docs.records(spread(zone.documents(last_hour)), zone.dataset)
    incoming = first_prices(records.where(time_col >= boundary)).select(*columns)
    incoming = incoming.withColumn(
        "average_price", capped(F.col("average_price"), stored_prices.cap)
    )
    incoming = materialize(incoming, "landed-prices")

    replaces_last_hour = not incoming.where(time_col == boundary).isEmpty()
    history = (
        stored_prices.rows.where(time_col < boundary)
        if replaces_last_hour
        else stored_prices.rows
    )
    recent = top_per_key(history, ["type_id"], [time_col.desc()], len(LAGS)).select(
        *columns
    )
    return filter_complete_rows(add_features(recent.union(incoming))).where(
        time_col > boundary
    )


def _compare_record_counts(zone: RawZone, table: DataFrame) -> DataFrame:
    dataset, files = zone.dataset, zone.files()
    raw = docs.records(spread(zone.read(files)), dataset, dataset.core_fields)
    raw_hours = materialize(files.select("capture_hour").distinct(), "raw-hours")
    inputs = (
        df.withColumn("capture_hour", F.col(dataset.time_column)) for df in (raw, table)
    )
    counts = reconciliation.tally(*inputs, raw_hours, AUDITED_COLUMNS[dataset.name])
    return materialize(counts, "tally")
