"""Tables kept current from a stream of price rows, which may come repeated and in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.model.boosting import PriceModel
from tidebook.operators import features
from tidebook.operators.cleaning import PRICE_PRECEDENCE, clean_prices, first_prices
from tidebook.operators.price_analysis import mean_price_by_capture
from tidebook.plans.scoring import SCORE_COLUMNS
from tidebook.schemas import PRICE_KEY
from tidebook.sources.keyed import KeyedTable
from tidebook.streaming.sinks import upsert_stream


def track_first_prices(prices: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Keep one row per item and capture: the first loaded, even if it arrives last."""

    def changes(batch: DataFrame, table: KeyedTable) -> DataFrame:
        return table.combined_with(first_prices(batch), first_prices)

    table = KeyedTable(prices.sparkSession, output, ["processed_timestamp", "type_id"])
    upsert_stream(_select_required_columns(prices), table, checkpoint, changes)
    return table.read()


def track_mean_price(prices: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Keep each capture's mean price and its counts of present and missing prices."""
    table = KeyedTable(prices.sparkSession, output, ["processed_timestamp"])
    upsert_stream(mean_price_by_capture(prices), table, checkpoint)
    return table.read()


def track_features(prices: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Keep each item's newest price, lags and rolling statistics, from uncapped prices."""
    columns = [*PRICE_KEY, "average_price", *features.HISTORY_FEATURES]

    def changes(batch: DataFrame, table: KeyedTable) -> DataFrame:
        return _compute_updated_features(first_prices(batch), table).select(
            *columns, "recent"
        )

    table = KeyedTable(prices.sparkSession, output, ["type_id"])
    upsert_stream(
        _select_required_columns(prices.drop("adjusted_price")),
        table,
        checkpoint,
        changes,
    )
    return table.read().select(*columns)


def track_scores(
    prices: DataFrame, model: str, output: str, checkpoint: str
) -> DataFrame:
    """Keep each item's newest score from the saved model, its encoder and its price cap."""
    price_model = PriceModel.load(prices.sparkSession, model)

    def changes(batch: DataFrame, table: KeyedTable) -> DataFrame:
        clean = clean_prices(batch, price_model.preparation.cap).rows.drop("was_capped")
        return price_model.score(_compute_updated_features(clean, table)).select(
            *SCORE_COLUMNS, "recent"
        )

    table = KeyedTable(prices.sparkSession, output, ["type_id"])
    upsert_stream(
        _select_required_columns(prices.drop("adjusted_price")),
        table,
        checkpoint,
        changes,
    )
    return table.read().select(*SCORE_COLUMNS)


def _select_required_columns(prices: DataFrame) -> DataFrame:
    """Column pruning does not reach from inside a micro-batch to the source, so it is done here."""
    return prices.select(
        *PRICE_KEY, *(name for name in PRICE_PRECEDENCE if name in prices.columns)
    )


def _compute_updated_features(new_prices: DataFrame, table: KeyedTable) -> DataFrame:
    """Features of the touched items, from their stored five latest rows and the new ones.

    A row that has dropped out of an item's latest five can never return, so nothing older is kept.
    """

    def combine(histories: DataFrame) -> DataFrame:
        rows = histories.select("type_id", F.inline("recent"))
        return features.recent_history(first_prices(rows))

    history = table.combined_with(features.recent_history(new_prices), combine)
    return features.latest_features(history)
