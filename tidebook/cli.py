"""Command-line entry points for the jobs. A location is any path or URI that Spark can use."""

from __future__ import annotations

import argparse
import dataclasses
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.times import timestamp, utc_now
from tidebook.guards import InputError
from tidebook.model.boosting import COMPACT, BoostingSettings
from tidebook.model.metrics import MIN_R2
from tidebook.operators.documents import folder_listing
from tidebook.operators.filters import PriceBand
from tidebook.plans import (
    catalog,
    cycle,
    forecasting,
    ingestion,
    loading,
    monitoring,
    order_tables,
    promotion,
    reports,
    scoring,
    training,
)
from tidebook.plans.raw_catalog import RawCatalog
from tidebook.queries import all_queries
from tidebook.schemas import DATASETS, ORDERS, PRICE_KEY, PRICES, Dataset
from tidebook.session import build_session
from tidebook.sources.feeds import Feed, LiveFeed, RecordedFeed
from tidebook.sources.files import publish_tables, read_export
from tidebook.sources.hourly import HourlyTable
from tidebook.sources.keyed import KeyedTable
from tidebook.sources.lake import Lake
from tidebook.sources.raw_zone import RawArchive, open_raw_zone
from tidebook.sources.tables import read_processed, stream_parquet, write_parquet
from tidebook.streaming import files, orders, prices
from tidebook.workspace import release_scratch

log = logging.getLogger(__name__)

Args = argparse.Namespace
Job = Callable[[SparkSession, Args], DataFrame | None]

LOCATION_HELP = {
    "feed": "base URL of the market service, or a folder with a recording of it",
    "hubs": "table of trade hubs (.parquet, .csv or .json)",
    "raw": "raw tree, or a raw archive ending in .parquet",
    "raw-prices": "raw tree or archive of the prices",
    "raw-orders": "raw tree or archive of the orders",
    "reports": "folder for the tables of failed calls and pages",
    "lake": "root of the standard folder layout",
    "prices": "processed price table",
    "orders": "processed order table",
    "history": "Parquet table of rows that were processed elsewhere",
    "source": "Parquet folder to which rows are only ever added",
    "checkpoint": "where the job remembers how far it has come",
    "quarantine": "table for the files that cannot be loaded",
    "log": "folder for the catalog's log, its ledger of files and its cleaned hours",
    "features": "stored feature table",
    "tables": "folder with the market tables",
    "data": "folder with the prepared CSV sets and their encoder",
    "model": "folder of a saved model",
    "output": "where to write the result",
}


def collect_prices(spark: SparkSession, args: Args) -> None:
    """Land the price feed's answers in the raw zone."""
    ingestion.collect_prices(spark, _create_feed(spark, args), args.raw, args.reports)


def collect_orders(spark: SparkSession, args: Args) -> None:
    """Land the open orders of the hub regions, or of one named region, in the raw zone."""
    feed = _create_feed(spark, args)
    defaults = _read_hub_regions(spark, args)
    asked = ingestion.Region(args.region_name, args.region_id)
    region = asked if any(part is not None for part in asked) else None
    ingestion.collect_orders(spark, feed, defaults, args.raw, args.reports, region)


def run_cycle(spark: SparkSession, args: Args) -> DataFrame:
    """Collect both feeds, load both tables and reconcile the counts."""
    return cycle.run_cycle(
        spark,
        _create_feed(spark, args),
        _read_hub_regions(spark, args),
        Lake(args.lake),
    )


def load(spark: SparkSession, args: Args) -> None:
    """Load raw files into an hourly table, from the checkpoint on or in full."""
    loader = _create_loader(spark, args, _dataset_from_args(args))
    if args.full:
        loader.refresh()
    else:
        loader.resume()


def adopt(spark: SparkSession, args: Args) -> None:
    """Start an hourly table from rows processed elsewhere, and resume loading after them."""
    dataset = _dataset_from_args(args)
    loader = _create_loader(spark, args, dataset)
    loader.adopt(read_processed(spark, args.history, dataset))
    loader.resume()


def load_stream(spark: SparkSession, args: Args) -> None:
    """Load every raw file that has landed since the last run, late ones too."""
    dataset = _dataset_from_args(args)
    zone = open_raw_zone(spark, args.raw, dataset)
    table = HourlyTable(spark, args.output, dataset)
    files.load_new_files(zone, table, args.quarantine, args.checkpoint)


def backfill(spark: SparkSession, args: Args) -> None:
    """Insert prices from late files of hours before the checkpoint."""
    loading.backfill_prices(_create_loader(spark, args, PRICES), args.since)


def refresh_features(spark: SparkSession, args: Args) -> None:
    """Load new price files and bring the stored model features up to date."""
    features = KeyedTable(spark, args.features, PRICE_KEY)
    loading.refresh_features(_create_loader(spark, args, PRICES), features)


def merge_orders(spark: SparkSession, args: Args) -> None:
    """Merge raw order files into the table of each order's last known state."""
    latest_orders = KeyedTable(spark, args.output, ["order_id"])
    loading.upsert_order_files(
        open_raw_zone(spark, args.raw, ORDERS), latest_orders, args.since
    )


def merge_versions(spark: SparkSession, args: Args) -> None:
    """Merge processed orders or raw order files into the history of each order's states."""
    if args.orders:
        sightings = read_processed(spark, args.orders, ORDERS)
        if args.since:
            sightings = sightings.where(
                sightings[ORDERS.time_column] >= timestamp(args.since)
            )
    else:
        sightings = loading.read_raw_observations(
            open_raw_zone(spark, args.raw, ORDERS), args.since
        )
    order_tables.merge_versions(
        sightings, order_tables.open_version_history(spark, args.output)
    )


def daily_trades(spark: SparkSession, args: Args) -> DataFrame:
    """Estimate the trades of each day, region and item, and store them as a daily table."""
    rows = read_processed(spark, args.orders, ORDERS)
    return order_tables.store_daily_trades(rows, args.output, args.since)


def audit(spark: SparkSession, args: Args) -> DataFrame:
    """Report the raw records that the processed tables lack, changing neither."""
    places = [
        (PRICES, args.raw_prices, args.prices),
        (ORDERS, args.raw_orders, args.orders),
    ]
    pairs = [
        (
            open_raw_zone(spark, raw, _apply_file_naming(dataset, args)),
            read_processed(spark, table, dataset),
        )
        for dataset, raw, table in places
    ]
    return monitoring.audit_tables(pairs, args.output)


def drift(spark: SparkSession, args: Args) -> DataFrame:
    """Report how far the features of prices not yet loaded have moved from the stored ones."""
    stored = read_processed(spark, args.prices, PRICES)
    report = monitoring.price_feature_drift(
        stored, open_raw_zone(spark, args.raw, PRICES)
    )
    return write_parquet(report, args.output)


def list_files(spark: SparkSession, args: Args) -> DataFrame:
    """Store the manifest of a raw zone, and show the size of its hour folders."""
    listed = open_raw_zone(spark, args.raw, DATASETS[args.dataset]).files().drop("body")
    return folder_listing(write_parquet(listed, args.output)).orderBy(
        "folder", ascending=False
    )


def unpack(spark: SparkSession, args: Args) -> None:
    """Restore the files of a raw archive as a new tree."""
    count = RawArchive(spark, args.raw, DATASETS[args.dataset]).unpack(args.output)
    log.info("Restored %d files in %s", count, args.output)


def crawl(spark: SparkSession, args: Args) -> DataFrame:
    """Refresh the catalog table of a raw zone, such as raw_prices, and log what has changed."""
    zone = open_raw_zone(spark, args.raw, DATASETS[args.dataset])
    raw_catalog = RawCatalog(zone, f"raw_{args.dataset}", args.log)
    if args.scheduled:
        raw_catalog.catch_up(args.at or utc_now())
    else:
        raw_catalog.refresh(args.at)
    if args.statement:
        return spark.sql(args.statement)
    return (
        raw_catalog.log()
        .drop("folder", "partitions")
        .orderBy("refresh_no", ascending=False)
    )


def sql(spark: SparkSession, args: Args) -> DataFrame:
    """Run a statement over the market tables and save its result as CSV."""
    catalog.register_market_tables(spark, args.tables)
    return catalog.export_sql(spark, args.statement, args.output)


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run one of the ready-made queries over a data folder and save its result as Parquet."""
    return write_parquet(all_queries()[args.name](spark, args.tables), args.output)


def explore_prices(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the exploration of the price table."""
    report = reports.explore_prices(read_processed(spark, args.prices, PRICES))
    return publish_tables(report, args.output)["summary"]


def explore_item(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the order book report of one item."""
    tables = read_processed(spark, args.orders, ORDERS), read_export(spark, args.hubs)
    report = reports.explore_item_orders(*tables, args.item, PriceBand(*args.band))
    return publish_tables(report, args.output)["summary"]


def dashboard(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the dashboard's tables for some items, or for all."""
    tables = read_processed(spark, args.prices, PRICES), read_processed(
        spark, args.orders, ORDERS
    )
    return publish_tables(reports.dashboard(*tables, args.items), args.output)[
        "summary"
    ]


def prepare(spark: SparkSession, args: Args) -> None:
    """Write the train, validation and test sets and their encoder."""
    if args.causal:
        forecasting.prepare_causal_data(spark, args.prices).save(args.output)
    else:
        training.prepare_data(spark, args.prices, args.output, args.seed)


def prepare_books(spark: SparkSession, args: Args) -> DataFrame:
    """Write a training table of earlier prices and of the order book before each capture."""
    return forecasting.prepare_book_data(spark, args.prices, args.orders, args.output)


def train(spark: SparkSession, args: Args) -> None:
    """Train the price model on prepared sets."""
    training.train_model(spark, args.data, args.output, _settings_from_args(args))


def learning_curve(spark: SparkSession, args: Args) -> DataFrame:
    """Save a trained model's train and validation error after every round, and show the best."""
    return write_parquet(training.learning_curve(spark, args.model), args.output).where(
        "is_best"
    )


def evaluate(spark: SparkSession, args: Args) -> None:
    """Score the test set with a saved model and write the JSON report."""
    training.evaluate_model(spark, args.model, args.data, args.output)


def promote(spark: SparkSession, args: Args) -> DataFrame:
    """Prepare, train and evaluate, and register the model if it passes the gate."""
    return promotion.train_and_promote(
        spark,
        args.prices,
        args.output,
        _settings_from_args(args),
        args.min_r2,
        args.run_id,
    )


def score(spark: SparkSession, args: Args) -> DataFrame:
    """Score every item's newest capture with a saved model."""
    return scoring.score_latest(spark, args.prices, args.model, args.output)


def train_forecaster(spark: SparkSession, args: Args) -> None:
    """Train on earlier prices only, and test on later captures beside the baseline."""
    data = forecasting.prepare_causal_data(spark, args.prices)
    forecasting.train_forecaster(data, args.output, _settings_from_args(args))


def forecast(spark: SparkSession, args: Args) -> DataFrame:
    """Forecast every item's next price with a saved forecaster."""
    return scoring.forecast_next(spark, args.prices, args.model, args.output)


def backtest(spark: SparkSession, args: Args) -> DataFrame:
    """Replay retraining every five days over the whole history."""
    return forecasting.backtest(spark, args.prices, settings=_settings_from_args(args))


TRACKERS = {
    "first-prices": prices.track_first_prices,
    "mean-price": prices.track_mean_price,
    "features": prices.track_features,
    "sightings": orders.track_sightings,
}


def track(spark: SparkSession, args: Args) -> DataFrame:
    """Bring a stored summary up to date with the rows that have arrived."""
    return TRACKERS[args.summary](
        stream_parquet(spark, args.source), args.output, args.checkpoint
    )


def track_ranges(spark: SparkSession, args: Args) -> DataFrame:
    """Bring the hubs' daily price ranges up to date with the orders that have arrived."""
    rows = stream_parquet(spark, args.source)
    hubs = read_export(spark, args.hubs)
    return orders.track_daily_ranges(rows, hubs, args.output, args.checkpoint)


def track_scores(spark: SparkSession, args: Args) -> DataFrame:
    """Bring each item's score up to date with the prices that have arrived."""
    rows = stream_parquet(spark, args.source)
    return prices.track_scores(rows, args.model, args.output, args.checkpoint)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Job, *locations: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=LOCATION_HELP[location]
            )
        return options

    command(collect_prices, "feed", "raw", "reports")
    options = command(collect_orders, "feed", "hubs", "raw", "reports")
    options.add_argument("--region-name")
    options.add_argument("--region-id", type=int)
    command(run_cycle, "feed", "hubs", "lake")

    load_locations = ("raw", "output", "checkpoint", "quarantine")
    options = command(load, *load_locations)
    _add_dataset_args(options)
    options.add_argument("--full", action="store_true", help="ignore the checkpoint")
    _add_dataset_args(command(load_stream, *load_locations))
    _add_dataset_args(command(adopt, "history", *load_locations))
    _add_since_arg(command(backfill, *load_locations))
    command(refresh_features, *load_locations, "features")
    _add_since_arg(command(merge_orders, "raw", "output"))
    options = command(merge_versions, "output")
    source = options.add_mutually_exclusive_group(required=True)
    for location in ("orders", "raw"):
        source.add_argument(f"--{location}", help=LOCATION_HELP[location])
    _add_since_arg(options)
    command(daily_trades, "orders", "output").add_argument(
        "--since",
        type=date.fromisoformat,
        help="keep the stored days before this, as 2026-01-31",
    )
    _add_file_naming_arg(
        command(audit, "raw-prices", "raw-orders", "prices", "orders", "output")
    )
    command(drift, "prices", "raw", "output")

    for job in (list_files, unpack):
        command(job, "raw", "output").add_argument("dataset", choices=DATASETS)
    options = command(crawl, "raw", "log")
    options.add_argument("dataset", choices=DATASETS)
    options.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="take only files that landed before this UTC time",
    )
    options.add_argument(
        "--scheduled",
        action="store_true",
        help="run the refreshes due at 00:00 on odd days",
    )
    options.add_argument("--statement", help="SQL to run on the table afterwards")
    command(sql, "tables", "output").add_argument("statement")
    options = command(query, "tables", "output")
    names = options.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, function in all_queries().items():
        names.add_parser(
            name, help=function.__doc__.partition("\n")[0].replace("%", "%%")
        )
    command(explore_prices, "prices", "output")
    options = command(explore_item, "orders", "hubs", "output")
    options.add_argument("item", type=int)
    options.add_argument(
        "--band", nargs=2, type=float, default=PriceBand(), metavar="PRICE"
    )
    command(dashboard, "prices", "orders", "output").add_argument(
        "items", nargs="*", type=int
    )

    options = command(prepare, "prices", "output")
    options.add_argument(
        "--causal", action="store_true", help="use earlier prices only"
    )
    options.add_argument("--seed", type=int, default=BoostingSettings.seed)
    command(prepare_books, "prices", "orders", "output")
    _add_settings_args(command(train, "data", "output"), BoostingSettings())
    command(learning_curve, "model", "output")
    command(evaluate, "model", "data", "output")
    options = command(promote, "prices", "output")
    options.add_argument("--min-r2", type=float, default=MIN_R2)
    options.add_argument("--run-id", help="name the run, or continue one that stopped")
    _add_settings_args(options, BoostingSettings())
    command(score, "prices", "model", "output")
    _add_settings_args(command(train_forecaster, "prices", "output"), COMPACT)
    command(forecast, "prices", "model", "output")
    _add_settings_args(command(backtest, "prices"), COMPACT)

    stream_locations = ("source", "output", "checkpoint")
    command(track, *stream_locations).add_argument("summary", choices=TRACKERS)
    command(track_ranges, *stream_locations, "hubs")
    command(track_scores, *stream_locations, "model")
    return parser


def run(spark: SparkSession, args: Args) -> int:
    """Run the parsed job, show the start of its result, and return the exit status."""
    try:
        result = args.job(spark, args)
    except (InputError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    spark = build_session()
    try:
        return run(spark, args)
    finally:
        release_scratch(spark)


def _create_feed(spark: SparkSession, args: Args) -> Feed:
    is_url = args.feed.startswith(("http://", "https://"))
    return LiveFeed(spark, args.feed) if is_url else RecordedFeed(spark, args.feed)


def _read_hub_regions(spark: SparkSession, args: Args) -> list[int]:
    return ingestion.hub_regions(read_export(spark, args.hubs))


def _create_loader(spark: SparkSession, args: Args, dataset: Dataset) -> loading.Loader:
    locations = args.raw, args.output, args.checkpoint, args.quarantine
    return loading.Loader.between(spark, dataset, *locations)


def _add_dataset_args(options: argparse.ArgumentParser) -> None:
    options.add_argument("dataset", choices=DATASETS)
    _add_file_naming_arg(options)


def _add_file_naming_arg(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--unnumbered-files",
        action="store_true",
        help="also take the region from order files that are named without a part number",
    )


def _dataset_from_args(args: Args) -> Dataset:
    return _apply_file_naming(DATASETS[args.dataset], args)


def _apply_file_naming(dataset: Dataset, args: Args) -> Dataset:
    return dataclasses.replace(dataset, unnumbered_files=args.unnumbered_files)


def _add_since_arg(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="skip raw hours before this, as 2026-01-31T12",
    )


def _add_settings_args(
    options: argparse.ArgumentParser, defaults: BoostingSettings
) -> None:
    for name, value in dataclasses.asdict(defaults).items():
        flag = "--" + name.replace("_", "-")
        options.add_argument(
            flag, type=type(value), default=value, help="default: %(default)s"
        )


def _settings_from_args(args: Args) -> BoostingSettings:
    names = (field.name for field in dataclasses.fields(BoostingSettings))
    return BoostingSettings(**{name: getattr(args, name) for name in names})
