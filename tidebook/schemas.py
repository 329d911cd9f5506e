"""Schemas and keys of the price and order datasets across the feed, raw files and tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

PRICE_KEY = ("type_id", "processed_timestamp")
ORDER_KEY = ("order_id", "snapshot_ts")
HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

# Request keys for the paginated feed: a region's item listing, and one item's orders in a region.
LISTING_KEY = ("run_id", "region_id")
ORDER_BOOK_KEY = ("run_id", "region_id", "type_id")

HTTP_OK = 200
HTTP_NOT_FOUND = 404

ORDER_CORE_FIELDS = (
    "order_id",
    "type_id",
    "system_id",
    "is_buy_order",
    "price",
    "volume_remain",
)
ORDER_SNAPSHOT_COLUMNS = (*ORDER_CORE_FIELDS, "region_id", "snapshot_ts")


@dataclass(frozen=True)
class Dataset:
    """Schema and storage layout of a snapshot dataset.

    Attributes:
        name: Short name, used in directory names and reports.
        table: Name of the processed table in a data directory.
        archive: Name of the raw archive in a data directory.
        time_column: Column of the processed table that holds the snapshot hour.
        fields: Declared record fields and their SQL types.
        added_columns: Columns of the processed table that are not record fields.
        allows_wrapper: Whether a raw file may nest its array under an ``items`` key.
        core_fields: Fields present in every processed table, regardless of which tool wrote it.
        unnumbered_files: Whether the region may be parsed from a file name with no part number.
    """

    name: str
    table: str
    archive: str
    time_column: str
    fields: Mapping[str, str]
    added_columns: Mapping[str, str]
    allows_wrapper: bool
    core_fields: tuple[str, ...]
    unnumbered_files: bool = False

    @property
    def raw_prefix(self) -> str:
        return f"raw/api-data/{self.name}"

    @property
    def columns(self) -> dict[str, str]:
        """Column names and SQL types of the processed table, excluding partition columns."""
        return {**self.fields, self.time_column: "timestamp_ntz", **self.added_columns}


PRICES = Dataset(
    name="prices",
    table="market_prices",
    archive="raw_price_files",
    time_column="processed_timestamp",
    fields={"type_id": "bigint", "average_price": "double", "adjusted_price": "double"},
    added_columns={"source_path": "string", "file_path": "string", "seq": "bigint"},
    allows_wrapper=True,
    core_fields=("type_id", "average_price", "adjusted_price"),
)

ORDERS = Dataset(
    name="orders",
    table="market_orders",
    archive="raw_order_files",
    time_column="snapshot_ts",
    fields={
        "order_id": "bigint",
        "type_id": "bigint",
        "system_id": "bigint",
        "is_buy_order": "boolean",
        "price": "double",
        "volume_remain": "bigint",
        "location_id": "bigint",
        "volume_total": "bigint",
        "duration": "int",
        "issued": "string",
        "min_volume": "bigint",
        "range": "string",
    },
    added_columns={
        "region_id": "bigint",
        "file_path": "string",
        "extra_fields": "map<string,string>",
    },
    allows_wrapper=False,
    core_fields=ORDER_CORE_FIELDS,
)

DATASETS = {dataset.name: dataset for dataset in (PRICES, ORDERS)}
