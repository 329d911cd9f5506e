"""Expose a raw zone as a SQL table with one row per record and one column per field.

A refresh ingests unprocessed files, validates them with the same rules as a load, and logs its
changes. The log is the catalog's source of truth: any session can rebuild the table from it.

An hourly partition points at its raw folder as long as Spark's JSON reader returns exactly the
records a load would. Hours with a corrupt, hidden or wrapped file, and hours stored in an archive,
point at a cleaned copy instead. Nothing is ever dropped or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidebook.functions import bodies, paths
from tidebook.functions.times import timestamp, utc_now
from tidebook.operators.documents import parse_document_records, profile_files
from tidebook.schemas import HOUR_PARTITION_COLUMNS
from tidebook.sources import storage
from tidebook.sources.json_table import JsonTable, assign_column_names
from tidebook.sources.raw_zone import RawTree, RawZone
from tidebook.sources.tables import write_parquet

log = logging.getLogger(__name__)

LOG_SCHEMA = """
    refresh_no int, refresh_at timestamp_ntz, new_files bigint, rejected_files bigint,
    added_partitions bigint, updated_partitions bigint,
    added_fields array<struct<field string, column string>>, field_count bigint,
    record_count bigint, vanished_hours array<timestamp_ntz>, folder string,
    partitions array<struct<hour timestamp_ntz, location string, records bigint, in_place boolean>>
"""

_FILES_SCHEMA = (
    "file_path string, capture_hour timestamp_ntz, rejected boolean, records bigint"
)


class Partition(NamedTuple):
    location: str
    records: int
    in_place: bool


@dataclass
class _RefreshHistory:
    """Catalog state replayed from the log. Its size is bounded by the date range and schema."""

    entries: list[Row]
    columns: dict[str, str] = field(default_factory=dict)
    partitions: dict[datetime, Partition] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for entry in self.entries:
            self.columns.update(map(tuple, entry.added_fields))
            self.partitions |= {
                hour: Partition(*rest) for hour, *rest in entry.partitions
            }


@dataclass(frozen=True)
class RawCatalog:
    """A raw zone's catalog ``table``, with its log, ledger and cleaned copies at ``location``."""

    zone: RawZone
    table: str
    location: str

    def refresh(self, at: datetime | None = None) -> Row | None:
        """Ingest new files that landed before ``at`` (default: all) and return the new log entry.

        Nothing is logged if there are no such files or ``at`` is not after the last refresh. Output
        is staged in a new folder and committed by publishing the log entry, so an interrupted
        refresh is safe to retry, and if two refreshes run concurrently, one fails.
        """
        history = self._history()
        is_stale = at and history.entries and at <= history.entries[-1].refresh_at
        is_committed = not is_stale and self._take_new_files(history, at)
        history = self._history() if is_committed else history
        self._register(history)
        return history.entries[-1] if is_committed else None

    def catch_up(self, until: datetime | None = None) -> None:
        """Run the scheduled refreshes up to ``until`` that have pending files, oldest first."""
        pending_df = self.zone.files().join(self.files(), "file_path", "left_anti")
        schedule = (
            pending_df.select(next_refresh(F.col("landed_at")))
            .distinct()
            .dropna()
            .collect()
        )
        for at in sorted(at for (at,) in schedule if until is None or at <= until):
            self.refresh(at)
        self.register()

    def register(self) -> None:
        """Register the table in this session as of the last refresh, reading only the log."""
        self._register(self._history())

    def log(self) -> DataFrame:
        """Return one row per refresh that ingested files, with schema ``LOG_SCHEMA``."""
        log_dirs = storage.get_paths_if_present(
            self.zone.spark, storage.join(self.location, "log")
        )
        return self.zone.spark.read.load(log_dirs, "json", LOG_SCHEMA, mode="FAILFAST")

    def files(self) -> DataFrame:
        """Return the ledger: each processed file's ``rejected`` flag and ``records`` count."""
        return self._files(self._history())

    def _history(self) -> _RefreshHistory:
        return _RefreshHistory(
            sorted(self.log().collect(), key=lambda entry: entry.refresh_no)
        )

    def _files(self, history: _RefreshHistory) -> DataFrame:
        ledger_paths = [
            storage.join(entry.folder, "files") for entry in history.entries
        ]
        return self.zone.spark.read.schema(_FILES_SCHEMA).parquet(*ledger_paths)

    def _register(self, history: _RefreshHistory) -> None:
        spark = self.zone.spark
        table = JsonTable(self.zone.spark, self.table)
        if (version := table.version()) < len(history.entries):
            changed_partitions = _RefreshHistory(
                history.entries[max(version, 0) :]
            ).partitions
            root = (
                self.zone.location if isinstance(self.zone, RawTree) else self.location
            )
            table.update(
                len(history.entries),
                storage.qualify_path(spark, root),
                dict.fromkeys([*self.zone.dataset.fields, *history.columns.values()]),
                {
                    hour: partition.location
                    for hour, partition in changed_partitions.items()
                },
            )

    def _take_new_files(self, history: _RefreshHistory, at: datetime | None) -> bool:
        spark = self.zone.spark
        version = len(history.entries) + 1
        attempt_dir = storage.join(
            self.location, f"refresh-{version:06d}-{uuid.uuid4().hex[:8]}"
        )
        refresh = _Refresh(self.zone, history, self._files(history), at)
        for hour in refresh.vanished_hours:
            log.warning(
                "The raw folder of %s has vanished; %s keeps the hour", hour, self.table
            )
        if not refresh.has_new_files:
            return False
        entry = {"refresh_no": version, "refresh_at": at or utc_now()}
        entry |= refresh.run(storage.qualify_path(spark, attempt_dir))
        text = json.dumps(entry, default=datetime.isoformat)
        storage.write_text(
            spark, storage.join(self.location, "log", f"{version:06d}.json"), text
        )
        return True


def next_refresh(time: Column) -> Column:
    """Return the next refresh: the first midnight after ``time`` starting an odd day of month."""
    next_day = F.date_add(time.cast("date"), 1)
    return F.date_add(next_day, 1 - F.day(next_day) % 2).cast("timestamp_ntz")


class _Refresh:
    """A single catalog refresh, based entirely on one file listing of the raw zone."""

    def __init__(
        self,
        zone: RawZone,
        history: _RefreshHistory,
        taken: DataFrame,
        at: datetime | None,
    ) -> None:
        self._zone, self._history = zone, history
        is_due = F.col("landed_at") < timestamp(at) if at else F.lit(True)
        state = F.col("state")
        folder = paths.parent_folder(F.col("file_path"))
        self._files = (
            zone.files()
            .join(
                taken.select("file_path", F.lit("taken").alias("state")),
                "file_path",
                "left",
            )
            .withColumn(
                "state", F.coalesce(state, F.when(is_due, "new"), F.lit("waiting"))
            )
        )
        hourly_stats_df = self._files.groupBy("capture_hour").agg(
            F.min(F.when(state == "new", F.col("landed_at"))).alias("first_landed"),
            *(
                F.count_if(state == name).alias(name)
                for name in ("taken", "new", "waiting")
            ),
            F.when(F.min(folder) == F.max(folder), F.min(folder)).alias("only_folder"),
        )
        self._listed = {row.capture_hour: row for row in hourly_stats_df.collect()}
        self.has_new_files = any(row.new for row in self._listed.values())
        self.vanished_hours = sorted(history.partitions.keys() - self._listed.keys())
        # Bound landed_at so an archive scan can skip file bodies belonging to other refreshes.
        start = min(
            filter(None, (row.first_landed for row in self._listed.values())),
            default=None,
        )
        is_recent = F.isnull("landed_at") | (F.col("landed_at") >= timestamp(start))
        self._new = self._files.where((state == "new") & is_due & is_recent)

    def run(self, folder: str) -> dict:
        """Write the new files' ledger and cleaned copies to ``folder``; return a change summary."""
        zone = self._zone
        existing = self._history.partitions
        profiles_df = profile_files(zone.read(self._new), zone.dataset)
        profiles_df = write_parquet(profiles_df, storage.join(folder, "files"))
        added = self._new_columns(profiles_df)
        columns = self._history.columns | added
        renames = {name: column for name, column in columns.items() if name != column}
        has_no_renames = ~F.arrays_overlap("fields", F.map_keys(_constant_map(renames)))
        hourly_stats_df = profiles_df.groupBy("capture_hour").agg(
            F.count("*").alias("files"),
            F.count_if("rejected").alias("rejected"),
            F.sum("records").alias("records"),
            F.every(F.col("plain") & has_no_renames).alias("plain"),
        )
        deltas = {row.capture_hour: row for row in hourly_stats_df.collect()}

        copy_dir = storage.join(folder, "records")
        changed = {
            hour: partition
            for hour in sorted(filter(None, self._listed))
            if (partition := self._partition(hour, deltas.get(hour), copy_dir))
            != existing.get(hour)
        }
        self._copy(
            [hour for hour in changed if not changed[hour].in_place], renames, copy_dir
        )
        appended_hours = {hour for hour, delta in deltas.items() if delta.records}
        return {
            "new_files": sum(delta.files for delta in deltas.values()),
            "rejected_files": sum(delta.rejected for delta in deltas.values()),
            "added_partitions": len(appended_hours - existing.keys()),
            "updated_partitions": len(appended_hours & existing.keys()),
            "added_fields": [
                {"field": name, "column": column} for name, column in added.items()
            ],
            "field_count": len(columns),
            "record_count": sum(
                partition.records for partition in (existing | changed).values()
            ),
            "vanished_hours": self.vanished_hours,
            "folder": folder,
            "partitions": [
                {"hour": hour, **changed[hour]._asdict()} for hour in changed
            ],
        }

    def _new_columns(self, profiles_df: DataFrame) -> dict[str, str]:
        """Map new fields to column names, in code point order. Declared fields keep their names."""
        existing = self._history.columns
        declared = self._zone.dataset.fields
        fields = (
            profiles_df.select(F.explode("fields"))
            .distinct()
            .toArrow()
            .column(0)
            .to_pylist()
        )
        new_fields = sorted(set(fields) - existing.keys())
        undeclared = [name for name in new_fields if name not in declared]
        column_names = assign_column_names(undeclared, [*declared, *existing.values()])
        return {name: column_names.get(name, name) for name in new_fields}

    def _partition(
        self, hour: datetime, delta: Row | None, copy_dir: str
    ) -> Partition | None:
        """Return the hour's partition after this refresh, or None if it has no records."""
        listing = self._listed[hour]
        existing = self._history.partitions.get(hour)
        row_count = (existing.records if existing else 0) + (
            delta.records if delta else 0
        )
        if not row_count or (
            existing and not existing.in_place and row_count == existing.records
        ):
            return existing
        was_plain = existing.in_place if existing else not listing.taken
        is_plain = was_plain and not listing.waiting and (delta is None or delta.plain)
        if is_plain and listing.only_folder and isinstance(self._zone, RawTree):
            return Partition(unquote(listing.only_folder), row_count, True)
        return Partition(
            storage.join(copy_dir, paths.format_hour_folder(hour)), row_count, False
        )

    def _copy(
        self, hours: Collection[datetime], renames: Mapping[str, str], copy_dir: str
    ) -> None:
        """Write all records for ``hours`` as JSON Lines, renaming fields to their column names."""
        if not hours:
            return
        zone, hour_col = self._zone, F.col("capture_hour")
        existing = {
            hour: part for hour in hours if (part := self._history.partitions.get(hour))
        }
        files_df = self._new.where(_is_in_hours(hour_col, hours))
        if in_place_hours := [hour for hour, part in existing.items() if part.in_place]:
            files_df = files_df.union(
                self._files.where("state = 'taken'").where(
                    _is_in_hours(hour_col, in_place_hours)
                )
            )

        record = F.col("record")
        if renames:
            rename_map = _constant_map(renames)
            non_null = F.map_filter(record, lambda _, value: value.isNotNull())
            record = F.transform_keys(
                non_null, lambda key, _: F.coalesce(rename_map[key], key)
            )
        parsed = parse_document_records(zone.dataset, bodies.ALL_FIELDS)
        records_df = zone.by_hour(zone.read(files_df)).select(
            hour_col, F.explode(parsed).alias("record")
        )
        copied_df = zone.spark.read.text(
            [p.location for p in existing.values() if not p.in_place]
        )
        (
            records_df.select(hour_col, F.to_json(record).alias("value"))
            .union(
                copied_df.select(
                    paths.hour_of_file(F.col("_metadata.file_path")), "value"
                )
            )
            .withColumns(paths.hour_partition(hour_col))
            .drop(hour_col)
            .write.partitionBy(*HOUR_PARTITION_COLUMNS)
            .text(copy_dir, compression="snappy")
        )


def _is_in_hours(hour_col: Column, hours: Collection[datetime]) -> Column:
    return hour_col.cast("string").isin([str(hour) for hour in hours])


def _constant_map(entries: Mapping[str, str]) -> Column:
    """Build a map column from a single JSON literal, regardless of the number of entries."""
    return F.from_json(F.lit(json.dumps(entries)), bodies.ALL_FIELDS)
