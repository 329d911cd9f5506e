"""An hour-partitioned external JSON table in the catalog, with additive schema evolution."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tidebook.schemas import HOUR_PARTITION_COLUMNS

# Names reserved for the partition columns and the JSON reader's corrupt record column.
RESERVED_COLUMNS = (*HOUR_PARTITION_COLUMNS, "_corrupt_record")

_VERSION_PROPERTY = "tidebook.version"


@dataclass(frozen=True)
class JsonTable:
    """A JSON table whose data columns are strings, so type mismatches cannot corrupt a record."""

    spark: SparkSession
    name: str

    def version(self) -> int:
        """Return the version of the last completed :meth:`update`, or -1 if there is none."""
        if not self.spark.catalog.tableExists(self.name):
            return -1
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return int(properties.get(_VERSION_PROPERTY, -1))

    def update(
        self,
        version: int,
        root: str,
        columns: Iterable[str],
        locations: Mapping[datetime, str],
    ) -> None:
        """Create the table or add missing ``columns``, then register the partition ``locations``.

        The version is set last, so an interrupted update can simply be retried.
        """
        sql, columns = self.spark.sql, list(columns)
        if not self.spark.catalog.tableExists(self.name):
            sql(
                f"""CREATE TABLE {self.name} ({_build_string_columns_ddl(columns)}) USING JSON
                    PARTITIONED BY ({", ".join(f"{column} INT" for column in HOUR_PARTITION_COLUMNS)})
                    LOCATION {_quote_literal(root)}"""
            )
        else:
            existing_columns = set(self.spark.table(self.name).columns)
            if missing_columns := [
                name for name in columns if name not in existing_columns
            ]:
                sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({_build_string_columns_ddl(missing_columns)})"
                )

        existing_hours = self.hours()
        for hour in locations.keys() & existing_hours:
            sql(
                f"ALTER TABLE {self.name} {_partition(hour)} SET LOCATION {_quote_literal(locations[hour])}"
            )
        if new_hours := sorted(locations.keys() - existing_hours):
            clauses = (
                f"{_partition(hour)} LOCATION {_quote_literal(locations[hour])}"
                for hour in new_hours
            )
            sql(f"ALTER TABLE {self.name} ADD {' '.join(clauses)}")
        sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')"
        )

    def hours(self) -> set[datetime]:
        return {
            datetime(
                *(
                    int(segment.partition("=")[2])
                    for segment in row.partition.split("/")
                )
            )
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }


def assign_column_names(fields: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map each field to a unique column name, adding a numeric suffix on collision.

    SQL names are case-insensitive, so ``Type_ID`` becomes ``Type_ID_2`` if ``type_id`` exists.
    """

    def fold_case(name: str) -> str:
        return name.upper().lower()

    name_counts = dict.fromkeys(map(fold_case, ["", *RESERVED_COLUMNS, *taken]), 1)
    columns = {}
    for field in fields:
        # "${" triggers Spark SQL variable substitution, even inside quotes.
        column = base_name = field.replace("${", "$_{")
        while fold_case(column) in name_counts:
            name_counts[fold_case(base_name)] += 1
            column = f"{base_name}_{name_counts[fold_case(base_name)]}"
        name_counts[fold_case(column)], columns[field] = 1, column
    return columns


def _partition(hour: datetime) -> str:
    return f"PARTITION ({', '.join(f'{column}={getattr(hour, column)}' for column in HOUR_PARTITION_COLUMNS)})"


def _build_string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join("`" + name.replace("`", "``") + "` STRING" for name in names)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
