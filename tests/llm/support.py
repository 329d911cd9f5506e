"""Small test corpora and brute-force reference implementations. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import ID, TEXT, data_folder

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": ID,
        "text": TEXT,
        "source": TEXT,
        "lang": TEXT,
        "n_chars": ID,
    },
    "labels": {"doc_id": ID, "toxic": pa.int32(), "quality": pa.int32()},
    "benchmark": {"item_id": ID, "text": TEXT},
    "pages": {"page_id": ID, "url": TEXT},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float64())},
    "rules": {"host": TEXT, "path": TEXT, "verdict": TEXT},
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key count score predicted kept node component label turn words position start length site "
    "host path rule verdict n_lines n_words spans ids block training weight hash1 tile shard "
    "expected_grade _added _added_ _facts with.dot"
).split()


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows in ``TABLE_SCHEMAS`` column order. Missing values are null."""
    columns = TABLE_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def create_table_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names are likely to collide with the operators' columns."""
    return df.withColumns(
        {
            name: F.lit("x")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(create_table_df(spark, "documents", rows))


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def sample_table(name: str, *columns: str, size: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_folder(size)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_words(seed: int, length: int, vocab_size: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows/ids."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\r\f\v", "a"),
        (903, "Said twice, word for word.", "b"),
        (903, "Said twice, word for word.", "b"),
        (904, "One text under this id", "b"),
        (904, "and quite another", "c"),
        (None, "No id at ALL here: Ärger, ΣΑΣ, 東京 🙂\x00", "c"),
        (None, None, None),
        (905, " ".join(random_words(905, 60_000)), "d"),
        (906, "z" * 50_000, "d"),
    ]


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def split_alphanumeric(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the lowest node id in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
