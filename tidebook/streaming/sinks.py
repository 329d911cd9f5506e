"""Exactly-once streaming upserts into a keyed table.

No job uses a watermark, because late data must never be dropped. Jobs with small state keep it in
Spark's state store. When the state would be as large as the output, the target table serves as the
state: each micro-batch is aggregated and merged with the existing rows for the affected keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from tidebook.sources import storage
from tidebook.sources.keyed import MicroBatch, KeyedTable
from tidebook.workspace import short_lived_scratch


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    compute_updates: Callable[[DataFrame, KeyedTable], DataFrame] | None = None,
) -> None:
    """Process all available data, upserting the result of ``compute_updates`` per micro-batch, then stop.

    Without ``compute_updates``, the stream's updated rows are upserted directly. The table commits
    each batch ID together with its rows, so a batch that is replayed after a failure is skipped.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = MicroBatch(
            storage.read_json(spark, storage.join(checkpoint_path, "metadata"))["id"],
            batch_id,
        )
        target = replace(table, spark=spark)
        if target.has_applied(batch):
            # Stateful operators only commit their state if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_scratch(spark):
                target.upsert(
                    compute_updates(batch_df, target) if compute_updates else batch_df,
                    batch,
                )

    (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
