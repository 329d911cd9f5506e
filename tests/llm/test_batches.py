"""Test splitting text rows into size-limited batches."""

import pyarrow as pa

from tidebook import workers
from tidebook.llm.batches import rebatch_by_bytes


def test_rebatches_by_bytes_regardless_of_input_batch_size():
    texts = ["a" * 30] * 20 + [None, "", "b" * 1_000] + ["c" * 30] * 20
    table = pa.table({"text": texts, "number": range(len(texts))})
    for batch_size in (1, 7, 100):
        batches = list(rebatch_by_bytes(table.to_batches(batch_size), max_bytes=120))
        result = pa.Table.from_batches(batches)
        assert result["number"] == table["number"] and result["text"] == table[
            "text"
        ].fill_null("")
        assert all(
            len("".join(batch["text"].to_pylist()[:-1])) < 120 for batch in batches
        )
        assert len(batches) <= 12


def test_prepare_workers_preserves_configured_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, "9m")
    workers.prepare_workers(spark)
    assert spark.conf.get(conf_key) == "9m"
    spark.conf.unset(conf_key)
    workers.prepare_workers(spark)
    assert int(spark.conf.get(conf_key)) == workers.ARROW_BATCH_BYTES
