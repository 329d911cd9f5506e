"""Track files with invalid documents while a load writes its valid records.

A Spark job has one output, but a load has two: the table and the quarantine. Reading and parsing
every file for each output would double the work. Instead, the write job also records which files
had rejected documents, and only those are re-read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Hash bits used to bucket file paths. Bounds the observation size regardless of how many files fail.
SLOT_BITS = 20

# Limits the false positive rate to 1 in 2**_SPARE_BITS, until the bitmap is capped by SLOT_BITS.
_SPARE_BITS = 7


class SuspectFiles:
    """Approximate set of files in which a job rejected a document. May include false positives.

    Hash buckets are collected as a set, so task retries do not change the result.
    """

    def __init__(self) -> None:
        self._noted = Observation()

    def watch(self, documents: DataFrame, is_rejected: Column) -> DataFrame:
        """Attach the observation. A single action must read all documents in its result stage."""
        buckets = F.collect_set(F.when(is_rejected, _file_hash_bucket(SLOT_BITS)))
        return documents.observe(self._noted, buckets.alias("slots"))

    def among(self, files: DataFrame) -> DataFrame:
        """Filter to rows with a suspect ``file_path``. Blocks until the observed action finishes."""
        buckets = np.array(self._noted.get["slots"], np.int64)
        bits = min(len(buckets).bit_length() + _SPARE_BITS, SLOT_BITS)
        bitmap = np.zeros(1 << bits, bool)
        bitmap[buckets % len(bitmap)] = True
        bucket_flag = F.substr(
            F.lit(bitmap.tobytes()), _file_hash_bucket(bits) + 1, F.lit(1)
        )
        return files.where(bucket_flag == F.lit(b"\x01"))


def _file_hash_bucket(bits: int) -> Column:
    return F.pmod(F.xxhash64("file_path"), F.lit(1 << bits)).cast("int")
