"""Storing intermediate tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from martsmith.llm.tables import DROP_SHUFFLES, stored


def _shuffle_files(spark) -> int:
    """Shuffle files on the disks of this session, which runs in one process."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(folders.apply(k).getName().startswith("shuffle_") for k in range(folders.size()))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(DROP_SHUFFLES, None)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(100):  # Spark deletes them in the background
        if _shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert _shuffle_files(spark) <= before
    assert spark.conf.get(DROP_SHUFFLES, None) == setting
    assert rows.count() == 7
