"""Session settings sized for the tables a job reads, applied only where unset.

Adaptive execution coalesces small shuffle partitions and splits skewed join
partitions at run time; it starts from ``initialPartitionNum`` partitions,
which is sized here from the bytes of the largest table (lots) so that each
starting partition is about ``TARGET_PARTITION_BYTES`` after decompression.
Scans are split just as finely, because a task that looks for copies holds all
different rows of its split.  Settings the user made are never overridden; those
made here follow the tables that a session opens.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from yardbook.sources.tables import AuctionTables, table_path

# Shuffle bytes each starting partition should hold.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Parquet bytes on disk grow about this much once decoded into rows.
EXPANSION = 16

ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def _set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    if key not in spark.conf.getAll:
        spark.conf.set(key, value)


def _set_own(spark: SparkSession, key: str, value: str) -> None:
    """Set ``key`` unless it holds a value that was not set here."""
    own = f"spark.yardbook.sized.{key}"
    settings = spark.conf.getAll
    if key not in settings or settings[key] == settings.get(own):
        spark.conf.set(key, value)
        spark.conf.set(own, value)


def table_bytes(spark: SparkSession, path: str) -> int:
    """Bytes on disk under ``path`` (a file or folder), from file-system metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def size_session(spark: SparkSession, tables_dir: str) -> None:
    """Enable adaptive execution and size the starting shuffle partitions for these tables."""
    for key, value in ADAPTIVE.items():
        _set_if_unset(spark, key, value)
    lots = table_bytes(spark, table_path(tables_dir, "lots"))
    parallelism = spark.sparkContext.defaultParallelism
    partitions = max(parallelism, math.ceil(lots * EXPANSION / TARGET_PARTITION_BYTES))
    _set_own(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    _set_own(spark, "spark.sql.files.maxPartitionBytes", str(2 * TARGET_PARTITION_BYTES // EXPANSION))


def open_tables(spark: SparkSession, tables_dir: str) -> AuctionTables:
    """The auction tables of a folder, with the session sized for them."""
    size_session(spark, tables_dir)
    return AuctionTables(spark, tables_dir)
