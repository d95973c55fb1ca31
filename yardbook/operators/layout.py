"""Lots laid out for key lookups: split by species, range-clustered by key.

Parquet keeps min and max values per file and row group.  When a copy of the
lots is range-partitioned and sorted by canonical (sale, lot) keys, each file
covers a narrow key range, so a lookup by key reads only the files whose range
can hold it; the species folders prune whole directories.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions import canon
from yardbook.sources.tables import LOT_COLUMNS

KEY_COLUMNS = ["sale_key", "lot_key"]


def write_clustered_lots(lots: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``lots`` under ``path`` split by species, ordered by canonical keys within files.

    The canonical keys are stored as two extra columns so that lookups compare
    bare columns, which Parquet filter pushdown needs.  A row's place in the input is
    the last range key, so that many copies of one lot spread over several files.
    """
    n = files or int(lots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = lots.select(*LOT_COLUMNS).withColumns(
        {"sale_key": canon("sale_id"), "lot_key": canon("lot_number"), "_place": F.monotonically_increasing_id()}
    )
    (
        keyed.repartitionByRange(n, "species", *KEY_COLUMNS, "_place")
        .sortWithinPartitions("species", *KEY_COLUMNS)
        .drop("_place")
        .write.mode("overwrite")
        .partitionBy("species")
        .parquet(path)
    )


def read_clustered_lots(spark: SparkSession, path: str) -> DataFrame:
    """The clustered copy with the lots columns as stored."""
    return spark.read.parquet(path).select(*LOT_COLUMNS)


def lookup_clustered(spark: SparkSession, path: str, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Lots rows of the clustered copy matching any (sale, lot) pair, case and spaces ignored.

    The predicate is on the stored key columns, so it is pushed to the scan and
    files whose key range cannot match are skipped.
    """
    cond = F.lit(False)
    for sale, lot in pairs:
        cond = cond | ((F.col("sale_key") == sale.strip().upper()) & (F.col("lot_key") == lot.strip().upper()))
    return spark.read.parquet(path).where(cond).select(*LOT_COLUMNS)
