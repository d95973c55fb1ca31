"""Clean copies of the auction tables: one spelling per id, no row and no key twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardbook.functions import canon
from yardbook.sources.tables import SCHEMAS

# The key of each table that is cleaned.
KEYS = {
    "auction_clients": ["client_id"],
    "registrations": ["day_id", "paddle"],
    "lots": ["sale_id", "lot_number"],
    "lot_results": ["entry_id"],
}
IDS = ["client_id", "sale_id", "lot_number"]
CLEAN, NO_CLIENT, SHARED_KEY = "none", "missing_client", "shared_key"


def judge_rows(table: DataFrame, name: str) -> DataFrame:
    """The table without repeated rows, ids spelled one way, with the ``reason`` to set a row aside (``none`` if clean).

    Registrations that differ only in their time are repeats, of which the earliest stays.  Those
    without a client are set aside.  Of other rows that share a key none is preferred.
    """
    rows = table.withColumns({c: canon(c) for c in IDS if c in table.columns})
    if name == "registrations":
        rows = rows.groupBy("day_id", "paddle", "client_id").agg(F.min("registered_at").alias("registered_at"))
        unusable = F.col("client_id").isNull()
    else:
        rows, unusable = rows.distinct(), F.lit(False)
    keys = [F.col(c).alias(f"key_{c}") for c in KEYS[name]]
    shared = rows.where(~unusable).groupBy(*keys).agg(F.count("*").alias("sharing")).where("sharing > 1")
    same_key = [F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in KEYS[name]]
    reason = F.when(unusable, NO_CLIENT).when(F.col("sharing").isNotNull(), SHARED_KEY).otherwise(CLEAN)
    return rows.join(shared, same_key, "left").select(*SCHEMAS[name].names, reason.alias("reason"))


def write_judged(judged: DataFrame, path: str) -> None:
    """Write clean and set-aside rows in one pass, each reason in a folder of its own."""
    judged.write.mode("overwrite").partitionBy("reason").parquet(path)


def read_judged(spark: SparkSession, path: str, name: str) -> DataFrame:
    """What ``write_judged`` wrote, with each row's ``reason``."""
    columns = T.StructType([*SCHEMAS[name].fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(columns).parquet(path)


def read_clean(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The clean copy of a table, with the table's own columns; reads no row that was set aside."""
    return read_judged(spark, path, name).where(F.col("reason") == CLEAN).drop("reason")
