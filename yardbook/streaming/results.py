"""Sale-day result entries applied as they are keyed in; the latest entry wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.functions import canon
from yardbook.operators.results import RESULT_COLUMNS, lot_keys, set_results
from yardbook.streaming.common import compact, current, start, use_rocksdb_state

CURRENT_COLUMNS = ["entry_id", "entered_at", *RESULT_COLUMNS]


def start_results_streams(
    entries_stream: DataFrame,
    lots: DataFrame,
    out: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep the current entry per known lot key, and quarantine entries of unknown lots.

    The current entry is the state-store ``max`` of (entered_at, entry_id, ...)
    per key, so an entry arriving after a newer one never replaces it and an
    entry re-sent whole changes nothing.
    """
    spark = entries_stream.sparkSession
    use_rocksdb_state(spark)
    lot_keys(lots).write.mode("overwrite").parquet(f"{out}/lot_keys")
    keys = spark.read.parquet(f"{out}/lot_keys")
    keyed = entries_stream.withColumns({"sale_key": canon("sale_id"), "lot_key": canon("lot_number")})
    current = (
        keyed.join(keys, ["sale_key", "lot_key"], "left_semi")
        .groupBy("sale_key", "lot_key")
        .agg(F.max(F.struct("entered_at", "entry_id", *RESULT_COLUMNS)).alias("cur"))
        .select(F.col("sale_key").alias("sale_id"), F.col("lot_key").alias("lot_number"), "cur.*")
    )
    queries = [start(current, f"{out}/current_updates", f"{out}/checkpoints/current", available_now=available_now)]

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        unknown = batch.join(keys, ["sale_key", "lot_key"], "left_anti").drop("sale_key", "lot_key")
        unknown.withColumn("reason", F.lit("unknown lot")).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )

    writer = keyed.writeStream.foreachBatch(quarantine).option("checkpointLocation", f"{out}/checkpoints/quarantine")
    queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


_EMPTY = (
    "sale_id string, lot_number string, entered_at timestamp, entry_id bigint, "
    "buyer_paddle int, unit_price decimal(8,2), passed_in boolean"
)


def compact_entries(spark: SparkSession, out: str) -> None:
    """Fold the committed update batches of current entries into a snapshot."""
    compact(spark, f"{out}/current_updates", ["sale_id", "lot_number"], CURRENT_COLUMNS, spark.createDataFrame([], _EMPTY))


def current_entries(spark: SparkSession, out: str) -> DataFrame:
    """Current entry per canonical lot key as of the last committed batch."""
    empty = spark.createDataFrame([], _EMPTY)
    cur = current(spark, f"{out}/current_updates", ["sale_id", "lot_number"], CURRENT_COLUMNS, empty)
    return cur.select("sale_id", "lot_number", *CURRENT_COLUMNS)


def write_lots_snapshot(lots: DataFrame, current: DataFrame, path: str) -> None:
    """Upsert the current results into a snapshot of the distinct lots."""
    changes = current.withColumnsRenamed({"sale_id": "sale_key", "lot_number": "lot_key"})
    set_results(lots, changes).write.mode("overwrite").parquet(path)
