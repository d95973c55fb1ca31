"""Day ledger and lifetime totals kept current as lots arrive.

Lots arrive in any batches and order; exact repeats count once across the
whole stream, and no lot expires, so there is no watermark.  One query keeps
the deduplication state and writes each lot row the first time it is seen to
a Parquet file sink (exactly once, through the sink's commit log); the ledger,
client totals and rejects queries stream that folder and keep only their
sums.  Each batch writes only the keys it changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.functions.columns import MONEY
from yardbook.operators.joins import broadcast_if_small
from yardbook.operators.ledger import ledger_from_amounts, paddle_amounts, paddle_sides
from yardbook.operators.lots import with_price
from yardbook.operators.parties import client_ids, resolved_paddles
from yardbook.sources.tables import LOT_COLUMNS, LOTS
from yardbook.streaming.common import compact, current, dedupe_stream, start, use_rocksdb_state


@dataclass
class LedgerPaths:
    """Outputs and checkpoints of the ledger streams under one folder."""

    root: str

    @property
    def amounts(self) -> str:
        return f"{self.root}/ledger_updates"

    @property
    def totals(self) -> str:
        return f"{self.root}/client_total_updates"

    @property
    def rejects(self) -> str:
        return f"{self.root}/unresolved_lots"

    @property
    def unknown_paddles(self) -> str:
        return f"{self.root}/unknown_paddles"

    @property
    def new_lots(self) -> str:
        return f"{self.root}/new_lots"

    @property
    def paddles(self) -> str:
        return f"{self.root}/registered_paddles"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _priced(new_lots: DataFrame) -> DataFrame:
    return with_price(new_lots).where(F.col("price").isNotNull())


def start_new_lots_stream(lots_stream: DataFrame, paths: LedgerPaths, available_now: bool = True) -> StreamingQuery:
    """Write every lot row the first time the stream sees it to ``paths.new_lots``."""
    writer = (
        dedupe_stream(lots_stream, LOT_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.new_lots)
        .option("checkpointLocation", paths.checkpoint("new_lots"))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def new_lots_stream(spark: SparkSession, paths: LedgerPaths) -> DataFrame:
    """Stream of the first-seen lot rows; reads only files the sink committed."""
    return spark.readStream.schema(LOTS).parquet(paths.new_lots)


def materialize_paddles(registrations: DataFrame, clients: DataFrame, paths: LedgerPaths) -> DataFrame:
    """Write the resolved paddles once, so micro-batches join a small stored table.

    ``known`` tells whether the paddle's client is in the client table.
    """
    spark = registrations.sparkSession
    known = client_ids(clients).withColumn("known", F.lit(True))
    resolved = resolved_paddles(registrations).join(known, "client_id", "left")
    resolved.withColumn("known", F.coalesce("known", F.lit(False))).write.mode("overwrite").parquet(paths.paddles)
    return spark.read.parquet(paths.paddles)


def start_ledger_streams(
    lots_stream: DataFrame,
    registrations: DataFrame,
    clients: DataFrame,
    paths: LedgerPaths,
    available_now: bool = True,
    with_totals: bool = True,
    with_rejects: bool = True,
) -> list[StreamingQuery]:
    """Start the first-seen lots stream, then the ledger and optionally the totals and rejects.

    With ``available_now`` the first-seen stream runs to the end before the
    others start; otherwise all run continuously side by side.
    """
    spark = lots_stream.sparkSession
    use_rocksdb_state(spark)
    paddles = materialize_paddles(registrations, clients, paths)
    first = start_new_lots_stream(lots_stream, paths, available_now)
    if available_now:
        first.awaitTermination()
    new_lots = new_lots_stream(spark, paths)
    queries = [
        first,
        start(paddle_amounts(_priced(new_lots)), paths.amounts, paths.checkpoint("ledger"), available_now=available_now),
    ]
    if with_totals:
        per_client = (
            paddle_sides(_priced(new_lots))
            .join(paddles.where("known"), ["day_id", "paddle"])
            .groupBy("client_id")
            .agg(F.sum("sold").cast(MONEY).alias("total_sold"), F.sum("bought").cast(MONEY).alias("total_bought"))
        )
        queries.append(start(per_client, paths.totals, paths.checkpoint("totals"), available_now=available_now))
    if with_rejects:
        queries.append(start_unresolved_stream(new_lots, paddles, paths, available_now))
    return queries


def start_unresolved_stream(
    new_lots: DataFrame, paddles: DataFrame, paths: LedgerPaths, available_now: bool = True
) -> StreamingQuery:
    """Write first-seen lots whose seller or buyer paddle resolves to nobody.

    The paddles that lots name are looked up once each; lots then meet only those not found,
    which are one short list per day.
    """
    spark = paddles.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        lots = batch.select(*LOT_COLUMNS)
        named = lots.select("day_id", F.explode(F.array("seller_paddle", "buyer_paddle")).alias("paddle")).distinct()
        unknown = named.where("paddle is not null").join(paddles, ["day_id", "paddle"], "left_anti")
        path = f"{paths.unknown_paddles}/batch_id={batch_id}"
        unknown.groupBy("day_id").agg(F.collect_list("paddle").alias("unknown")).write.mode("overwrite").parquet(path)
        flagged = lots.join(broadcast_if_small(spark.read.parquet(path)), "day_id", "left")
        bad = flagged.where(
            "day_id is null or seller_paddle is null"
            " or array_contains(unknown, seller_paddle) or array_contains(unknown, buyer_paddle)"
        ).select(*LOT_COLUMNS)
        bad.write.mode("overwrite").parquet(f"{paths.rejects}/batch_id={batch_id}")

    writer = new_lots.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint("rejects"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


AMOUNTS = (["day_id", "paddle"], ["sold", "bought"], "day_id bigint, paddle int, sold decimal(18,2), bought decimal(18,2)")
TOTALS = (["client_id"], ["total_sold", "total_bought"], "client_id string, total_sold decimal(18,2), total_bought decimal(18,2)")


def _current(spark: SparkSession, path: str, spec) -> DataFrame:
    keys, values, ddl = spec
    return current(spark, path, keys, values, spark.createDataFrame([], ddl))


def current_ledger(spark: SparkSession, paths: LedgerPaths, registrations: DataFrame, clients: DataFrame) -> DataFrame:
    """The day ledger as of the last committed batch."""
    return ledger_from_amounts(_current(spark, paths.amounts, AMOUNTS), registrations, clients)


def current_client_totals(spark: SparkSession, paths: LedgerPaths, clients: DataFrame) -> DataFrame:
    """Lifetime client totals as of the last committed batch; every client listed."""
    return client_ids(clients).join(_current(spark, paths.totals, TOTALS), "client_id", "left")


def compact_ledger(spark: SparkSession, paths: LedgerPaths) -> None:
    """Fold the committed update batches of the ledger and totals into snapshots."""
    for path, (keys, values, ddl) in ((paths.amounts, AMOUNTS), (paths.totals, TOTALS)):
        compact(spark, path, keys, values, spark.createDataFrame([], ddl))
