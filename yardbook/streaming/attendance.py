"""Yearly attendance recounted for clients whose registrations arrive or change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.functions import canon, trailing_year_dates
from yardbook.operators.parties import client_ids
from yardbook.streaming.common import compact, current, dedupe_stream, start, use_rocksdb_state


def start_attendance_stream(
    registrations_stream: DataFrame,
    days: DataFrame,
    as_of: dt.datetime,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count distinct (day, paddle) registrations per client on days in the year up to ``as_of``.

    The days in the window are a small static table joined to each batch;
    distinct registrations and the counts live in the state store.
    """
    use_rocksdb_state(registrations_stream.sparkSession)
    first, last = trailing_year_dates(as_of)
    window = days.where(F.col("auction_date").between(F.lit(first), F.lit(last))).select("day_id")
    regs = (
        registrations_stream.select("day_id", "paddle", canon("client_id").alias("client_id"))
        .where(F.col("client_id").isNotNull())
        .join(window, "day_id", "left_semi")
    )
    counts = (
        dedupe_stream(regs, ["day_id", "paddle", "client_id"])
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("auctions_attended"))
    )
    return start(counts, sink, checkpoint, available_now=available_now)


_EMPTY = "client_id string, auctions_attended bigint"


def compact_attendance(spark: SparkSession, sink: str) -> None:
    """Fold the committed update batches into a snapshot."""
    compact(spark, sink, ["client_id"], ["auctions_attended"], spark.createDataFrame([], _EMPTY))


def current_attendance(spark: SparkSession, sink: str, clients: DataFrame) -> DataFrame:
    """Attendance per client as of the last committed batch; 0 for clients never counted."""
    counts = current(spark, sink, ["client_id"], ["auctions_attended"], spark.createDataFrame([], _EMPTY))
    return client_ids(clients).join(counts, "client_id", "left").select(
        "client_id", F.coalesce("auctions_attended", F.lit(0)).cast("bigint").alias("auctions_attended")
    )
