"""Trace where stock may have gone: from client to client, along sales that never go back in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.lots import distinct_lots
from yardbook.operators.parties import resolved_paddles
from yardbook.workspace import cut_lineage


def stock_moves(lots: DataFrame, registrations: DataFrame, auction_days: DataFrame) -> DataFrame:
    """Head moved per ``(seller, buyer, moved_on)``, by the lots that changed hands.

    A lot moves stock if it has any, is not passed in, its day is known and both its paddles
    name a client on that day.  Lots are added up per pair of paddles before any join.
    """
    sold = distinct_lots(lots).where("quantity > 0 and not coalesce(passed_in, false) and buyer_paddle is not null")
    heads = sold.groupBy("day_id", "seller_paddle", "buyer_paddle").agg(F.sum("quantity").alias("head"))
    named = resolved_paddles(registrations)
    for role in ("seller", "buyer"):
        party = named.select("day_id", F.col("paddle").alias(f"{role}_paddle"), F.col("client_id").alias(role))
        heads = heads.join(party, ["day_id", f"{role}_paddle"])
    dated = heads.join(auction_days.select("day_id", F.col("auction_date").alias("moved_on")), "day_id")
    return dated.groupBy("seller", "buyer", "moved_on").agg(F.sum("head").alias("head"))


def trace_forward(moves: DataFrame, source: str, since: dt.date, work_dir: str) -> DataFrame:
    """Every client that stock of ``source`` may have reached since a date, through any chain of moves.

    Whoever buys from an exposed client on or after the day of its exposure is exposed from
    then on; moves of one day may follow each other in any order.  Each round starts from the
    clients whose date the last one set or brought forward, and looks only at their moves
    between the new date and the old one, so a move is followed once.  Rounds end when no
    date changes.  Returns ``client_id``, ``exposed_on`` and ``head_received``, the head bought
    from clients exposed by then.  ``work_dir`` is a folder that all executors share.
    """
    spark = moves.sparkSession
    moves = cut_lineage(moves, f"{work_dir}/moves")
    first = spark.createDataFrame([(source.strip().upper(), since, None)], "client_id string, exposed_on date, before date")
    changed = cut_lineage(first, f"{work_dir}/exposed/round=0")
    exposed, number = changed, 0
    while not changed.isEmpty():
        number += 1
        new_moves = (F.col("moved_on") >= F.col("exposed_on")) & F.coalesce(F.col("moved_on") < F.col("before"), F.lit(True))
        reached = (
            moves.join(changed, (F.col("seller") == F.col("client_id")) & new_moves)
            .groupBy(F.col("buyer").alias("client_id"))
            .agg(F.min("moved_on").alias("reached_on"))
        )
        known = exposed.groupBy("client_id").agg(F.min("exposed_on").alias("before"))
        earlier = reached.join(known, "client_id", "left").where("before is null or reached_on < before")
        changed = cut_lineage(
            earlier.select("client_id", F.col("reached_on").alias("exposed_on"), "before"), f"{work_dir}/exposed/round={number}"
        )
        exposed = exposed.unionByName(changed)
    final = cut_lineage(exposed.groupBy("client_id").agg(F.min("exposed_on").alias("exposed_on")), f"{work_dir}/final")
    received = (
        moves.join(final, (F.col("seller") == F.col("client_id")) & (F.col("moved_on") >= F.col("exposed_on")))
        .groupBy(F.col("buyer").alias("client_id"))
        .agg(F.sum("head").alias("head_received"))
    )
    head = F.coalesce("head_received", F.lit(0)).cast("bigint").alias("head_received")
    return final.join(received, "client_id", "left").select("client_id", "exposed_on", head)
