"""Biosecurity traces over the sales between clients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators.trace import stock_moves, trace_forward
from yardbook.plans.sql import RESOLVED
from yardbook.session import open_tables
from yardbook.workspace import run_dir

# The seller under suspicion, and since when its stock may carry the disease.
SUSPECT = "BRM01"
SUSPECT_SINCE = dt.date(2017, 1, 1)


def trace_stock_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients that stock of a suspect seller may have reached through any chain of later sales, and since when."""
    db = open_tables(spark, tables_dir)
    moves = stock_moves(db.lots, db.registrations, db.auction_days)
    return trace_forward(moves, SUSPECT, SUSPECT_SINCE, run_dir(spark, "trace_stock_forward"))


# All dates on which stock may have reached each client, of which the first counts.
TRACE_STOCK_FORWARD_SQL = f"""WITH RECURSIVE {RESOLVED},
moves AS (
  SELECT s.client_id AS seller, b.client_id AS buyer, d.auction_date AS moved_on, sum(l.quantity) AS head
  FROM (SELECT DISTINCT * FROM lots) l
  JOIN resolved s ON s.day_id = l.day_id AND s.paddle = l.seller_paddle
  JOIN resolved b ON b.day_id = l.day_id AND b.paddle = l.buyer_paddle
  JOIN auction_days d ON d.day_id = l.day_id
  WHERE l.quantity > 0 AND l.passed_in IS NOT TRUE
  GROUP BY ALL),
reached(client_id, exposed_on) AS (
  SELECT '{SUSPECT}', DATE '{SUSPECT_SINCE}'
  UNION
  SELECT m.buyer, m.moved_on FROM reached r JOIN moves m ON m.seller = r.client_id AND m.moved_on >= r.exposed_on),
exposed AS (SELECT client_id, min(exposed_on) AS exposed_on FROM reached GROUP BY client_id)
SELECT e.client_id, e.exposed_on, CAST(coalesce((
  SELECT sum(m.head) FROM moves m JOIN exposed s ON s.client_id = m.seller AND m.moved_on >= s.exposed_on
  WHERE m.buyer = e.client_id), 0) AS BIGINT) AS head_received
FROM exposed e"""
