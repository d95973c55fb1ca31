"""Statements issued to clients after a sale day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators import statements
from yardbook.plans.sql import PRICED_LOTS, RESOLVED
from yardbook.session import open_tables


def client_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's statement per sale day: every lot sold and bought, with the day's balance."""
    db = open_tables(spark, tables_dir)
    return statements.client_statements(db.lots, db.registrations)


# A line per sold lot and party that resolves, with the party's balance of the day.
CLIENT_STATEMENTS_SQL = f"""WITH {PRICED_LOTS},
{RESOLVED},
lines AS (
  SELECT r.client_id, p.day_id, 'sold' AS side, p.sale_id, p.lot_number, p.quantity, p.price
  FROM priced p JOIN resolved r ON r.day_id = p.day_id AND r.paddle = p.seller_paddle WHERE p.price IS NOT NULL
  UNION ALL
  SELECT r.client_id, p.day_id, 'bought', p.sale_id, p.lot_number, p.quantity, p.price
  FROM priced p JOIN resolved r ON r.day_id = p.day_id AND r.paddle = p.buyer_paddle WHERE p.price IS NOT NULL)
SELECT *, CAST(sum(CASE side WHEN 'sold' THEN price ELSE -price END) OVER (PARTITION BY client_id, day_id) AS DECIMAL(18,2)) AS balance
FROM lines"""
