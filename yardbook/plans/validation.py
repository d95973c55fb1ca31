"""Validation reports over registrations, lots and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators import validation as V
from yardbook.plans.sql import RESOLVED
from yardbook.session import open_tables


def registration_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paddles given to more than one client on the same day."""
    return V.registration_key_conflicts(open_tables(spark, tables_dir).registrations)


def lot_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot keys held by more than one differing row."""
    return V.lot_key_conflicts(open_tables(spark, tables_dir).lots)


def client_id_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids stored more than once in different case or spacing."""
    return V.client_id_case_conflicts(open_tables(spark, tables_dir).auction_clients)


def unresolved_lot_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots whose seller or buyer paddle names no registered client on the lot's day."""
    db = open_tables(spark, tables_dir)
    return V.unresolved_lot_parties(db.lots, db.registrations)


# Keys with two or more distinct canonical client ids.
REGISTRATION_KEY_CONFLICTS_SQL = """SELECT day_id, paddle,
       list_sort(list(DISTINCT upper(trim(client_id))) FILTER (WHERE client_id IS NOT NULL)) AS client_ids,
       CAST(count(*) AS BIGINT) AS rows
FROM registrations GROUP BY day_id, paddle
HAVING count(DISTINCT upper(trim(client_id))) >= 2"""

# Canonical lot keys with two or more distinct rows.
LOT_KEY_CONFLICTS_SQL = """WITH v AS (SELECT *, count(*) AS n FROM lots GROUP BY ALL)
SELECT upper(trim(sale_id)) AS sale_id, upper(trim(lot_number)) AS lot_number,
       CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY 1, 2 HAVING count(*) >= 2"""

# Canonical client ids stored by two or more rows.
CLIENT_ID_CASE_CONFLICTS_SQL = """SELECT upper(trim(client_id)) AS client_id, list_sort(list(client_id)) AS stored_ids,
       CAST(count(DISTINCT full_name) AS BIGINT) AS names
FROM auction_clients WHERE client_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

# Seller and buyer paddles that do not resolve on the lot's day.
UNRESOLVED_LOT_PARTIES_SQL = f"""WITH {RESOLVED},
d AS (SELECT DISTINCT * FROM lots)
SELECT sale_id, lot_number, day_id, 'seller' AS role, seller_paddle AS paddle FROM d
WHERE seller_paddle IS NULL OR NOT EXISTS (
  SELECT 1 FROM resolved r WHERE r.day_id = d.day_id AND r.paddle = d.seller_paddle)
UNION ALL
SELECT sale_id, lot_number, day_id, 'buyer' AS role, buyer_paddle AS paddle FROM d
WHERE buyer_paddle IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM resolved r WHERE r.day_id = d.day_id AND r.paddle = d.buyer_paddle)"""
