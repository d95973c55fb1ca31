"""Money value of the lots each client sold or bought, by lot type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators import ledger as L
from yardbook.plans.sql import PRICED_LOTS, RESOLVED
from yardbook.session import open_tables

# Parties named as text by the one-party jobs: seller paddle 40 and buyer paddle 65.
CHECKED_SELLER = "40"
CHECKED_BUYER = "65"


def _by_client(role: str, lot_type: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        db = open_tables(spark, tables_dir)
        return L.party_totals(db.lots, db.registrations, role, lot_type)

    job.__name__ = f"{role}_totals_{lot_type}"
    job.__doc__ = f"Money value of the {lot_type} lots each client {'sold' if role == 'seller' else 'bought'}, over all days."
    return job


def _by_paddle(role: str, lot_type: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return L.party_totals_as_written(open_tables(spark, tables_dir).lots, role, lot_type)

    job.__name__ = f"{role}_totals_{lot_type}_as_written"
    job.__doc__ = (
        f"As-written {role} total for {lot_type} lots: by paddle number across all days, whole units."
    )
    return job


seller_totals_cattle = _by_client("seller", "cattle")
seller_totals_sheep = _by_client("seller", "sheep")
seller_totals_both = _by_client("seller", "both")
buyer_totals_cattle = _by_client("buyer", "cattle")
buyer_totals_sheep = _by_client("buyer", "sheep")
buyer_totals_both = _by_client("buyer", "both")
seller_totals_cattle_as_written = _by_paddle("seller", "cattle")
seller_totals_sheep_as_written = _by_paddle("seller", "sheep")
seller_totals_both_as_written = _by_paddle("seller", "both")
buyer_totals_cattle_as_written = _by_paddle("buyer", "cattle")
buyer_totals_sheep_as_written = _by_paddle("buyer", "sheep")
buyer_totals_both_as_written = _by_paddle("buyer", "both")


def seller_total_one_party_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written seller total for seller '40' and lot type both: one row."""
    return L.one_party_total_as_written(open_tables(spark, tables_dir).lots, "seller", "both", CHECKED_SELLER)


def buyer_total_one_party_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-written buyer total for buyer '65' and lot type both: one row."""
    return L.one_party_total_as_written(open_tables(spark, tables_dir).lots, "buyer", "both", CHECKED_BUYER)


_SPECIES = {"cattle": "'cattle'", "sheep": "'sheep'", "both": "'cattle', 'sheep'"}


def party_totals_sql(role: str, lot_type: str) -> str:
    """Per-client totals of a role and lot type."""
    return f"""WITH {PRICED_LOTS},
{RESOLVED}
SELECT r.client_id, CAST(sum(p.price) AS DECIMAL(18,2)) AS total
FROM priced p JOIN resolved r ON r.day_id = p.day_id AND r.paddle = p.{role}_paddle
WHERE p.species IN ({_SPECIES[lot_type]}) GROUP BY r.client_id"""


def party_totals_as_written_sql(role: str, lot_type: str) -> str:
    """Per-paddle totals of a role and lot type, whole units."""
    total = {
        "cattle": "c",
        "sheep": "s",
        "both": "c + s",
    }[lot_type]
    return f"""WITH {PRICED_LOTS},
sums AS (SELECT {role}_paddle AS paddle,
                sum(CASE WHEN species = 'cattle' THEN price END) AS c,
                sum(CASE WHEN species = 'sheep' THEN price END) AS s
         FROM priced WHERE {role}_paddle IS NOT NULL AND species IN ({_SPECIES[lot_type]}) GROUP BY 1)
SELECT paddle, CAST(round({total}, 0) AS BIGINT) AS total FROM sums"""


def one_party_sql(role: str, paddle_text: str) -> str:
    """One party's total over both species, whole units."""
    return f"""WITH {PRICED_LOTS}
SELECT CAST(round(sum(CASE WHEN species = 'cattle' THEN price END)
                  + sum(CASE WHEN species = 'sheep' THEN price END), 0) AS BIGINT) AS total
FROM priced WHERE {role}_paddle = TRY_CAST('{paddle_text}' AS INTEGER) AND species IN ('cattle', 'sheep')"""


SELLER_TOTALS_CATTLE_SQL = party_totals_sql("seller", "cattle")
SELLER_TOTALS_SHEEP_SQL = party_totals_sql("seller", "sheep")
SELLER_TOTALS_BOTH_SQL = party_totals_sql("seller", "both")
BUYER_TOTALS_CATTLE_SQL = party_totals_sql("buyer", "cattle")
BUYER_TOTALS_SHEEP_SQL = party_totals_sql("buyer", "sheep")
BUYER_TOTALS_BOTH_SQL = party_totals_sql("buyer", "both")
SELLER_TOTALS_CATTLE_AS_WRITTEN_SQL = party_totals_as_written_sql("seller", "cattle")
SELLER_TOTALS_SHEEP_AS_WRITTEN_SQL = party_totals_as_written_sql("seller", "sheep")
SELLER_TOTALS_BOTH_AS_WRITTEN_SQL = party_totals_as_written_sql("seller", "both")
BUYER_TOTALS_CATTLE_AS_WRITTEN_SQL = party_totals_as_written_sql("buyer", "cattle")
BUYER_TOTALS_SHEEP_AS_WRITTEN_SQL = party_totals_as_written_sql("buyer", "sheep")
BUYER_TOTALS_BOTH_AS_WRITTEN_SQL = party_totals_as_written_sql("buyer", "both")
SELLER_TOTAL_ONE_PARTY_AS_WRITTEN_SQL = one_party_sql("seller", CHECKED_SELLER)
BUYER_TOTAL_ONE_PARTY_AS_WRITTEN_SQL = one_party_sql("buyer", CHECKED_BUYER)
