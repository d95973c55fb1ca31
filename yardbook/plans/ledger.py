"""Day ledger, lifetime totals and attendance, written back as table columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions import canon
from yardbook.operators import ledger as L
from yardbook.operators.changes import (
    add_default_column,
    add_joined,
    add_nullable_columns,
    align_to,
    delete_where,
    update_from_subquery,
    update_joined,
    update_where,
)
from yardbook.operators.lots import key_match, with_price
from yardbook.plans.sql import CLIENT_IDS, PRICED_LOTS, REGISTERED
from yardbook.session import open_tables
from yardbook.sources.tables import SCHEMAS
from yardbook.workspace import cut_lineage, run_dir

# The moment at which attendance is counted by the published attendance jobs.
AS_OF = dt.datetime(2020, 9, 27, 12, 0, 0)
# The client whose recent registrations the attendance check lists.
CHECKED_CLIENT = "kir77"

# The lot that is booked again, and the clients whose totals are reset for it.
REBOOKED_LOT = {
    "sale_id": "C1619",
    "lot_number": "889",
    "species": "cattle",
    "day_id": 1619,
    "seller_paddle": 57,
    "quantity": 14,
    "avg_weight_kg": Decimal("1023.00"),
    "buyer_paddle": 56,
    "unit_price": Decimal("3.17"),
}
RESET_CLIENTS = ["MAR64", "GAN56"]

CATTLE_ONLY = ("cattle",)
BOTH = ("cattle", "sheep")


def write_ledger_columns(registrations: DataFrame, ledger: DataFrame, path: str) -> None:
    """Write registrations with ``sold`` and ``bought`` columns, NULL where no activity."""
    regs = add_nullable_columns(registrations, {"sold": "decimal(18,2)", "bought": "decimal(18,2)"})
    update_joined(regs, ledger, ["day_id", "paddle"], ["sold", "bought"]).write.mode("overwrite").parquet(path)


def write_total_columns(clients: DataFrame, totals: DataFrame, path: str) -> None:
    """Write clients with ``total_sold`` and ``total_bought`` columns."""
    keyed = add_nullable_columns(
        clients.withColumn("_key", canon("client_id")),
        {"total_sold": "decimal(18,2)", "total_bought": "decimal(18,2)"},
    )
    changes = totals.withColumnRenamed("client_id", "_key")
    update_joined(keyed, changes, ["_key"], ["total_sold", "total_bought"]).drop("_key").write.mode(
        "overwrite"
    ).parquet(path)


def write_attendance_column(clients: DataFrame, counts: DataFrame, path: str) -> None:
    """Write clients with an ``auctions_attended`` column, 0 by default."""
    keyed = add_default_column(clients.withColumn("_key", canon("client_id")), "auctions_attended", 0, "bigint")
    agg = counts.withColumnRenamed("client_id", "_key")
    update_from_subquery(keyed, agg, ["_key"], "auctions_attended", "auctions_attended", 0).drop(
        "_key"
    ).write.mode("overwrite").parquet(path)


def _ledger(spark: SparkSession, tables_dir: str, species, job: str) -> DataFrame:
    db = open_tables(spark, tables_dir)
    out = run_dir(spark, job)
    ledger = cut_lineage(L.day_ledger(db.lots, db.registrations, db.auction_clients, species), f"{out}/day_ledger")
    write_ledger_columns(db.registrations, ledger, f"{out}/registrations")
    return ledger


def client_day_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount each registration sold and bought on its day, both species."""
    return _ledger(spark, tables_dir, BOTH, "client_day_ledger")


def client_day_ledger_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-written day ledger, which counts cattle lots only."""
    return _ledger(spark, tables_dir, CATTLE_ONLY, "client_day_ledger_as_written")


def _totals(spark: SparkSession, tables_dir: str, species, job: str) -> DataFrame:
    db = open_tables(spark, tables_dir)
    out = run_dir(spark, job)
    totals = cut_lineage(L.client_totals(db.lots, db.registrations, db.auction_clients, species), f"{out}/client_totals")
    write_total_columns(db.auction_clients, totals, f"{out}/auction_clients")
    return totals


def client_lifetime_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime amount sold and bought per client over all days, both species."""
    return _totals(spark, tables_dir, BOTH, "client_lifetime_totals")


def client_lifetime_totals_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-written lifetime totals, which count cattle lots only."""
    return _totals(spark, tables_dir, CATTLE_ONLY, "client_lifetime_totals_as_written")


def client_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per client in the year up to the check moment; written as a column."""
    db = open_tables(spark, tables_dir)
    out = run_dir(spark, "client_attendance")
    counts = cut_lineage(L.attendance(db.registrations, db.auction_days, db.auction_clients, AS_OF), f"{out}/attendance")
    write_attendance_column(db.auction_clients, counts, f"{out}/auction_clients")
    return counts


def client_attendance_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance counted by the paddle number of each client's latest registration."""
    db = open_tables(spark, tables_dir)
    return L.attendance_as_written(db.registrations, db.auction_days, db.auction_clients, AS_OF)


def client_recent_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked client's registrations in the year up to the check moment."""
    db = open_tables(spark, tables_dir)
    return L.recent_registrations(db.registrations, db.auction_days, CHECKED_CLIENT, AS_OF)


def rebook_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the stored amounts of a lot's parties, enter the lot again and credit its price.

    Writes new snapshots of the day ledger, the lifetime totals and the lots; returns the
    ledger.  Removing the old lot changes no stored amount.
    """
    db = open_tables(spark, tables_dir)
    out = run_dir(spark, "rebook_lot")
    stored = cut_lineage(L.day_ledger(db.lots, db.registrations, db.auction_clients), f"{out}/stored_ledger")
    totals = L.totals_from_ledger(stored, db.auction_clients)

    new = spark.createDataFrame([tuple(REBOOKED_LOT.get(f.name) for f in SCHEMAS["lots"])], SCHEMAS["lots"])
    credits = L.paddle_amounts(with_price(new))
    parties = [REBOOKED_LOT["seller_paddle"], REBOOKED_LOT["buyer_paddle"]]
    theirs = (F.col("day_id") == REBOOKED_LOT["day_id"]) & F.col("paddle").isin(parties)
    nothing = F.lit(None).cast("decimal(18,2)")

    ledger = update_where(stored, theirs, {"sold": nothing, "bought": nothing})
    ledger = add_joined(ledger, credits, ["day_id", "paddle"], {"sold": "sold", "bought": "bought"})
    totals = update_where(totals, F.col("client_id").isin(RESET_CLIENTS), {"total_sold": nothing, "total_bought": nothing})
    per_client = (
        stored.select("day_id", "paddle", "client_id")
        .join(credits, ["day_id", "paddle"])
        .groupBy("client_id")
        .agg(F.sum("sold").alias("sold"), F.sum("bought").alias("bought"))
    )
    totals = add_joined(totals, per_client, ["client_id"], {"total_sold": "sold", "total_bought": "bought"})
    others = delete_where(db.lots, key_match([(REBOOKED_LOT["sale_id"], REBOOKED_LOT["lot_number"])]))

    cut_lineage(totals, f"{out}/client_totals")
    cut_lineage(others.unionByName(align_to(new, others.schema)), f"{out}/lots.parquet")
    return cut_lineage(ledger, f"{out}/day_ledger")


def _ledger_sql(species: str) -> str:
    return f"""WITH {PRICED_LOTS},
{REGISTERED},
sold AS (SELECT day_id, seller_paddle AS paddle, sum(price) AS s FROM priced
         WHERE price IS NOT NULL AND species IN ({species}) GROUP BY ALL),
bought AS (SELECT day_id, buyer_paddle AS paddle, sum(price) AS b FROM priced
           WHERE price IS NOT NULL AND species IN ({species}) GROUP BY ALL)
SELECT r.day_id, r.paddle, r.client_id, CAST(s.s AS DECIMAL(18,2)) AS sold, CAST(b.b AS DECIMAL(18,2)) AS bought
FROM registered r
LEFT JOIN sold s ON s.day_id = r.day_id AND s.paddle = r.paddle
LEFT JOIN bought b ON b.day_id = r.day_id AND b.paddle = r.paddle"""


def _totals_sql(species: str) -> str:
    return f"""WITH ledger AS ({_ledger_sql(species)}), {CLIENT_IDS}
SELECT c.client_id, CAST(sum(l.sold) AS DECIMAL(18,2)) AS total_sold,
       CAST(sum(l.bought) AS DECIMAL(18,2)) AS total_bought
FROM client_ids c LEFT JOIN ledger l ON l.client_id = c.client_id GROUP BY c.client_id"""


# Amount sold and bought per resolving registration, both species.
CLIENT_DAY_LEDGER_SQL = _ledger_sql("'cattle', 'sheep'")
# The same, cattle lots only.
CLIENT_DAY_LEDGER_AS_WRITTEN_SQL = _ledger_sql("'cattle'")
# Lifetime totals per client, both species.
CLIENT_LIFETIME_TOTALS_SQL = _totals_sql("'cattle', 'sheep'")
# Lifetime totals per client, cattle lots only.
CLIENT_LIFETIME_TOTALS_AS_WRITTEN_SQL = _totals_sql("'cattle'")

_WINDOW = "CAST(d.auction_date AS TIMESTAMP) BETWEEN TIMESTAMP '2020-09-27 12:00:00' - INTERVAL 1 YEAR AND TIMESTAMP '2020-09-27 12:00:00'"

# Distinct registrations per client on days in the year up to 2020-09-27 12:00.
CLIENT_ATTENDANCE_SQL = f"""WITH {CLIENT_IDS},
regs AS (SELECT DISTINCT r.day_id, r.paddle, upper(trim(r.client_id)) AS client_id
         FROM registrations r JOIN auction_days d ON d.day_id = r.day_id
         WHERE r.client_id IS NOT NULL AND {_WINDOW})
SELECT c.client_id, CAST(count(r.day_id) AS BIGINT) AS auctions_attended
FROM client_ids c LEFT JOIN regs r ON r.client_id = c.client_id GROUP BY c.client_id"""

# Registrations in the window holding the paddle of each client's latest registration.
CLIENT_ATTENDANCE_AS_WRITTEN_SQL = f"""WITH {CLIENT_IDS},
latest AS (SELECT client_id, paddle FROM (
    SELECT upper(trim(client_id)) AS client_id, paddle,
           row_number() OVER (PARTITION BY upper(trim(client_id)) ORDER BY day_id DESC, paddle DESC) AS rn
    FROM registrations WHERE client_id IS NOT NULL) WHERE rn = 1),
regs AS (SELECT DISTINCT r.day_id, r.paddle FROM registrations r JOIN auction_days d ON d.day_id = r.day_id
         WHERE {_WINDOW})
SELECT c.client_id, CAST(count(r.day_id) AS BIGINT) AS auctions_attended
FROM client_ids c LEFT JOIN latest l ON l.client_id = c.client_id
LEFT JOIN regs r ON r.paddle = l.paddle GROUP BY c.client_id"""

# The checked client's registrations in the window, with day dates.
CLIENT_RECENT_REGISTRATIONS_SQL = f"""SELECT DISTINCT r.day_id, r.paddle, d.auction_date
FROM registrations r JOIN auction_days d ON d.day_id = r.day_id
WHERE upper(trim(r.client_id)) = 'KIR77' AND {_WINDOW}"""

# The day ledger with the two parties' amounts replaced by the price of the lot booked again.
REBOOK_LOT_SQL = f"""SELECT day_id, paddle, client_id,
       CASE WHEN day_id = 1619 AND paddle = 57 THEN 45400.74
            WHEN day_id = 1619 AND paddle = 56 THEN NULL ELSE sold END AS sold,
       CASE WHEN day_id = 1619 AND paddle = 56 THEN 45400.74
            WHEN day_id = 1619 AND paddle = 57 THEN NULL ELSE bought END AS bought
FROM ({CLIENT_DAY_LEDGER_SQL})"""
