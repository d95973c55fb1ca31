"""Merging sale-day result entries into lots, and closing sale days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators import ledger as L, posting
from yardbook.operators import results as R
from yardbook.operators.results import apply_lot_results as _apply, unknown_entries
from yardbook.plans.ledger import write_ledger_columns, write_total_columns
from yardbook.plans.sql import PRICE, REGISTERED
from yardbook.session import open_tables, table_bytes
from yardbook.sources.tables import LOT_COLUMNS, table_path
from yardbook.workspace import cut_lineage, run_dir


def merge_results(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the merged lots snapshot and the quarantined entries under ``out``.

    Both writes overwrite, and the merge is deterministic, so a rerun after a
    stop writes the same snapshot.  Returns the snapshot read back.
    """
    db = open_tables(spark, tables_dir)
    _apply(db.lots, db.lot_results).write.mode("overwrite").parquet(f"{out}/lots")
    unknown_entries(db.lot_results, db.lots).write.mode("overwrite").parquet(f"{out}/quarantine/lot_results")
    return spark.read.parquet(f"{out}/lots").select(*LOT_COLUMNS)


def apply_lot_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots after the latest result entry of each lot set its buyer, price and passed-in flag."""
    return merge_results(spark, tables_dir, run_dir(spark, "apply_lot_results"))


def sale_day_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close sale days: merge results, price the lots and refresh the day ledger and totals."""
    out = run_dir(spark, "sale_day_close")
    lots = merge_results(spark, tables_dir, out)
    db = open_tables(spark, tables_dir)
    ledger = cut_lineage(L.snapshot_ledger(lots, db.registrations, db.auction_clients), f"{out}/day_ledger")
    write_ledger_columns(db.registrations, ledger, f"{out}/registrations")
    write_total_columns(db.auction_clients, L.totals_from_ledger(ledger, db.auction_clients), f"{out}/auction_clients")
    return ledger


def passed_in_reserve_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed-in lots with their reserve and the last price entered, to review reserves."""
    db = open_tables(spark, tables_dir)
    return R.passed_in_reserve_gap(db.lots, db.lot_results)


def post_results_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result entries posted onto stored lots, and how each day's entries changed the value sold.

    A named run keeps the posted lots and what each day changed; started again, it posts only
    entries that have come in since.  If the lots table itself has changed, all is posted anew.
    """
    db, path = open_tables(spark, tables_dir), table_path(tables_dir, "lots")
    # A store keeps the size of its blocks; with another size, a new one is made.
    store = f"{run_dir(spark, 'post_results_daily', inputs=[path])}/{posting.BLOCK_BYTES}"
    posting.post_entries(db.lots, db.lot_results, store, table_bytes(spark, path))
    return posting.posted_days(spark, store)


# Lots with the current entry of each canonical key applied, distinct rows.
MERGED_LOTS_SQL = """WITH e AS (SELECT DISTINCT * FROM lot_results),
cur AS (SELECT * FROM (
  SELECT upper(trim(sale_id)) AS sk, upper(trim(lot_number)) AS lk, buyer_paddle, unit_price, passed_in,
         row_number() OVER (PARTITION BY upper(trim(sale_id)), upper(trim(lot_number))
                            ORDER BY entered_at DESC, entry_id DESC) AS rn
  FROM e) WHERE rn = 1)
SELECT DISTINCT l.sale_id, l.lot_number, l.species, l.day_id, l.seller_paddle, l.agent_id, l.auctioneer_id,
       l.breed, l.sex, l.age, l.quantity, l.avg_weight_kg, l.reserve,
       CASE WHEN c.sk IS NULL THEN l.buyer_paddle ELSE c.buyer_paddle END AS buyer_paddle,
       CASE WHEN c.sk IS NULL THEN l.unit_price ELSE c.unit_price END AS unit_price,
       CASE WHEN c.sk IS NULL THEN l.passed_in ELSE c.passed_in END AS passed_in
FROM lots l LEFT JOIN cur c ON c.sk = upper(trim(l.sale_id)) AND c.lk = upper(trim(l.lot_number))"""

APPLY_LOT_RESULTS_SQL = MERGED_LOTS_SQL

# Day ledger over the merged lots.
SALE_DAY_CLOSE_SQL = f"""WITH merged AS ({MERGED_LOTS_SQL}),
priced AS (SELECT *, {PRICE} AS price FROM merged),
{REGISTERED},
sold AS (SELECT day_id, seller_paddle AS paddle, sum(price) AS s FROM priced WHERE price IS NOT NULL GROUP BY ALL),
bought AS (SELECT day_id, buyer_paddle AS paddle, sum(price) AS b FROM priced WHERE price IS NOT NULL GROUP BY ALL)
SELECT r.day_id, r.paddle, r.client_id, CAST(s.s AS DECIMAL(18,2)) AS sold, CAST(b.b AS DECIMAL(18,2)) AS bought
FROM registered r
LEFT JOIN sold s ON s.day_id = r.day_id AND s.paddle = r.paddle
LEFT JOIN bought b ON b.day_id = r.day_id AND b.paddle = r.paddle"""

# Result entries (distinct ids) whose canonical lot key names no lot: the quarantined entries.
QUARANTINED_ENTRIES_SQL = """SELECT DISTINCT e.entry_id FROM lot_results e WHERE NOT EXISTS (
  SELECT 1 FROM lots l WHERE upper(trim(l.sale_id)) = upper(trim(e.sale_id))
                         AND upper(trim(l.lot_number)) = upper(trim(e.lot_number)))"""

# Passed-in lots with the price of their latest priced entry, or else the stored one.
PASSED_IN_RESERVE_GAP_SQL = """WITH e AS (
  SELECT upper(trim(sale_id)) AS sk, upper(trim(lot_number)) AS lk, passed_in, unit_price, entered_at, entry_id
  FROM lot_results),
latest AS (SELECT sk, lk, passed_in FROM e
           QUALIFY row_number() OVER (PARTITION BY sk, lk ORDER BY entered_at DESC, entry_id DESC) = 1),
priced AS (SELECT sk, lk, unit_price FROM e WHERE unit_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY sk, lk ORDER BY entered_at DESC, entry_id DESC) = 1)
SELECT l.sale_id, l.lot_number, l.species, l.breed, l.quantity, l.reserve,
       coalesce(p.unit_price, l.unit_price) AS last_price,
       CAST(l.reserve - coalesce(p.unit_price, l.unit_price) AS DECIMAL(9,2)) AS gap
FROM (SELECT DISTINCT * FROM lots) l
LEFT JOIN latest c ON c.sk = upper(trim(l.sale_id)) AND c.lk = upper(trim(l.lot_number))
LEFT JOIN priced p ON p.sk = upper(trim(l.sale_id)) AND p.lk = upper(trim(l.lot_number))
WHERE CASE WHEN c.sk IS NULL THEN l.passed_in ELSE c.passed_in END"""

# The last entry of a lot on a day decides its price until a later day has one.
POST_RESULTS_DAILY_SQL = f"""WITH l AS (SELECT DISTINCT * FROM lots),
e AS (SELECT DISTINCT entry_id, upper(trim(sale_id)) AS sk, upper(trim(lot_number)) AS lk,
             unit_price, passed_in, entered_at, CAST(entered_at AS DATE) AS entry_date FROM lot_results),
known AS (SELECT DISTINCT upper(trim(sale_id)) AS sk, upper(trim(lot_number)) AS lk FROM l),
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY sk, lk, entry_date ORDER BY entered_at DESC, entry_id DESC) = 1),
steps AS (
  SELECT upper(trim(l.sale_id)) AS sk, upper(trim(l.lot_number)) AS lk, last.entry_date,
         l.* EXCLUDE (unit_price, passed_in), last.unit_price, last.passed_in
  FROM last JOIN l ON last.sk = upper(trim(l.sale_id)) AND last.lk = upper(trim(l.lot_number))),
key_values AS (SELECT sk, lk, entry_date, sum(coalesce({PRICE}, 0)) AS v FROM steps GROUP BY ALL),
stored AS (SELECT upper(trim(sale_id)) AS sk, upper(trim(lot_number)) AS lk, sum(coalesce({PRICE}, 0)) AS v FROM l GROUP BY ALL),
changes AS (
  SELECT k.entry_date, k.v - coalesce(lag(k.v) OVER (PARTITION BY k.sk, k.lk ORDER BY k.entry_date), s.v) AS c
  FROM key_values k JOIN stored s USING (sk, lk)),
days AS (SELECT entry_date, count(*) AS entries,
                count(*) FILTER (WHERE (sk, lk) NOT IN (SELECT (sk, lk) FROM known)) AS unknown_entries FROM e GROUP BY 1),
sums AS (SELECT entry_date, sum(c) AS c FROM changes GROUP BY 1)
SELECT d.entry_date, d.entries, d.unknown_entries,
       CAST((SELECT sum(v) FROM stored) + sum(coalesce(s.c, 0)) OVER (ORDER BY d.entry_date) AS DECIMAL(18,2)) AS value_sold,
       CAST(coalesce(s.c, 0) AS DECIMAL(18,2)) AS value_change
FROM days d LEFT JOIN sums s USING (entry_date)"""
