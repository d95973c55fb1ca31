"""Clean copies of the tables that people type into."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators.cleaning import CLEAN, KEYS, judge_rows, read_judged, write_judged
from yardbook.session import open_tables
from yardbook.workspace import run_dir


def clean_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean copies of clients, registrations, lots and result entries, and count what each lost.

    Rows in conflict go to folders of their own beside the copies, named for the reason.
    """
    db, folder = open_tables(spark, tables_dir), run_dir(spark, "clean_tables")
    counts = []
    for name in KEYS:
        table = getattr(db, name)
        write_judged(judge_rows(table, name), f"{folder}/{name}")
        judged = read_judged(spark, f"{folder}/{name}", name)
        kept = F.count_if(F.col("reason") == CLEAN)
        left = judged.agg(F.count("*").alias("left"), kept.alias("kept"))
        read = table.agg(F.count("*").alias("rows_read"))
        # Both sides are a single row.
        both = read.withColumn("one", F.lit(1)).join(left.withColumn("one", F.lit(1)), "one")
        repeats, quarantined = F.col("rows_read") - F.col("left"), F.col("left") - F.col("kept")
        counts.append(both.select(F.lit(name).alias("table_name"), "rows_read", repeats.alias("repeats"), quarantined.alias("quarantined"), "kept"))
    return reduce(DataFrame.unionAll, counts)


def _counts(name: str, rows: str, key: str, usable: str = "true") -> str:
    """Counts of one table, given its rows without repeats."""
    return f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
  (SELECT count(*) FROM {name}) - count(*) AS repeats,
  count(*) FILTER (WHERE NOT usable OR sharing > 1) AS quarantined,
  count(*) FILTER (WHERE usable AND sharing = 1) AS kept
FROM (SELECT usable, count(*) FILTER (WHERE usable) OVER (PARTITION BY {key}) AS sharing
      FROM (SELECT *, {usable} AS usable FROM ({rows})))"""


_LOT_KEY = "upper(trim(sale_id)) AS sale_id, upper(trim(lot_number)) AS lot_number"

# Per table: rows read, repeats, rows without a client or with a shared key, and the rest.
CLEAN_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _counts("auction_clients", "SELECT DISTINCT * REPLACE (upper(trim(client_id)) AS client_id) FROM auction_clients", "client_id"),
        _counts(
            "registrations",
            "SELECT DISTINCT day_id, paddle, upper(trim(client_id)) AS client_id FROM registrations",
            "day_id, paddle",
            "client_id IS NOT NULL",
        ),
        _counts("lots", f"SELECT DISTINCT * REPLACE ({_LOT_KEY}) FROM lots", "sale_id, lot_number"),
        _counts("lot_results", f"SELECT DISTINCT * REPLACE ({_LOT_KEY}) FROM lot_results", "entry_id"),
    ]
)
