"""Lot pricing, lookups, counts, deletion and the clustered layout."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from yardbook.functions import canon
from yardbook.operators import lots as O
from yardbook.operators.changes import delete_where
from yardbook.operators.layout import lookup_clustered, read_clustered_lots, write_clustered_lots
from yardbook.operators.results import last_entered_key
from yardbook.plans.sql import PRICE, PRICED_LOTS
from yardbook.session import open_tables, table_bytes
from yardbook.sources.tables import LOT_COLUMNS, table_path
from yardbook.workspace import is_complete, run_dir

# Key pairs fetched by the lookup job: one cattle lot and one sheep lot.
LOOKUP_KEYS = [("C1619", "101"), ("S1620", "260")]
# Sales whose sold lots the listing job shows.
CHECKED_SALES = ["C1619", "S1619"]
# Seller paddle counted by the pair-count job.
PAIR_SELLER = 69
# Lot removed by the delete job, named in lower case as a user may type it.
DELETED_LOT = ("c1619", "889")


def price_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct lot priced: per kg for cattle, per head for sheep."""
    return O.price_lots(open_tables(spark, tables_dir).lots)


def lot_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots fetched by (sale, lot number) for the two checked keys."""
    return O.lot_lookup(open_tables(spark, tables_dir).lots, LOOKUP_KEYS)


def sold_lots_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold lots of the two checked sales with their price."""
    return O.sold_lots_of_sale(open_tables(spark, tables_dir).lots, CHECKED_SALES)


def seller_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cattle lot, sheep lot) pairs in which either lot has the checked seller paddle."""
    return O.seller_pair_count(open_tables(spark, tables_dir).lots, PAIR_SELLER)


def lot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct lot keys per species."""
    return O.lot_counts(open_tables(spark, tables_dir).lots)


def delete_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lots without the deleted lot, written as a new snapshot and read back."""
    lots = open_tables(spark, tables_dir).lots
    sale, lot = DELETED_LOT
    kept = delete_where(lots, (canon("sale_id") == sale.strip().upper()) & (canon("lot_number") == lot.strip().upper()))
    path = f"{run_dir(spark, 'delete_lot')}/lots"
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*LOT_COLUMNS)


# Bytes on disk each file of the clustered copy should hold; a task sorts one in memory.
CLUSTERED_FILE_BYTES = 32 * 1024 * 1024


def _write_layout(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the clustered copy, with as many key ranges (files) as the size of the lots table asks for."""
    lots_bytes = table_bytes(spark, table_path(tables_dir, "lots"))
    files = max(spark.sparkContext.defaultParallelism, math.ceil(lots_bytes / CLUSTERED_FILE_BYTES))
    write_clustered_lots(open_tables(spark, tables_dir).lots, path, files=files)


def clustered_lot_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots rewritten split by species and range-clustered by key, read back.

    Each file holds about ``CLUSTERED_FILE_BYTES``, and a key lookup reads one.
    """
    path = f"{run_dir(spark, 'clustered_lot_layout')}/lots"
    _write_layout(spark, tables_dir, path)
    return read_clustered_lots(spark, path)


def indexed_lot_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two checked lots and the lot last keyed in, fetched from the clustered copy.

    A named run writes the copy once; later lookups under that name only read it, until the
    lots table changes.
    """
    path = f"{run_dir(spark, 'indexed_lot_lookup', inputs=[table_path(tables_dir, 'lots')])}/lots"
    if not is_complete(spark, path):
        _write_layout(spark, tables_dir, path)
    keys = LOOKUP_KEYS + last_entered_key(open_tables(spark, tables_dir).lot_results)
    return lookup_clustered(spark, path, keys).distinct()


# Every distinct lot with its price.
PRICE_LOTS_SQL = f"""SELECT sale_id, lot_number, species, quantity, avg_weight_kg, unit_price, passed_in, {PRICE} AS price
FROM (SELECT DISTINCT * FROM lots)"""

# Distinct lots rows of the two checked keys.
LOT_LOOKUP_SQL = """SELECT DISTINCT * FROM lots
WHERE (upper(trim(sale_id)) = 'C1619' AND upper(trim(lot_number)) = '101')
   OR (upper(trim(sale_id)) = 'S1620' AND upper(trim(lot_number)) = '260')"""

# Distinct lots rows of the two checked keys and of the lot last keyed in.
INDEXED_LOT_LOOKUP_SQL = """WITH k AS (
  SELECT 'C1619' AS s, '101' AS l UNION SELECT 'S1620', '260' UNION
  (SELECT upper(trim(sale_id)), upper(trim(lot_number)) FROM lot_results
   ORDER BY entered_at DESC NULLS LAST, entry_id DESC NULLS LAST LIMIT 1))
SELECT DISTINCT lots.* FROM lots JOIN k ON upper(trim(sale_id)) = k.s AND upper(trim(lot_number)) = k.l"""

# Sold lots of sales C1619 and S1619.
SOLD_LOTS_OF_SALE_SQL = f"""WITH {PRICED_LOTS}
SELECT sale_id, lot_number, species, quantity, seller_paddle, buyer_paddle, price FROM priced
WHERE upper(trim(sale_id)) IN ('C1619', 'S1619') AND price IS NOT NULL"""

# Literal pair count over the distinct lots (a cross join, fine at test sizes).
SELLER_PAIR_COUNT_SQL = """WITH d AS (SELECT DISTINCT * FROM lots)
SELECT CAST(count(*) AS BIGINT) AS pairs FROM d c, d s
WHERE c.species = 'cattle' AND s.species = 'sheep' AND (c.seller_paddle = 69 OR s.seller_paddle = 69)"""

# Rows and distinct canonical keys per species.
LOT_COUNTS_SQL = """SELECT species, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (upper(trim(sale_id)), upper(trim(lot_number)))) AS BIGINT) AS distinct_lots
FROM lots GROUP BY species"""

# Lots without lot 889 of sale C1619.
DELETE_LOT_SQL = """SELECT * FROM lots
WHERE NOT coalesce(upper(trim(sale_id)) = 'C1619' AND upper(trim(lot_number)) = '889', false)"""

# The clustered copy holds exactly the lots rows.
CLUSTERED_LOT_LAYOUT_SQL = "SELECT * FROM lots"
