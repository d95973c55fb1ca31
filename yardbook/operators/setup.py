"""Opening auction days and loading their uploaded clients and presale lots.

Each step takes the current tables and a batch of input rows and returns the
rows to append plus the rejected input rows with a reason.  Appends never
duplicate a key already in the table or repeated in the batch, so running a
step again over its own output appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions import LOT_TYPES, canon, sale_code, time_of_day
from yardbook.operators.joins import broadcast_if_small
from yardbook.operators.changes import align_to
from yardbook.sources.tables import LOTS


@dataclass
class Appended:
    """Rows to append to one or more tables, and the rejected input rows."""

    rows: DataFrame
    rejects: DataFrame


@dataclass
class NewAuctions:
    days: DataFrame
    sales: DataFrame
    rejects: DataFrame


def _flag(df: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
    """Left-join a distinct key table and add a boolean ``name``: key present."""
    marked = keys.select(*on).distinct().withColumn(name, F.lit(True))
    return df.join(marked, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def create_auctions(
    requests: DataFrame, days: DataFrame, opened_at: Column | None = None, saleyards: DataFrame | None = None
) -> NewAuctions:
    """Turn requests into one new day and one or two new sales per valid request.

    The lot type is trimmed and lower-cased.  Unknown or missing lot types,
    missing dates and day ids that already exist are rejected; equal requests
    count once, and a day with differing valid requests is rejected whole.
    ``start_time`` is the time of day the sales are opened.  A new day is held at
    the yard that ``saleyards`` (``day_id``, ``saleyard``) has for it, else 'unknown'.
    """
    lt = F.lower(F.trim("lot_type"))
    req = _flag(requests.withColumn("lot_kind", lt), days, ["day_id"], "_exists")
    reason = (
        F.when(F.col("lot_kind").isNull(), F.lit("missing lot type"))
        .when(~F.col("lot_kind").isin(list(LOT_TYPES)), F.lit("unknown lot type"))
        .when(F.col("auction_date").isNull(), F.lit("missing auction date"))
        .when(F.col("_exists"), F.lit("day already exists"))
    )
    req = req.withColumn("reason", reason)
    valid = req.where(F.col("reason").isNull()).select("day_id", "auction_date", "lot_kind").distinct()
    clash = valid.groupBy("day_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("day_id")
    req = _flag(req, clash, ["day_id"], "_clash").withColumn(
        "reason",
        F.coalesce(F.col("reason"), F.when(F.col("_clash"), F.lit("conflicting requests for the day"))),
    )
    ok = valid.join(clash, "day_id", "left_anti")
    species = F.explode(
        F.when(F.col("lot_kind") == "both", F.array(F.lit("cattle"), F.lit("sheep"))).otherwise(
            F.array(F.col("lot_kind"))
        )
    )
    sales = ok.select("day_id", "auction_date", species.alias("species")).select(
        sale_code("species", "day_id").alias("sale_id"),
        "species",
        "day_id",
        "auction_date",
        time_of_day(opened_at).alias("start_time"),
    )
    yard = F.lit("unknown")
    new_days = ok
    if saleyards is not None:
        new_days = ok.join(saleyards.select("day_id", "saleyard"), "day_id", "left")
        yard = F.coalesce("saleyard", yard)
    new_days = new_days.select("day_id", "auction_date", yard.alias("saleyard"))
    rejects = req.where(F.col("reason").isNotNull()).select(*requests.columns, "reason")
    return NewAuctions(new_days, sales, rejects)


def register_clients(staged: DataFrame, open_days: DataFrame, registrations: DataFrame) -> Appended:
    """Registrations to append from staged ``(day_id, paddle, client_id)`` rows.

    A row is appended if its day is open and its (day, paddle) is not yet
    registered; only registrations of the staged days are read for that.  Equal staged rows count once; a (day, paddle) staged with two
    client ids is rejected for every line that carries it.
    """
    distinct_rows = staged.select("day_id", "paddle", "client_id").distinct()
    clash = distinct_rows.groupBy("day_id", "paddle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    s = _flag(staged, open_days, ["day_id"], "_open")
    s = _flag(s, clash, ["day_id", "paddle"], "_clash")
    staged_days = broadcast_if_small(staged.select("day_id").distinct())
    taken = registrations.select("day_id", "paddle").join(staged_days, "day_id", "left_semi")
    s = _flag(s, taken, ["day_id", "paddle"], "_taken")
    s = s.withColumn(
        "reason",
        F.when(~F.col("_open"), F.lit("day not opened"))
        .when(F.col("_clash"), F.lit("paddle staged for two clients"))
        .when(F.col("_taken"), F.lit("paddle already registered")),
    )
    rows = s.where(F.col("reason").isNull()).select("day_id", "paddle", "client_id").distinct()
    rejects = s.where(F.col("reason").isNotNull()).select(*staged.columns, "reason")
    return Appended(rows, rejects)


# Fields of a staged lot that come from its file line.
_FILE_FIELDS = [
    "lot_number",
    "seller_paddle",
    "agent_id",
    "auctioneer_id",
    "breed",
    "sex",
    "age",
    "quantity",
    "avg_weight_kg",
    "reserve",
    "buyer_paddle",
    "unit_price",
    "passed_in",
]

# Columns a presale load fills; the results (weight, buyer, price, passed-in) stay empty.
_PRESALE_COLUMNS = [
    "sale_id",
    "lot_number",
    "species",
    "day_id",
    "seller_paddle",
    "agent_id",
    "auctioneer_id",
    "breed",
    "sex",
    "age",
    "quantity",
    "reserve",
]


def load_presale_lots(staged: DataFrame, open_sales: DataFrame, lots: DataFrame) -> Appended:
    """Lots to append from staged presale lots of open sales.

    ``open_sales`` has ``(sale_id, species, day_id)``.  A row is appended if its
    sale is open and its canonical (sale, lot number) is not in ``lots``; the
    lot keys are first narrowed to the staged sales by a broadcast semi join,
    so the existing lots are never shuffled.  Rows
    equal in every file field count once; a key staged with differing fields
    is rejected whole.  Results (weight, buyer, price, passed-in) stay empty.
    """
    keyed = staged.withColumns({"sale_key": canon("sale_id"), "lot_key": canon("lot_number")})
    versions = keyed.select("sale_key", "lot_key", *_FILE_FIELDS).distinct()
    clash = versions.groupBy("sale_key", "lot_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sales = open_sales.select(canon("sale_id").alias("sale_key"), F.col("species").alias("_species")).distinct()
    staged_sales = broadcast_if_small(keyed.select("sale_key").distinct())
    existing = lots.select(canon("sale_id").alias("sale_key"), canon("lot_number").alias("lot_key")).join(
        staged_sales, "sale_key", "left_semi"
    )
    s = keyed.join(sales, "sale_key", "left")
    s = _flag(s, clash, ["sale_key", "lot_key"], "_clash")
    s = _flag(s, existing, ["sale_key", "lot_key"], "_taken")
    s = s.withColumn(
        "reason",
        F.when(F.col("_species").isNull(), F.lit("sale not opened"))
        .when(F.col("_clash"), F.lit("lot staged with differing fields"))
        .when(F.col("_taken"), F.lit("lot already loaded")),
    )
    ok = s.where(F.col("reason").isNull()).withColumn("species", F.col("_species"))
    rows = align_to(ok.select(*_PRESALE_COLUMNS), LOTS).distinct()
    rejects = s.where(F.col("reason").isNotNull()).select(*staged.columns, "reason")
    return Appended(rows, rejects)


def day_summary(
    new_days: DataFrame,
    new_sales: DataFrame,
    registrations_added: DataFrame,
    lots_added: DataFrame,
    rejected_lines: DataFrame,
) -> DataFrame:
    """Per opened day: sales, registrations and lots added, and rejected lines."""
    sales = new_sales.groupBy("day_id").agg(F.count(F.lit(1)).alias("sales"))
    regs = registrations_added.groupBy("day_id").agg(F.count(F.lit(1)).alias("registrations_added"))
    lots = lots_added.groupBy("day_id").agg(
        F.count_if(F.col("species") == "cattle").alias("cattle_lots_added"),
        F.count_if(F.col("species") == "sheep").alias("sheep_lots_added"),
    )
    rej = rejected_lines.select("day_id", "file_name", "line_number").distinct().groupBy("day_id").agg(
        F.count(F.lit(1)).alias("rejected_lines")
    )
    out = new_days.select("day_id").distinct()
    for part in (sales, regs, lots, rej):
        out = out.join(part, "day_id", "left")
    counts = ["sales", "registrations_added", "cattle_lots_added", "sheep_lots_added", "rejected_lines"]
    return out.select("day_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
