"""Sale-day result entries: the latest entry per lot sets its result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions import canon
from yardbook.operators.joins import broadcast_if_small
from yardbook.operators.lots import keyed_lots
from yardbook.sources.tables import LOT_COLUMNS

RESULT_COLUMNS = ["buyer_paddle", "unit_price", "passed_in"]


def current_results(entries: DataFrame) -> DataFrame:
    """The current entry per canonical lot key: latest ``entered_at``, then highest ``entry_id``.

    ``max`` over a struct ordered (entered_at, entry_id, ...) is a partial
    aggregate, independent of entry order and of entries re-sent whole.
    """
    return (
        entries.groupBy(canon("sale_id").alias("sale_key"), canon("lot_number").alias("lot_key"))
        .agg(F.max(F.struct("entered_at", "entry_id", *RESULT_COLUMNS)).alias("cur"))
        .select("sale_key", "lot_key", "cur.*")
    )


def lot_keys(lots: DataFrame) -> DataFrame:
    """Distinct canonical (sale_key, lot_key) of the lots."""
    keys = lots.select(canon("sale_id").alias("sale_key"), canon("lot_number").alias("lot_key"))
    return keys.repartition("sale_key", "lot_key").distinct()


def unknown_entries(entries: DataFrame, lots: DataFrame) -> DataFrame:
    """Entries whose lot key names no lot, re-sent copies once, with a reason.

    Only the lots of the sales the entries name are read for the check: their
    keys are narrowed by a broadcast semi join before they are deduplicated.
    """
    keyed = entries.dropDuplicates(["entry_id"]).withColumns(
        {"sale_key": canon("sale_id"), "lot_key": canon("lot_number")}
    )
    sales = broadcast_if_small(keyed.select("sale_key").distinct())
    known = lot_keys(lots.withColumn("sale_key", canon("sale_id")).join(sales, "sale_key", "left_semi"))
    return (
        keyed.join(known, ["sale_key", "lot_key"], "left_anti")
        .drop("sale_key", "lot_key")
        .withColumn("reason", F.lit("unknown lot"))
    )


def set_results(lots: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct lots after the results in ``current``, one row per canonical key, replaced theirs.

    The lots are shuffled once, by key: copies are dropped, results joined and rows
    that these made equal dropped where the lots then are.
    """
    new = current.select(
        "sale_key", "lot_key", *[F.col(c).alias(f"_new_{c}") for c in RESULT_COLUMNS], F.lit(True).alias("_hit")
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    merged = keyed_lots(lots).join(new, ["sale_key", "lot_key"], "left").withColumns(
        {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in RESULT_COLUMNS}
    )
    return merged.select("sale_key", "lot_key", *LOT_COLUMNS).distinct().select(*LOT_COLUMNS)


def apply_lot_results(lots: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct lots after the current entry of each key replaced its result."""
    return set_results(lots, current_results(entries))


def last_entered_key(entries: DataFrame) -> list[tuple[str, str]]:
    """The (sale, lot) of the entry made last, or nothing if it names no lot."""
    last = entries.orderBy(F.desc("entered_at"), F.desc("entry_id")).select("sale_id", "lot_number").first()
    return [tuple(last)] if last and None not in last else []


def passed_in_reserve_gap(lots: DataFrame, entries: DataFrame) -> DataFrame:
    """Passed-in lots with their reserve, the last price entered and the gap between them.

    The latest entry of a lot decides whether it is passed in; its latest entry with a
    price gives the price.  A lot without such an entry keeps what the lots table stores.
    """
    order = ["entered_at", "entry_id"]
    last = entries.groupBy(canon("sale_id").alias("sale_key"), canon("lot_number").alias("lot_key")).agg(
        F.max(F.struct(*order, "passed_in")).alias("latest"),
        F.max(F.when(F.col("unit_price").isNotNull(), F.struct(*order, "unit_price"))).alias("priced"),
    )
    merged = keyed_lots(lots).join(last, ["sale_key", "lot_key"], "left")
    passed = F.when(F.col("latest").isNotNull(), F.col("latest.passed_in")).otherwise(F.col("passed_in"))
    price = F.coalesce("priced.unit_price", "unit_price")
    return merged.where(passed).select(
        "sale_id",
        "lot_number",
        "species",
        "breed",
        "quantity",
        "reserve",
        price.alias("last_price"),
        (F.col("reserve") - price).cast("decimal(9,2)").alias("gap"),
    )
