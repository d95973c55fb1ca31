"""Lot-level operators: pricing, lookups, counts and the pair count."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions import canon, lot_price
from yardbook.sources.tables import LOT_COLUMNS


def distinct_lots(lots: DataFrame) -> DataFrame:
    """Lots with exact repeated rows counted once.

    Lots are dealt out by key before copies are looked for: a task then holds the
    different rows of its own share, however many rows a file keeps together, and
    one of each group of copies.
    """
    return lots.select(*LOT_COLUMNS).repartition("sale_id", "lot_number").distinct()


def keyed_lots(lots: DataFrame) -> DataFrame:
    """Distinct lots with their canonical ``sale_key`` and ``lot_key``.

    They are dealt out by these keys, so a join on them does not move the lots again.
    """
    keyed = lots.select(*LOT_COLUMNS).withColumns({"sale_key": canon("sale_id"), "lot_key": canon("lot_number")})
    return keyed.repartition("sale_key", "lot_key").distinct()


def with_price(lots: DataFrame) -> DataFrame:
    """Adds ``price`` (see :func:`yardbook.functions.lot_price`)."""
    return lots.withColumn("price", lot_price())


def sold_lots(lots: DataFrame, species: Sequence[str] | None = None) -> DataFrame:
    """Distinct lots that have a price, optionally of some species only."""
    d = lots.where(F.col("species").isin(list(species))) if species else lots
    return with_price(distinct_lots(d)).where(F.col("price").isNotNull())


def price_lots(lots: DataFrame) -> DataFrame:
    """Every distinct lot with its price; NULL price means not sold."""
    return with_price(distinct_lots(lots)).select(
        "sale_id",
        "lot_number",
        "species",
        "quantity",
        "avg_weight_kg",
        "unit_price",
        "passed_in",
        "price",
    )


def key_match(pairs: Iterable[tuple[str, str]]) -> Column:
    """Predicate: canonical (sale_id, lot_number) equals one of the pairs."""
    cond = F.lit(False)
    for sale, lot in pairs:
        cond = cond | (
            (canon("sale_id") == sale.strip().upper()) & (canon("lot_number") == lot.strip().upper())
        )
    return cond


def lot_lookup(lots: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Distinct lots rows whose key matches one of the pairs, case and spaces ignored."""
    return distinct_lots(lots.where(key_match(pairs)))


def sold_lots_of_sale(lots: DataFrame, sale_ids: Iterable[str]) -> DataFrame:
    """Sold distinct lots of the named sales, with their price."""
    keys = [s.strip().upper() for s in sale_ids]
    return sold_lots(lots.where(canon("sale_id").isin(keys))).select(
        "sale_id", "lot_number", "species", "quantity", "seller_paddle", "buyer_paddle", "price"
    )


def lot_counts(lots: DataFrame) -> DataFrame:
    """Rows and distinct canonical lot keys per species."""
    keyed = lots.select("species", canon("sale_id").alias("s"), canon("lot_number").alias("l"))
    per_key = keyed.groupBy("species", "s", "l").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("species").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.when(F.col("s").isNotNull() & F.col("l").isNotNull(), 1)).alias("distinct_lots"),
    )


def seller_pair_count(lots: DataFrame, paddle: int) -> DataFrame:
    """Number of (cattle lot, sheep lot) pairs where either lot has the seller paddle.

    Counted in closed form, ``mc*ns + (nc-mc)*ms``, from four counts over the
    distinct lots: one aggregation instead of a cross join.
    """
    d = distinct_lots(lots.where(F.col("species").isin("cattle", "sheep")))
    hit = F.coalesce(F.col("seller_paddle") == F.lit(paddle), F.lit(False))
    cattle = F.col("species") == "cattle"
    sheep = F.col("species") == "sheep"
    c = d.agg(
        F.count_if(cattle).alias("nc"),
        F.count_if(cattle & hit).alias("mc"),
        F.count_if(sheep).alias("ns"),
        F.count_if(sheep & hit).alias("ms"),
    )
    return c.select(
        (
            F.col("mc") * F.col("ns") + (F.col("nc") - F.col("mc")) * F.col("ms")
        ).cast("bigint").alias("pairs")
    )
