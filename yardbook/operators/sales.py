"""Sale clearance and agent sales: how much of what was offered sold, and for how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions import canon
from yardbook.functions.columns import MONEY
from yardbook.operators.lots import distinct_lots, with_price
from yardbook.operators.parties import resolved_paddles


def _lot_measures() -> list:
    sold = F.col("price").isNotNull()
    return [
        F.count(F.lit(1)).alias("lots_offered"),
        F.count_if(sold).alias("lots_sold"),
        F.count_if(F.col("passed_in") == F.lit(True)).alias("lots_passed_in"),
        F.sum("quantity").cast("bigint").alias("head_offered"),
        F.sum(F.when(sold, F.col("quantity"))).cast("bigint").alias("head_sold"),
        F.sum("price").cast(MONEY).alias("value_sold"),
    ]


_COUNTS = ["lots_offered", "lots_sold", "lots_passed_in", "head_offered", "head_sold"]


def _zero_counts(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in _COUNTS})


def sale_summary(lots: DataFrame, sales: DataFrame, days: DataFrame) -> DataFrame:
    """Per sale: lots and head offered and sold, lots passed in, and the value sold.

    One row per sale of the sales table, on its day's date; counts are 0 and
    the value NULL for a sale without lots.  Lots are aggregated per sale
    before they meet the sales table, so the join sees one row per sale.
    """
    per_sale = (
        with_price(distinct_lots(lots)).groupBy(canon("sale_id").alias("sale_key")).agg(*_lot_measures())
    )
    dated = sales.join(days.select("day_id", "auction_date", "saleyard"), "day_id", "left")
    out = dated.withColumn("sale_key", canon("sale_id")).join(per_sale, "sale_key", "left")
    return _zero_counts(out).select(
        "sale_id", "species", "day_id", "auction_date", "saleyard", *_COUNTS, "value_sold"
    )


def sale_dates(sales: DataFrame, days: DataFrame) -> DataFrame:
    """``(sale_key, auction_date)`` of the sales whose day is known."""
    return sales.join(days, "day_id").select(canon("sale_id").alias("sale_key"), "auction_date").distinct()


def agent_sales(lots: DataFrame, agents: DataFrame, sales: DataFrame, days: DataFrame) -> DataFrame:
    """Per stock agent and year: lots and head offered and sold, lots passed in, value sold.

    One row per canonical agent id of the agents table and year in which the agent
    offered lots.  Lots are summed per agent and sale before they meet the sales' dates,
    so an agent holding a large share of all lots is one row per sale by then.
    """
    per_sale = (
        with_price(distinct_lots(lots))
        .groupBy(canon("agent_id").alias("agent_id"), canon("sale_id").alias("sale_key"))
        .agg(*_lot_measures())
    )
    names = agents.where(F.col("agent_id").isNotNull()).groupBy(canon("agent_id").alias("agent_id")).agg(
        F.min_by("full_name", "agent_id").alias("full_name"),
        F.min_by("firm", "agent_id").alias("firm"),
    )
    per_year = (
        per_sale.join(sale_dates(sales, days), "sale_key")
        .groupBy("agent_id", F.year("auction_date").alias("year"))
        .agg(*[F.sum(c).alias(c) for c in _COUNTS], F.sum("value_sold").cast(MONEY).alias("value_sold"))
    )
    return _zero_counts(names.join(per_year, "agent_id")).select(
        "agent_id", "full_name", "firm", "year", *_COUNTS, "value_sold"
    )


def market_report(lots: DataFrame, sales: DataFrame, days: DataFrame) -> DataFrame:
    """Per month, species and breed: lots and head sold, price range, and average price with its monthly change.

    The average is per kg for cattle and per head for sheep.  The change is NULL unless
    the breed sold in the calendar month before too.
    """
    units = F.col("quantity") * F.when(F.col("species") == "cattle", F.col("avg_weight_kg")).otherwise(F.lit(1))
    group = ["species", "breed"]
    per_sale = (
        with_price(distinct_lots(lots))
        .where(F.col("price").isNotNull())
        .withColumns({"breed": F.lower(F.trim("breed")), "sale_key": canon("sale_id"), "units": units})
        .groupBy("sale_key", *group)
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.sum("quantity").alias("head"),
            F.sum("price").alias("value"),
            F.sum("units").alias("units"),
            F.min("unit_price").alias("low_price"),
            F.max("unit_price").alias("high_price"),
        )
    )
    monthly = (
        per_sale.join(sale_dates(sales, days), "sale_key")
        .groupBy(F.trunc("auction_date", "month").alias("month"), *group)
        .agg(
            F.sum("lots").alias("lots"),
            F.sum("head").alias("head"),
            F.try_divide(F.sum("value").cast("double"), F.sum("units").cast("double")).alias("avg_price"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
    )
    before = Window.partitionBy(*group).orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    change = F.when(follows, F.col("avg_price") - F.lag("avg_price").over(before))
    return monthly.withColumn("price_change", change)


def buyer_activity_by_year(lots: DataFrame, registrations: DataFrame, days: DataFrame) -> DataFrame:
    """Per client and calendar year: days attended and lots, head and value bought.

    A client-year appears when the client holds a registration on a day of
    that year.  Purchases resolve through the lot's own day and buyer paddle
    and are summed per (day, paddle) before they meet the registrations.
    """
    year_of = days.select("day_id", F.year("auction_date").alias("year"))
    bought = (
        with_price(distinct_lots(lots))
        .where(F.col("price").isNotNull() & F.col("buyer_paddle").isNotNull())
        .groupBy("day_id", F.col("buyer_paddle").alias("paddle"))
        .agg(
            F.count(F.lit(1)).alias("lots_bought"),
            F.sum("quantity").alias("head_bought"),
            F.sum("price").alias("value_bought"),
        )
        .join(resolved_paddles(registrations), ["day_id", "paddle"])
        .join(year_of, "day_id")
        .groupBy("client_id", "year")
        .agg(
            F.sum("lots_bought").cast("bigint").alias("lots_bought"),
            F.sum("head_bought").cast("bigint").alias("head_bought"),
            F.sum("value_bought").cast(MONEY).alias("value_bought"),
        )
    )
    attended = (
        registrations.select("day_id", canon("client_id").alias("client_id"))
        .where(F.col("client_id").isNotNull())
        .distinct()
        .join(year_of, "day_id")
        .groupBy("client_id", "year")
        .agg(F.count(F.lit(1)).alias("days_attended"))
    )
    return attended.join(bought, ["client_id", "year"], "left").select(
        "client_id",
        "year",
        "days_attended",
        F.coalesce("lots_bought", F.lit(0)).cast("bigint").alias("lots_bought"),
        F.coalesce("head_bought", F.lit(0)).cast("bigint").alias("head_bought"),
        "value_bought",
    )
