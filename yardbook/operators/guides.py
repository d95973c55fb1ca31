"""Reserves suggested from the prices of comparable lots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions import canon
from yardbook.operators.joins import broadcast_if_small
from yardbook.operators.lots import distinct_lots
from yardbook.workspace import cut_lineage, run_dir

KIND = ["species", "breed_key", "sex_key"]
# A price band holds two to this power of cents.
BAND_BITS = 8


def _yearly_counts(sold: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``lots`` sold in the year before each wanted date, per ``keys``.

    ``sold`` has ``lots`` per ``keys`` and day (``sold_on``); ``wanted`` has a ``sale_date`` and
    some of the keys.  Each year is the difference of two running totals, those at its end and
    at its start, so a lot is counted once however many years it lies in.
    """
    shared = [k for k in keys if k in wanted.columns]
    sold = sold.join(broadcast_if_small(wanted.select(*shared).distinct()), shared, "left_semi")
    start, end = F.add_months("sale_date", -12), F.col("sale_date")
    bounds = F.array(*(F.struct(day.alias("day"), F.lit(sign).alias("sign")) for day, sign in ((start, -1), (end, 1))))
    marks = sold.select(*keys).distinct().join(wanted, shared).select(*keys, "sale_date", F.inline(bounds), F.lit(0).cast("long").alias("lots"))
    sales = sold.select(*keys, F.lit(None).cast("date").alias("sale_date"), F.col("sold_on").alias("day"), F.lit(0).alias("sign"), "lots")
    # A mark comes before the sales of its own day.
    order = Window.partitionBy(*keys).orderBy("day", F.abs("sign").desc())
    so_far = F.sum("lots").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = sales.unionByName(marks).withColumn("so_far", so_far).where("sign != 0")
    return totals.groupBy(*keys, "sale_date").agg(F.sum(F.col("sign") * F.col("so_far")).alias("lots")).where("lots > 0")


def yearly_medians(sold: DataFrame, years: DataFrame, folder: str) -> DataFrame:
    """The exact median unit price of each kind in the year before each wanted date.

    ``sold`` has a lot per row with its kind, ``sale_date`` and ``unit_price``; ``years`` has
    kinds with a ``sale_date``.  Lots are counted by price and day, which is kept in ``folder``.
    Counts by price band tell which band holds the middle; only there single prices are counted.
    """
    cents, day = (F.col("unit_price") * 100).cast("long"), F.col("sale_date").alias("sold_on")
    counts = sold.groupBy(*KIND, F.shiftright(cents, BAND_BITS).alias("band"), cents.alias("cents"), day).agg(F.count("*").alias("lots"))
    by_price = cut_lineage(counts, f"{folder}/prices")

    by_band = by_price.groupBy(*KIND, "band", "sold_on").agg(F.sum("lots").alias("lots"))
    year = Window.partitionBy(*KIND, "sale_date")
    # The middle lots of n are number (n + 1) div 2 and n div 2 + 1, the same one if n is odd.
    middle = "upto >= (total + 1) div 2 and upto - lots < total div 2 + 1"
    bands = (
        _yearly_counts(by_band, years, [*KIND, "band"])
        .withColumns({"total": F.sum("lots").over(year), "upto": F.sum("lots").over(year.orderBy("band"))})
        .where(middle)
        .select(*KIND, "band", "sale_date", "total", (F.col("upto") - F.col("lots")).alias("below"))
    )
    bands = cut_lineage(bands, f"{folder}/bands")
    within = Window.partitionBy(*KIND, "sale_date", "band").orderBy("cents")
    prices = (
        _yearly_counts(by_price, bands.select(*KIND, "band", "sale_date"), [*KIND, "band", "cents"])
        .join(bands, [*KIND, "band", "sale_date"])
        .withColumn("upto", F.col("below") + F.sum("lots").over(within))
        .where(middle)
    )
    median = (F.min("cents") + F.max("cents")).cast("decimal(12,0)") / 200
    return prices.groupBy(*KIND, "sale_date").agg(
        F.max("total").alias("comparable_lots"), F.round(median, 2).cast("decimal(8,2)").alias("guide_price")
    )


def reserve_guide(lots: DataFrame, auctions: DataFrame, auction_days: DataFrame) -> DataFrame:
    """A suggested reserve for every lot awaiting sale.

    A lot awaits sale while it has no buyer, price or passed-in flag.  Comparable are lots sold
    in the year before its sale's date, of the same species, breed and sex; a lot without breed
    has none.  Lots whose sale or day is unknown are left out.
    """
    sales = auctions.join(auction_days, "day_id").select(canon("sale_id").alias("sale_key"), F.col("auction_date").alias("sale_date"))
    keyed = lots.withColumns({"sale_key": canon("sale_id")})
    keys = {"sale_key": canon("sale_id"), "breed_key": canon("breed"), "sex_key": canon("sex")}
    folder = run_dir(lots.sparkSession, "reserve_guide", uuid.uuid4().hex)

    waiting = distinct_lots(keyed.where("buyer_paddle is null and unit_price is null and passed_in is null"))
    waiting = waiting.withColumns(keys).join(broadcast_if_small(sales), "sale_key")
    years = waiting.where("breed_key is not null and sale_date is not null").select(*KIND, "sale_date").distinct()
    years = cut_lineage(years, f"{folder}/years")
    first, last = years.agg(F.add_months(F.min("sale_date"), -12), F.max("sale_date")).first()

    # Lots that no year can hold are left out before copies are looked for.
    near = broadcast_if_small(sales.where((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") < F.lit(last))))
    sold = keyed.where("unit_price is not null and not coalesce(passed_in, false) and breed is not null")
    sold = distinct_lots(sold.join(near, "sale_key", "left_semi")).withColumns(keys).join(near, "sale_key")
    guides = yearly_medians(sold, years, folder)
    columns = ["sale_id", "lot_number", "species", "breed", "sex", "reserve"]
    found = F.coalesce("comparable_lots", F.lit(0)).cast("bigint").alias("comparable_lots")
    return waiting.join(guides, [*KIND, "sale_date"], "left").select(*columns, found, "guide_price")
