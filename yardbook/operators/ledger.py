"""Amounts sold and bought, attendance and party totals.

The totals are computed from the current lots in one pass over all keys.  Lot
sides are aggregated per ``(day_id, paddle)`` before they meet the
registrations, so a heavy buyer's many lots become one row before any join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions import canon, lot_type_species, paddle_from_text, round_whole, trailing_year_dates
from yardbook.functions.columns import now_in_session
from yardbook.functions.columns import MONEY
from yardbook.operators.lots import distinct_lots, sold_lots, with_price
from yardbook.operators.parties import client_ids, registered_paddles, resolved_paddles

ROLE_PADDLE = {"seller": "seller_paddle", "buyer": "buyer_paddle"}


def paddle_sides(priced: DataFrame) -> DataFrame:
    """``(day_id, paddle, sold, bought)``: each priced lot as a seller row and a buyer row.

    ``inline`` expands the two sides in one pass; rows without a paddle are dropped.
    """
    return priced.select(
        "day_id",
        F.inline(
            F.array(
                F.struct(
                    F.col("seller_paddle").alias("paddle"),
                    F.col("price").alias("sold"),
                    F.lit(None).cast(MONEY).alias("bought"),
                ),
                F.struct(
                    F.col("buyer_paddle").alias("paddle"),
                    F.lit(None).cast(MONEY).alias("sold"),
                    F.col("price").alias("bought"),
                ),
            )
        ),
    ).where(F.col("paddle").isNotNull())


def paddle_amounts(priced: DataFrame) -> DataFrame:
    """``(day_id, paddle, sold, bought)`` summed over priced lots; a side with none stays NULL."""
    return paddle_sides(priced).groupBy("day_id", "paddle").agg(
        F.sum("sold").cast(MONEY).alias("sold"), F.sum("bought").cast(MONEY).alias("bought")
    )


def ledger_from_amounts(amounts: DataFrame, registrations: DataFrame, clients: DataFrame) -> DataFrame:
    """Registrations that name a known client, with their summed amounts."""
    regs = registered_paddles(registrations, clients)
    return regs.join(amounts, ["day_id", "paddle"], "left").select(
        "day_id", "paddle", "client_id", "sold", "bought"
    )


def day_ledger(
    lots: DataFrame,
    registrations: DataFrame,
    clients: DataFrame,
    species: Sequence[str] = ("cattle", "sheep"),
) -> DataFrame:
    """Amount each registration sold and bought on its day.

    ``species=("cattle",)`` counts cattle only, the as-written form.  The sides are independent: a lot credits its seller even if its
    buyer does not resolve.
    """
    return ledger_from_amounts(paddle_amounts(sold_lots(lots, list(species))), registrations, clients)


def snapshot_ledger(lots: DataFrame, registrations: DataFrame, clients: DataFrame) -> DataFrame:
    """The day ledger of lots that hold no row twice, such as a snapshot after results; they are not shuffled."""
    priced = with_price(lots.where(F.col("species").isin("cattle", "sheep"))).where(F.col("price").isNotNull())
    return ledger_from_amounts(paddle_amounts(priced), registrations, clients)


def totals_from_ledger(ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Lifetime ``total_sold`` and ``total_bought`` per client id, NULL if none."""
    per_client = ledger.groupBy("client_id").agg(
        F.sum("sold").cast(MONEY).alias("total_sold"), F.sum("bought").cast(MONEY).alias("total_bought")
    )
    return client_ids(clients).join(per_client, "client_id", "left")


def client_totals(
    lots: DataFrame,
    registrations: DataFrame,
    clients: DataFrame,
    species: Sequence[str] = ("cattle", "sheep"),
) -> DataFrame:
    """Lifetime amounts sold and bought per client, every client listed."""
    return totals_from_ledger(day_ledger(lots, registrations, clients, species), clients)


def _window_days(days: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    first, last = trailing_year_dates(as_of or now_in_session(days.sparkSession))
    return days.where(F.col("auction_date").between(F.lit(first), F.lit(last))).select("day_id")


def attendance(
    registrations: DataFrame, days: DataFrame, clients: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """Registrations per client on days in the year up to ``as_of`` (default: now); 0 if none.

    Counts distinct (day, paddle) registrations, not days, and a paddle given
    to two clients counts for each of them.
    """
    regs = (
        registrations.select("day_id", "paddle", canon("client_id").alias("client_id"))
        .where(F.col("client_id").isNotNull())
        .join(_window_days(days, as_of), "day_id", "left_semi")
        .distinct()
    )
    counts = regs.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    return client_ids(clients).join(counts, "client_id", "left").select(
        "client_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("auctions_attended")
    )


def attendance_as_written(
    registrations: DataFrame, days: DataFrame, clients: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """As-written attendance: registrations in the window holding
    the paddle number of the client's latest registration, whoever held it."""
    latest = (
        registrations.select("day_id", "paddle", canon("client_id").alias("client_id"))
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.max(F.struct("day_id", "paddle")).alias("last"))
        .select("client_id", F.col("last.paddle").alias("paddle"))
    )
    per_paddle = (
        registrations.select("day_id", "paddle")
        .join(_window_days(days, as_of), "day_id", "left_semi")
        .distinct()
        .groupBy("paddle")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        client_ids(clients)
        .join(latest, "client_id", "left")
        .join(per_paddle, "paddle", "left")
        .select("client_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("auctions_attended"))
    )


def recent_registrations(
    registrations: DataFrame, days: DataFrame, client_id: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """One client's registrations on days in the year up to ``as_of`` (default: now), with dates."""
    first, last = trailing_year_dates(as_of or now_in_session(days.sparkSession))
    in_window = days.where(F.col("auction_date").between(F.lit(first), F.lit(last))).select(
        "day_id", "auction_date"
    )
    return (
        registrations.where(canon("client_id") == client_id.strip().upper())
        .select("day_id", "paddle")
        .distinct()
        .join(in_window, "day_id")
        .select("day_id", "paddle", "auction_date")
    )


def party_totals(lots: DataFrame, registrations: DataFrame, role: str, lot_type: str) -> DataFrame:
    """Money value of the lots each client sold (``role="seller"``) or bought.

    One row per client that is the resolved party of at least one lot of the
    type, sold or not; the total is NULL if none of them sold.  Cents are kept.
    """
    paddle = ROLE_PADDLE[role]
    species = list(lot_type_species(lot_type))
    d = with_price(distinct_lots(lots.where(F.col("species").isin(species))))
    per_key = d.where(F.col(paddle).isNotNull()).groupBy("day_id", F.col(paddle).alias("paddle")).agg(
        F.sum("price").alias("total")
    )
    return (
        per_key.join(resolved_paddles(registrations), ["day_id", "paddle"])
        .groupBy("client_id")
        .agg(F.sum("total").cast(MONEY).alias("total"))
    )


def _as_written_total(lot_type: str) -> Column:
    species = lot_type_species(lot_type)
    parts = [F.col(f"sum_{s}") for s in species]
    total = parts[0] if len(parts) == 1 else parts[0] + parts[1]
    return round_whole(total)


def _species_sums(d: DataFrame, species: Sequence[str]) -> list[Column]:
    return [
        F.sum(F.when(F.col("species") == s, F.col("price"))).alias(f"sum_{s}") for s in species
    ]


def _known_lot_type(lot_type: str) -> bool:
    try:
        lot_type_species(lot_type)
    except ValueError:
        return False
    return True


def party_totals_as_written(lots: DataFrame, role: str, lot_type: str) -> DataFrame:
    """As-written party totals: by paddle number across all days.

    For ``both`` the cattle and sheep sums are added, which is NULL when
    either is NULL, and the result is rounded once to a whole number.  An
    unknown lot type gives 0 for every paddle.
    """
    paddle = ROLE_PADDLE[role]
    if not _known_lot_type(lot_type):
        return (
            distinct_lots(lots).where(F.col(paddle).isNotNull())
            .select(F.col(paddle).alias("paddle")).distinct()
            .withColumn("total", F.lit(0).cast("bigint"))
        )
    species = lot_type_species(lot_type)
    d = with_price(distinct_lots(lots.where(F.col("species").isin(list(species)))))
    per_paddle = d.where(F.col(paddle).isNotNull()).groupBy(F.col(paddle).alias("paddle")).agg(
        *_species_sums(d, species)
    )
    return per_paddle.select("paddle", _as_written_total(lot_type).alias("total"))


def one_party_total_as_written(lots: DataFrame, role: str, lot_type: str, party: str | None) -> DataFrame:
    """As-written total for one party named by paddle text: one row, always.

    An unknown lot type gives a total of 0.
    """
    paddle = ROLE_PADDLE[role]
    if not _known_lot_type(lot_type):
        return lots.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("total"))
    species = lot_type_species(lot_type)
    d = with_price(
        distinct_lots(
            lots.where(F.col("species").isin(list(species)) & (F.col(paddle) == paddle_from_text(party)))
        )
    )
    return d.agg(*_species_sums(d, species)).select(_as_written_total(lot_type).alias("total"))
