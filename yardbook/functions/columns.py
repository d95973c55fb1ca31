"""Column expressions for ids, money, dates and lot types.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Lot-type arguments and the species each one selects.
LOT_TYPES = {
    "cattle": ("cattle",),
    "sheep": ("sheep",),
    "both": ("cattle", "sheep"),
}

# Sale codes start with this letter for each species.
SALE_PREFIX = {"cattle": "C", "sheep": "S"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon(c: Column | str) -> Column:
    """Canonical form of an id: surrounding spaces removed, upper case.

    Ids are stored as typed, so ``abc123 `` and ``ABC123`` name one client.
    """
    return F.upper(F.trim(_col(c)))


def lot_type_species(lot_type: str) -> tuple[str, ...]:
    """Species selected by a lot-type argument (``cattle``, ``sheep`` or ``both``)."""
    key = (lot_type or "").strip().lower()
    if key not in LOT_TYPES:
        raise ValueError(f"unknown lot type {lot_type!r}; expected one of {sorted(LOT_TYPES)}")
    return LOT_TYPES[key]


def lot_price(
    species: Column | str = "species",
    quantity: Column | str = "quantity",
    avg_weight_kg: Column | str = "avg_weight_kg",
    unit_price: Column | str = "unit_price",
    passed_in: Column | str = "passed_in",
) -> Column:
    """Money value of a lot, ``decimal(18,2)``.

    Cattle sell per kilogram (head x average weight x price per kg), sheep per
    head (head x price per head).  The exact decimal product is rounded half up
    to cents.  A passed-in lot, a missing factor or an unknown species gives
    NULL, which is what "not sold" means everywhere else.
    """
    q = _col(quantity)
    u = _col(unit_price)
    sp = _col(species)
    cattle = F.round(q * _col(avg_weight_kg) * u, 2)
    sheep = F.round(q * u, 2)
    value = F.when(sp == "cattle", cattle).when(sp == "sheep", sheep)
    return F.when(_col(passed_in) == F.lit(True), F.lit(None)).otherwise(value).cast(MONEY)


def is_sold(price: Column | str = "price") -> Column:
    """A lot is sold when it has a price."""
    return _col(price).isNotNull()


def round_whole(x: Column | str) -> Column:
    """Round a decimal half away from zero to a whole number (``bigint``)."""
    return F.round(_col(x), 0).cast("bigint")


def paddle_from_text(text: str | None) -> Column:
    """A paddle named as text; text that is not a whole number matches nothing."""
    return F.lit(text).cast("string").try_cast("int")


def sale_code(species: Column | str, day_id: Column | str) -> Column:
    """Sale id from species and day: ``C1042`` for cattle, ``S1042`` for sheep."""
    sp = _col(species)
    prefix = F.when(sp == "cattle", F.lit(SALE_PREFIX["cattle"])).when(
        sp == "sheep", F.lit(SALE_PREFIX["sheep"])
    )
    return F.concat(prefix, _col(day_id).cast("string"))


def time_of_day(ts: Column | None = None) -> Column:
    """``HH:mm:ss`` of a timestamp, by default of the current moment."""
    return F.date_format(ts if ts is not None else F.current_timestamp(), "HH:mm:ss")


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """Half-open date range ``[1 Jan, next 1 Jan)`` of a calendar year.

    A range on the bare date column is pushed to the Parquet scan, unlike
    ``year(date) = y``.
    """
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def now_in_session(spark) -> dt.datetime:
    """The current wall-clock moment in the session's time zone, without zone."""
    from zoneinfo import ZoneInfo

    zone = spark.conf.get("spark.sql.session.timeZone")
    return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def minus_one_year(ts: dt.datetime) -> dt.datetime:
    """One calendar year earlier; 29 February becomes 28 February."""
    try:
        return ts.replace(year=ts.year - 1)
    except ValueError:
        return ts.replace(year=ts.year - 1, day=28)


def trailing_year_dates(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """Inclusive date range of days whose midnight lies in ``[as_of - 1 year, as_of]``.

    A date compared with a date-time counts as its midnight, so the first day
    is the one after the lower bound unless that bound is itself a midnight.
    """
    lo = minus_one_year(as_of)
    first = lo.date() if lo.time() == dt.time(0) else lo.date() + dt.timedelta(days=1)
    return first, as_of.date()
