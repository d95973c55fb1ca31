"""Hand-computed results on the small trap fixture, intended and as-written modes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import AS_OF, _lot, frame, trap_tables
from yardbook.functions import lot_price, trailing_year_dates
from yardbook.operators import ledger as L
from yardbook.operators.lots import seller_pair_count

D = Decimal


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def db(spark):
    return trap_tables(spark)


def test_lifetime_totals_both_species(db):
    got = rows(L.client_totals(db.lots, db.registrations, db.auction_clients), "client_id", "total_sold", "total_bought")
    assert got == [
        ("A", D("110.25"), None),
        ("B", D("200.25"), D("150.25")),
        ("C", D("50.00"), D("200.25")),
        ("D", None, None),
    ]


def test_lifetime_totals_cattle_only(db):
    got = rows(
        L.client_totals(db.lots, db.registrations, db.auction_clients, ("cattle",)),
        "client_id", "total_sold", "total_bought",
    )
    assert got == [("A", D("110.25"), None), ("B", D("200.25"), D("100.25")), ("C", None, D("200.25")), ("D", None, None)]


def test_ledger_sums_to_lifetime_totals(db):
    ledger = L.day_ledger(db.lots, db.registrations, db.auction_clients)
    totals = L.client_totals(db.lots, db.registrations, db.auction_clients)
    assert ledger.agg(F.sum("sold")).first()[0] == totals.agg(F.sum("total_sold")).first()[0]


def test_attendance_window_excludes_day_a_year_back(db):
    got = rows(L.attendance(db.registrations, db.auction_days, db.auction_clients, AS_OF), "client_id", "auctions_attended")
    assert got == [("A", 2), ("B", 2), ("C", 2), ("D", 0)]


def test_attendance_as_written_counts_paddle_holders(db):
    got = rows(
        L.attendance_as_written(db.registrations, db.auction_days, db.auction_clients, AS_OF),
        "client_id", "auctions_attended",
    )
    assert got == [("A", 3), ("B", 3), ("C", 3), ("D", 0)]


def test_seller_totals(db):
    assert rows(L.party_totals(db.lots, db.registrations, "seller", "cattle"), "client_id", "total") == [
        ("A", D("110.25")), ("B", D("200.25")), ("C", None)
    ]
    assert rows(L.party_totals(db.lots, db.registrations, "seller", "both"), "client_id", "total") == [
        ("A", D("110.25")), ("B", D("200.25")), ("C", D("50.00"))
    ]


def test_seller_totals_as_written(db):
    assert rows(L.party_totals_as_written(db.lots, "seller", "cattle"), "paddle", "total") == [(1, 311), (2, None)]
    assert rows(L.party_totals_as_written(db.lots, "seller", "both"), "paddle", "total") == [(1, None), (2, None)]


def test_buyer_totals(db):
    assert rows(L.party_totals(db.lots, db.registrations, "buyer", "cattle"), "client_id", "total") == [
        ("B", D("100.25")), ("C", D("200.25"))
    ]
    assert rows(L.party_totals_as_written(db.lots, "buyer", "cattle"), "paddle", "total") == [(2, 301), (9, 10)]


def test_one_party_always_one_row(db):
    assert rows(L.one_party_total_as_written(db.lots, "seller", "cattle", "1"), "total") == [(311,)]
    assert rows(L.one_party_total_as_written(db.lots, "seller", "cattle", "x1"), "total") == [(None,)]
    assert rows(L.one_party_total_as_written(db.lots, "seller", "both", "1"), "total") == [(None,)]


def test_pair_count_closed_form(db):
    assert seller_pair_count(db.lots, 1).first()["pairs"] == 3
    assert seller_pair_count(db.lots.where("species = 'cattle'"), 1).first()["pairs"] == 0


def test_pair_count_equals_cross_join(spark, db):
    d = db.lots.distinct()
    c, s = d.where("species = 'cattle'").alias("c"), d.where("species = 'sheep'").alias("s")
    for paddle in (1, 2, 9):
        literal = c.crossJoin(s).where((F.col("c.seller_paddle") == paddle) | (F.col("s.seller_paddle") == paddle)).count()
        assert seller_pair_count(db.lots, paddle).first()["pairs"] == literal


def test_price_of_the_checked_lot(spark):
    lot = _lot("cattle", 1619, 889, 57, 56, "3.17", quantity=14, avg_weight_kg=D("1023.00"))
    df = frame(spark, "lots", [lot]).select(lot_price().alias("p"))
    assert df.first()["p"] == D("45400.74")


def test_price_rules(spark):
    lots = [
        _lot("sheep", 1, 1, 1, 1, "2.50", quantity=3, avg_weight_kg=D("99.00")),
        _lot("cattle", 1, 2, 1, 1, "2.00", quantity=0, avg_weight_kg=D("300.00")),
        _lot("cattle", 1, 3, 1, 1, "2.00", passed_in=True),
        _lot("cattle", 1, 4, 1, 1, "2.00", avg_weight_kg=None),
        _lot("cattle", 1, 5, 1, 1, "0.335", quantity=1, avg_weight_kg=D("1.00")),
    ]
    got = [r["p"] for r in frame(spark, "lots", lots).select(lot_price().alias("p")).collect()]
    assert got == [D("7.50"), D("0.00"), None, None, D("0.34")]


def test_trailing_year_dates():
    assert trailing_year_dates(AS_OF) == (dt.date(2019, 9, 28), dt.date(2020, 9, 27))
    assert trailing_year_dates(dt.datetime(2020, 9, 27)) == (dt.date(2019, 9, 27), dt.date(2020, 9, 27))
    assert trailing_year_dates(dt.datetime(2020, 2, 29, 8)) == (dt.date(2019, 3, 1), dt.date(2020, 2, 29))


def test_dirty_registrations(spark):
    regs = [
        {"day_id": 3, "paddle": 1, "client_id": "b ", "registered_at": dt.datetime(2020, 1, 1)},
        {"day_id": 3, "paddle": 1, "client_id": "B", "registered_at": dt.datetime(2020, 1, 1)},
        {"day_id": 3, "paddle": 2, "client_id": "C", "registered_at": dt.datetime(2020, 1, 1)},
        {"day_id": 3, "paddle": 2, "client_id": "A", "registered_at": dt.datetime(2020, 1, 1)},
        {"day_id": 3, "paddle": 3, "client_id": None, "registered_at": dt.datetime(2020, 1, 1)},
        {"day_id": 3, "paddle": 4, "client_id": "ZZZ", "registered_at": dt.datetime(2020, 1, 1)},
    ]
    db = trap_tables(spark, registrations=regs)
    ledger = rows(L.day_ledger(db.lots, db.registrations, db.auction_clients), "day_id", "paddle", "client_id")
    assert ledger == [(3, 1, "B")]
    att = dict(rows(L.attendance(db.registrations, db.auction_days, db.auction_clients, AS_OF), "client_id", "auctions_attended"))
    assert att == {"A": 1, "B": 1, "C": 1, "D": 0}


def test_unknown_lot_type(db):
    with pytest.raises(ValueError):
        L.party_totals(db.lots, db.registrations, "seller", "goats")
    assert rows(L.one_party_total_as_written(db.lots, "seller", "goats", "1"), "total") == [(0,)]
    assert rows(L.party_totals_as_written(db.lots, "buyer", "Goats"), "paddle", "total") == [(1, 0), (2, 0), (9, 0)]
    assert rows(L.party_totals_as_written(db.lots, "buyer", " BOTH "), "paddle", "total") == [(1, None), (2, None), (9, None)]


def test_buyer_activity_by_year(db):
    from yardbook.operators.sales import buyer_activity_by_year

    got = rows(
        buyer_activity_by_year(db.lots, db.registrations, db.auction_days),
        "client_id", "year", "days_attended", "lots_bought", "head_bought", "value_bought",
    )
    assert got == [
        ("A", 2019, 2, 0, 0, None),
        ("A", 2020, 1, 0, 0, None),
        ("B", 2019, 1, 1, 1, D("100.25")),
        ("B", 2020, 1, 1, 1, D("50.00")),
        ("C", 2020, 2, 1, 1, D("200.25")),
    ]


def test_attendance_defaults_to_now(db):
    # Every fixture day is more than a year before today, so nobody attended in the last year.
    got = rows(L.attendance(db.registrations, db.auction_days, db.auction_clients), "client_id", "auctions_attended")
    assert got == [("A", 0), ("B", 0), ("C", 0), ("D", 0)]
