"""Suggested reserves against medians taken lot by lot, on made-up lots."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

from tests.fixtures import frame, _lot
from yardbook.operators.guides import reserve_guide

# Days around month ends, a leap day, and exactly a year before others.
DATES = ["2019-02-28", "2019-03-01", "2019-06-15", "2020-01-31", "2020-02-28", "2020-02-29", "2020-03-01", "2020-12-31", "2021-02-28"]


def year_before(date):
    return date.replace(year=date.year - 1, day=28 if (date.month, date.day) == (2, 29) else date.day)


def test_equals_the_median_of_comparable_lots(spark):
    draw = random.Random(2)
    dates = {i: dt.date.fromisoformat(x) for i, x in enumerate(DATES, 1)}
    days = frame(spark, "auction_days", [{"day_id": i, "auction_date": d, "saleyard": "Yard"} for i, d in dates.items()])
    sales = frame(
        spark, "auctions", [{"sale_id": f"{p}{i}", "species": s, "day_id": i, "start_time": ""} for i in dates for p, s in (("C", "cattle"), ("S", "sheep"))]
    )
    rows = []
    for i in range(500):
        price = draw.choice([None, f"{draw.randrange(1, 400) / 100:.2f}"])
        breed = draw.choice(["Angus", " angus", "ANGUS", "Merino", None])
        row = _lot(draw.choice(["cattle", "sheep"]), draw.randrange(1, 10), i, 1, None, price, breed=breed, sex=draw.choice("Bbh"))
        row["passed_in"] = None if price is None else draw.choice([None, False, False, True])
        rows.append(row)
    rows += rows[:60] + [_lot("cattle", 77, 1, 1, None, None)]
    got = reserve_guide(frame(spark, "lots", rows), sales, days).collect()

    distinct = list({r["lot_number"]: r for r in rows if r["day_id"] in dates}.values())
    expected = []
    for lot in (r for r in distinct if r["unit_price"] is None):
        date = dates[lot["day_id"]]
        prices = [
            r["unit_price"]
            for r in distinct
            if r["unit_price"] is not None
            and not r["passed_in"]
            and None not in (r["breed"], lot["breed"])
            and r["breed"].strip().upper() == lot["breed"].strip().upper()
            and (r["species"], r["sex"].upper()) == (lot["species"], lot["sex"].upper())
            and year_before(date) <= dates[r["day_id"]] < date
        ]
        guide = median(prices).quantize(Decimal("0.01"), ROUND_HALF_UP) if prices else None
        expected.append((lot["sale_id"], lot["lot_number"], lot["breed"], len(prices), guide))
    assert sorted(((r.sale_id, r.lot_number, r.breed, r.comparable_lots, r.guide_price) for r in got), key=repr) == sorted(expected, key=repr)
    assert sum(guide is not None for *_, guide in expected) > 50


def test_lots_and_wanted_dates_meet_by_equal_keys_only(spark, capsys):
    days = frame(spark, "auction_days", [{"day_id": i, "auction_date": dt.date(2020, 1, i), "saleyard": "Yard"} for i in (1, 2)])
    sales = frame(spark, "auctions", [{"sale_id": f"C{i}", "species": "cattle", "day_id": i, "start_time": ""} for i in (1, 2)])
    prices = ["1.00", "9.01", None]
    lots = [_lot("cattle", 1 if p else 2, i, 1, None, p, breed="Angus", sex="B") for i, p in enumerate(prices)]
    guide = reserve_guide(frame(spark, "lots", lots), sales, days)
    guide.explain()
    joins = re.findall(r"\w*Join .*", capsys.readouterr().out)
    assert joins and not [j for j in joins if re.search(r" [<>]=? ", j)]
    assert [(r.comparable_lots, r.guide_price) for r in guide.collect()] == [(2, Decimal("5.01"))]
