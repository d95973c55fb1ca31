"""Traces of stock against a plain search, on made-up sales."""

import datetime as dt
import random

import pytest

from tests.fixtures import frame, _lot
from yardbook.operators.trace import stock_moves, trace_forward

START = dt.date(2020, 1, 1)


def tables(spark, sales, clients):
    """Made-up tables in which paddle p of every day is client p; ``sales`` are (day, seller, buyer, head)."""
    days = range(1, 40)
    lots = [_lot("cattle", day, i, seller, buyer, "1.00", quantity=head) for i, (day, seller, buyer, head) in enumerate(sales)]
    regs = [{"day_id": d, "paddle": c, "client_id": f"k{c} ", "registered_at": None} for d in days for c in range(clients)]
    dates = [{"day_id": d, "auction_date": START + dt.timedelta(days=d // 2), "saleyard": "Yard"} for d in days]
    return frame(spark, "lots", lots), frame(spark, "registrations", regs), frame(spark, "auction_days", dates)


def plainly(sales, source, since):
    """Repeat all sales until no date changes."""
    sales = [(START + dt.timedelta(days=day // 2), seller, buyer, head) for day, seller, buyer, head in sales if head]
    exposed = {source: since}
    changed = True
    while changed:
        changed = False
        for date, seller, buyer, _ in sales:
            if seller in exposed and date >= exposed[seller] and date < exposed.get(buyer, dt.date.max):
                exposed[buyer], changed = date, True
    heads = dict.fromkeys(exposed, 0)
    for date, seller, buyer, head in sales:
        if seller in exposed and date >= exposed[seller]:
            heads[buyer] += head
    return {(f"K{c}", exposed[c], heads[c]) for c in exposed}


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_search(spark, tmp_path, seed):
    draw = random.Random(seed)
    sales = [(draw.randrange(1, 40), draw.randrange(25), draw.randrange(25), draw.randrange(4)) for _ in range(60)]
    # A chain within one day, entered last link first, and a circle that leads back to the source.
    sales += [(21, 2, 3, 5), (20, 1, 2, 5), (20, 0, 1, 5), (30, 3, 0, 2), (30, 0, 3, 1)]
    moves = stock_moves(*tables(spark, sales, 25))
    for since in (START, START + dt.timedelta(days=10)):
        got = trace_forward(moves, " k0", since, f"{tmp_path}/{since}").collect()
        assert {tuple(r) for r in got} == plainly(sales, 0, since) and len(got) == len({r.client_id for r in got})


def test_lots_that_move_nothing(spark, tmp_path):
    lots, regs, days = tables(spark, [(1, 0, 1, 3)], 4)
    rows = [
        _lot("cattle", 1, 1, 0, 1, "1.00", passed_in=True),
        _lot("cattle", 1, 2, 0, 2, "1.00", quantity=0),
        _lot("cattle", 99, 3, 0, 3, "1.00"),
        _lot("cattle", 1, 4, 0, None, "1.00"),
        _lot("cattle", 1, 5, 0, 9, "1.00"),
        _lot("sheep", 1, 6, 0, 3, None, passed_in=None),
        _lot("sheep", 1, 6, 0, 3, None, passed_in=None),
    ]
    # Paddle 3 is given to a second client on day 2, so that it names nobody there.
    twice = frame(spark, "registrations", [{"day_id": 2, "paddle": 3, "client_id": "other", "registered_at": None}])
    rows.append(_lot("cattle", 2, 7, 0, 3, "1.00"))
    moves = stock_moves(frame(spark, "lots", rows), regs.unionByName(twice), days)
    assert [tuple(r) for r in moves.collect()] == [("K0", "K3", START, 1)]
    empty = trace_forward(moves.limit(0), "K0", START, str(tmp_path))
    assert [tuple(r) for r in empty.collect()] == [("K0", START, 0)]
