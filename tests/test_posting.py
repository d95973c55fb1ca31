"""Posting result entries in several runs, on made-up lots and entries."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.fixtures import frame, _lot
from yardbook.operators import posting
from yardbook.operators.results import apply_lot_results

LOTS = [_lot("cattle", 1 + i % 5, i, 1, None, None if i % 3 else "7.50", quantity=2) for i in range(30)]
# A key held by two rows that differ, and a row that is repeated.
LOTS += [_lot("cattle", 1, 0, 1, None, None, quantity=5), LOTS[4]]


def entries(seed=5):
    draw = random.Random(seed)
    rows = []
    for i in range(120):
        lot = draw.choice(LOTS)
        rows.append(
            {
                "entry_id": i,
                "sale_id": draw.choice([lot["sale_id"], lot["sale_id"].lower(), "C99"]),
                "lot_number": f" {lot['lot_number']}",
                "buyer_paddle": draw.randrange(9),
                "unit_price": draw.choice([None, Decimal(draw.randrange(100, 900)) / 100]),
                "passed_in": draw.choice([None, False, True]),
                "entered_at": dt.datetime(2021, 3, 1) + dt.timedelta(hours=draw.randrange(200)),
                "entered_by": "clerk",
            }
        )
    return rows


def plainly(rows):
    """Post entry by entry in order, and add all lots up after each day."""

    def price(lot, unit, passed):
        return Decimal(0) if passed or unit is None else lot["quantity"] * unit

    lots = {(r["sale_id"], r["lot_number"], r["quantity"]): r for r in LOTS}
    state = {k: (r["unit_price"], r["passed_in"]) for k, r in lots.items()}
    days, value = {}, sum(price(lots[k], *v) for k, v in state.items())
    for row in sorted(rows, key=lambda r: (r["entered_at"], r["entry_id"])):
        day = days.setdefault(row["entered_at"].date(), [0, 0, value, value])
        keys = [k for k in state if k[:2] == (row["sale_id"].upper(), row["lot_number"].strip())]
        for k in keys:
            state[k] = row["unit_price"], row["passed_in"]
        value = sum(price(lots[k], *v) for k, v in state.items())
        day[:3] = day[0] + 1, day[1] + (not keys), value
    return [(date, n, unknown, after, after - before) for date, (n, unknown, after, before) in sorted(days.items())]


def post(spark, rows, store):
    posting.post_entries(frame(spark, "lots", LOTS), frame(spark, "lot_results", rows), store, lots_bytes=5 * posting.BLOCK_BYTES)
    return sorted(tuple(r) for r in posting.posted_days(spark, store).collect())


def test_several_runs_give_the_rows_of_one(spark, tmp_path):
    rows = entries()
    # Made-up arrivals: in order of entry, then some that come late, then all again.
    ordered = sorted(rows, key=lambda r: r["entered_at"])
    early = ordered[:40] + ordered[60:80]
    store = str(tmp_path / "runs")
    assert post(spark, early, store) == plainly(early)
    assert post(spark, ordered, store) == plainly(rows)
    assert post(spark, ordered + rows[:9], store) == plainly(rows)
    assert post(spark, rows + rows[:9], str(tmp_path / "one")) == plainly(rows)
    assert len(posting.complete_batches(spark, store)) == 2
    merged = apply_lot_results(frame(spark, "lots", LOTS), frame(spark, "lot_results", rows))
    assert sorted(map(repr, posting.posted_lots(spark, store).collect())) == sorted(map(repr, merged.collect()))


@pytest.mark.parametrize("step", ["_write_blocks", "write_once", "_repost"])
def test_a_run_after_a_stop_posts_nothing_twice(spark, tmp_path, monkeypatch, step):
    rows, store = entries(), str(tmp_path)
    ordered = sorted(rows, key=lambda r: r["entered_at"])
    assert post(spark, ordered[:50], store) == plainly(ordered[:50])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(posting, step, stop)
        with pytest.raises(KeyboardInterrupt):
            post(spark, ordered[:90], store)
    assert post(spark, rows, store) == plainly(rows)


def test_only_blocks_with_entries_are_rewritten(spark, tmp_path):
    rows = [r for r in entries() if r["sale_id"].upper() == "C2"]
    post(spark, [], str(tmp_path))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "lots").rglob("part-*.parquet")}
    post(spark, rows, str(tmp_path))
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "lots").rglob("part-*.parquet")}
    assert len(before) == len(after) > 1 and len(before.items() - after.items()) == 1
