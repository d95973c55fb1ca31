"""Clean copies and client statements, worked out by hand on made-up rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.fixtures import _lot, frame
from tests.oracle import assert_same
from yardbook.operators.cleaning import judge_rows, read_clean, read_judged, write_judged
from yardbook.operators.statements import client_statements
from yardbook.plans import cleaning, statements


def test_registrations_are_cleaned(spark, tmp_path):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = [
        (1, 1, "abc1 ", late), (1, 1, "ABC1", early), (1, 1, "ABC1", early),  # one registration, the earliest stays
        (1, 2, "ABC1", early), (1, 2, "XYZ2", early),  # a paddle given to two clients
        (1, 3, None, early), (1, 3, None, late), (1, 3, "XYZ2", late),  # without a client, beside a good one
    ]
    names = ["day_id", "paddle", "client_id", "registered_at"]
    table = frame(spark, "registrations", [dict(zip(names, r)) for r in rows])
    path = str(tmp_path / "first")
    write_judged(judge_rows(table, "registrations"), path)
    clean = read_clean(spark, path, "registrations")
    assert clean.columns == table.columns
    assert sorted(map(tuple, clean.collect())) == [(1, 1, "ABC1", early), (1, 3, "XYZ2", late)]
    aside = read_judged(spark, path, "registrations").where("reason <> 'none'").collect()
    assert sorted((r.paddle, r.client_id or "", r.reason) for r in aside) == [
        (2, "ABC1", "shared_key"), (2, "XYZ2", "shared_key"), (3, "", "missing_client"),
    ]
    again = str(tmp_path / "second")
    write_judged(judge_rows(clean, "registrations"), again)
    assert sorted(map(tuple, read_judged(spark, again, "registrations").collect())) == sorted((*r, "none") for r in clean.collect())


def test_empty_table_has_an_empty_copy(spark, tmp_path):
    write_judged(judge_rows(frame(spark, "lots", []), "lots"), str(tmp_path / "lots"))
    assert read_clean(spark, str(tmp_path / "lots"), "lots").collect() == []


def test_balance_covers_all_paddles_of_a_client(spark):
    regs = [(1, 1, "a"), (1, 2, "A "), (1, 3, "B"), (1, 4, "C"), (1, 4, "D")]
    regs = frame(spark, "registrations", [dict(zip(["day_id", "paddle", "client_id"], r)) for r in regs])
    # A sells to B, to itself, and to a paddle that names two clients; one lot is not sold.
    lots = [_lot("cattle", 1, 1, 1, 3, "10.00"), _lot("sheep", 1, 2, 2, 1, "5.00"), _lot("cattle", 1, 3, 2, 4, "2.50"), _lot("cattle", 1, 4, 1, None, None)]
    got = client_statements(frame(spark, "lots", lots + lots[:1]), regs).collect()
    assert sorted((r.client_id, r.lot_number, r.side, r.price, r.balance) for r in got) == [
        ("A", "1", "sold", Decimal("10.00"), Decimal("12.50")),
        ("A", "2", "bought", Decimal("5.00"), Decimal("12.50")),
        ("A", "2", "sold", Decimal("5.00"), Decimal("12.50")),
        ("A", "3", "sold", Decimal("2.50"), Decimal("12.50")),
        ("B", "1", "bought", Decimal("10.00"), Decimal("-10.00")),
    ]


@pytest.mark.parametrize("job,sql", [(cleaning.clean_tables, cleaning.CLEAN_TABLES_SQL), (statements.client_statements, statements.CLIENT_STATEMENTS_SQL)])
def test_odd_tables_match_sql(spark, data_root, job, sql):
    tables = os.path.join(data_root, "odd")
    assert_same(job(spark, tables), tables, sql)
