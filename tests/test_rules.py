"""Table changes, the access rule and validations on small made-up rows."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from yardbook.operators.audit import audit_access, denials_by_principal, grant_review, label_requests
from yardbook.operators.changes import (
    add_default_column,
    add_joined,
    add_nullable_columns,
    delete_where,
    update_from_subquery,
    update_joined,
    update_where,
)
from yardbook.operators.results import apply_lot_results, current_results, passed_in_reserve_gap, unknown_entries
from yardbook.operators.layout import write_clustered_lots
from yardbook.operators.sales import market_report
from yardbook.operators.validation import client_id_case_conflicts, lot_key_conflicts, registration_key_conflicts
from yardbook.sources.tables import SCHEMAS, read_table
from tests.fixtures import LOTS, _lot, frame

T = dt.datetime(2021, 1, 1, 10, 0)


def test_null_predicates_leave_rows_alone(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k int, v string")
    assert sorted(r.k for r in delete_where(df, F.col("v") == "a").collect()) == [2, 3]
    upd = update_where(df, F.col("v") != "a", {"v": F.lit("z")})
    assert sorted((r.k, r.v) for r in upd.collect()) == [(1, "a"), (2, None), (3, "z")]


def test_added_columns_and_joined_updates(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    wide = add_default_column(add_nullable_columns(df, {"total": "decimal(18,2)"}), "n", 0, "bigint")
    assert wide.where("total IS NULL AND n = 0").count() == 3
    changes = spark.createDataFrame([(2, None), (3, 5.0)], "k int, total double").withColumn("total", F.col("total").cast("decimal(18,2)"))
    out = update_joined(wide.withColumn("total", F.lit(1).cast("decimal(18,2)")), changes, ["k"], ["total"])
    assert sorted((r.k, r.total) for r in out.collect()) == [(1, 1), (2, None), (2, None)]
    counts = spark.createDataFrame([(1, 7)], "k int, c bigint")
    sub = update_from_subquery(wide, counts, ["k"], "n", "c", 0, predicate=F.col("v") != "zz")
    assert sorted((r.k, r.n) for r in sub.collect()) == [(1, 7), (2, 0), (2, 0)]


def test_access_rule(spark):
    # Made-up principals, hosts and objects for the test.
    grants = spark.createDataFrame(
        [
            ("clerk", "UPDATE", "cattle_lot", False, False),
            ("admin", "ALL", "*", True, False),
            ("reader", "SELECT", "*", False, False),
            ("role_x", "INSERT", "client", False, True),
        ],
        SCHEMAS["privilege_grants"],
    )
    log = spark.createDataFrame(
        [
            (1, T, "clerk", "h", "update", "Cattle_Lot "),
            (2, T, "clerk", "h", "SELECT", "cattle_lot"),
            (3, T, "admin", "h", "DROP", "anything"),
            (4, T, "reader", "h", "SELECT", "sheep_lot"),
            (5, T, "reader", "h", "SELECT", None),
            (6, T, "nobody", "h", "SELECT", "sheep_lot"),
            (7, T, "Clerk", "h", "UPDATE", "cattle_lot"),
            (8, T, "role_x", "h", "INSERT", "client"),
            (8, T, "role_x", "h", "INSERT", "client"),
            (9, T, "admin", "h", "ALL", None),
        ],
        SCHEMAS["access_log"],
    )
    got = {r.request_id: r.allowed for r in audit_access(log, grants).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: False, 6: False, 7: False, 8: True, 9: False}
    summary = {r.principal: (r.requests, r.denied) for r in denials_by_principal(audit_access(log, grants)).collect()}
    assert summary["clerk"] == (2, 1) and summary["role_x"] == (1, 0) and summary["nobody"] == (1, 1)


def test_adding_a_grant_never_denies(spark):
    base = [("clerk", "UPDATE", "cattle_lot", False, False)]
    log = spark.createDataFrame(
        [(i, T, p, "h", pr, o) for i, (p, pr, o) in enumerate(
            [("clerk", "UPDATE", "cattle_lot"), ("clerk", "SELECT", "x"), ("other", "SELECT", "x")])],
        SCHEMAS["access_log"],
    )
    before = {r.request_id: r.allowed for r in audit_access(log, spark.createDataFrame(base, SCHEMAS["privilege_grants"])).collect()}
    more = base + [("other", "SELECT", "*", False, False)]
    after = {r.request_id: r.allowed for r in audit_access(log, spark.createDataFrame(more, SCHEMAS["privilege_grants"])).collect()}
    assert all(after[k] or not v for k, v in before.items())
    assert after[2] and not before[2]


def test_result_entries_latest_wins_and_copies_count_once(spark):
    lots = frame(spark, "lots", LOTS + [LOTS[0]] + [_lot("cattle", 2, 1, 1, 2, "999.00")])
    # Made-up result entries: padded keys, a re-sent entry, a tie on time and an unknown sale.
    entries = spark.createDataFrame(
        [
            (1, " c2", "1 ", 5, None, True, T, "u"),
            (2, "C2", "1", 7, None, False, T + dt.timedelta(hours=1), "u"),
            (2, "C2", "1", 7, None, False, T + dt.timedelta(hours=1), "u"),
            (3, "C2", "1", 8, None, False, T + dt.timedelta(hours=1), "u"),
            (4, "C99", "1", 1, None, False, T, "u"),
        ],
        SCHEMAS["lot_results"],
    )
    cur = {(r.sale_key, r.lot_key): (r.entry_id, r.buyer_paddle) for r in current_results(entries).collect()}
    assert cur[("C2", "1")] == (3, 8)
    merged = apply_lot_results(lots, entries)
    day2 = merged.where("sale_id = 'C2' AND lot_number = '1'").collect()
    assert [(r.buyer_paddle, r.unit_price, r.passed_in) for r in day2] == [(8, None, False)]
    assert merged.count() == len(LOTS)
    again = apply_lot_results(merged, entries)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    assert [r.entry_id for r in unknown_entries(entries, lots).collect()] == [4]


def test_validations(spark):
    regs = spark.createDataFrame(
        [(1, 1, "abc", T), (1, 1, "ABC ", T), (1, 2, "A", T), (1, 2, "B", T), (1, 2, None, T), (1, 2, "B", T)],
        SCHEMAS["registrations"],
    )
    got = [(r.day_id, r.paddle, r.client_ids, r.rows) for r in registration_key_conflicts(regs).collect()]
    assert got == [(1, 2, ["A", "B"], 4)]
    lots = frame(spark, "lots", LOTS + [LOTS[0], dict(LOTS[0], quantity=5, sale_id="c2 ")])
    got = [(r.sale_id, r.lot_number, r.versions, r.rows) for r in lot_key_conflicts(lots).collect()]
    assert got == [("C2", "1", 2, 3)]
    clients = spark.createDataFrame(
        [("ABC1", "X", None), ("abc1", "Y", None), ("Abc1 ", None, None), ("Q2", "Z", None)], SCHEMAS["auction_clients"]
    )
    got = [(r.client_id, r.stored_ids, r.names) for r in client_id_case_conflicts(clients).collect()]
    assert got == [("ABC1", ["ABC1", "Abc1 ", "abc1"], 2)]


def test_access_rule_agrees_with_a_plain_search_of_the_grants(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        log = read_table(spark, tables, "access_log").select("request_id", "principal", "privilege", "object_name").distinct()
        grants = read_table(spark, tables, "privilege_grants")
        held = {(g.principal, g.privilege, g.object_name) for g in grants.collect()}
        rows = label_requests(log, grants).collect()
        assert len(rows) == log.count()
        for r in rows:
            privileges = {"ALL", (r.privilege or "").strip(" ").upper()}
            objects = {"*", (r.object_name or "").strip(" ").lower()}
            allowed = any((r.principal, p, o) in held for p in privileges for o in objects)
            assert r.allowed == (r.object_name is not None and allowed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unknown_entries_match_sql(spark, data_root, folder):
    import os

    from tests.oracle import duckdb_rows
    from yardbook.plans.results import QUARANTINED_ENTRIES_SQL
    from yardbook.sources.tables import AuctionTables

    tables = os.path.join(data_root, folder)
    db = AuctionTables(spark, tables)
    got = sorted(r.entry_id for r in unknown_entries(db.lot_results, db.lots).collect())
    assert got == sorted(r[0] for r in duckdb_rows(tables, QUARANTINED_ENTRIES_SQL)[1])


def test_grant_review_counts_what_depends_on_a_grant_alone(spark):
    # Made-up principals and requests for the test.
    grants = spark.createDataFrame(
        [("clerk", "SELECT", "*", False, False), ("clerk", "ALL", "lots", False, False), ("idle", "ALL", "*", False, False)],
        SCHEMAS["privilege_grants"],
    )
    later = T + dt.timedelta(hours=1)
    log = spark.createDataFrame(
        [
            (1, T, "clerk", "h", "select", "Lots "),
            (2, later, "clerk", "h", "SELECT", "days"),
            (2, later, "clerk", "h", "SELECT", "days"),
            (3, T, "clerk", "h", "UPDATE", "lots"),
            (4, T, "clerk", "h", "SELECT", None),
        ],
        SCHEMAS["access_log"],
    )
    got = {(r.principal, r.privilege): (r.requests, r.sole_requests, r.last_used) for r in grant_review(log, grants).collect()}
    assert got == {("clerk", "SELECT"): (2, 1, later), ("clerk", "ALL"): (2, 1, T), ("idle", "ALL"): (0, 0, None)}


def test_passed_in_reserve_gap_uses_the_last_priced_entry(spark):
    lots = frame(
        spark,
        "lots",
        [
            _lot("sheep", 1, 1, 1, None, None, reserve=Decimal("90.00")),
            _lot("sheep", 1, 2, 1, None, "70.00", reserve=Decimal("80.00"), passed_in=True),
            _lot("sheep", 1, 3, 1, None, "60.00", passed_in=True),
        ],
    )
    entry = {"sale_id": "s1", "entered_by": "made up"}
    entries = frame(
        spark,
        "lot_results",
        [
            entry | {"entry_id": 1, "lot_number": " 1", "unit_price": Decimal("75.50"), "passed_in": False, "entered_at": T},
            entry | {"entry_id": 2, "lot_number": "1", "passed_in": True, "entered_at": T},
            entry | {"entry_id": 3, "lot_number": "3", "passed_in": None, "entered_at": T},
        ],
    )
    got = {r.lot_number: (r.last_price, r.gap) for r in passed_in_reserve_gap(lots, entries).collect()}
    assert got == {"1": (Decimal("75.50"), Decimal("14.50")), "2": (Decimal("70.00"), Decimal("10.00"))}


def test_copies_of_one_lot_spread_over_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="layout-"), "lots")
    lots = frame(spark, "lots", [_lot("sheep", 1, 1, 1, None, None)] * 400)
    write_clustered_lots(lots, path, files=4)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 400 and len(sizes) > 1


def test_market_report_compares_neighbouring_months(spark):
    days = [{"day_id": d, "auction_date": dt.date(2020, m, 5)} for d, m in ((1, 1), (2, 2), (3, 4))]
    sales = [{"sale_id": f"S{d}", "species": "sheep", "day_id": d} for d in (1, 2, 3)]
    lots = [
        _lot("sheep", 1, 1, 1, 2, "50.00"),
        _lot("sheep", 1, 2, 1, 2, "80.00", quantity=2, breed=" merino"),
        _lot("sheep", 2, 1, 1, 2, "60.00"),
        _lot("sheep", 3, 1, 1, 2, "10.00"),
        _lot("sheep", 3, 2, 1, None, None),
    ]
    report = market_report(frame(spark, "lots", lots), frame(spark, "auctions", sales), frame(spark, "auction_days", days))
    got = {r.month.month: (r.lots, r.head, r.avg_price, r.price_change) for r in report.collect()}
    assert got == {1: (2, 3, 70.0, None), 2: (1, 1, 60.0, -10.0), 4: (1, 1, 10.0, None)}


def test_amounts_are_added_to_stored_ones(spark):
    stored = spark.createDataFrame([(1, 5, None), (2, None, 7), (3, 1, 1)], "k int, sold int, bought int")
    amounts = spark.createDataFrame([(1, 10, 3), (2, 4, None)], "k int, s int, b int")
    out = add_joined(stored, amounts, ["k"], {"sold": "s", "bought": "b"})
    assert sorted(map(tuple, out.collect())) == [(1, 15, 3), (2, 4, 7), (3, 1, 1)]
