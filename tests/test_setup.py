"""Day set-up rules and restart safety."""

import datetime as dt
import os
import shutil
import tempfile
import uuid

import pytest

from pyspark.sql import functions as F

from yardbook.operators.setup import create_auctions, load_presale_lots, register_clients
from yardbook.plans.lots import indexed_lot_lookup
from yardbook.plans.setup import create_auctions as create_auctions_job
from yardbook.plans.setup import publish, setup_auction_days, setup_days, setup_dir
from yardbook.plans.setup import register_clients as register_clients_job
from yardbook.sources.tables import SCHEMAS, AuctionTables

T = dt.datetime(2021, 11, 1, 8, 0)


def _requests(spark):
    # Made-up day requests covering every rejection rule.
    rows = [
        (1, 10, dt.date(2021, 12, 1), "Both", T, "u"),
        (2, 11, dt.date(2021, 12, 2), " sheep", T, "u"),
        (3, 12, dt.date(2021, 12, 3), "BOTH ", T, "u"),
        (4, 12, dt.date(2021, 12, 3), "both", T, "u"),
        (5, 13, dt.date(2021, 12, 4), "goats", T, "u"),
        (6, 14, dt.date(2021, 12, 5), "", T, "u"),
        (7, 15, dt.date(2021, 12, 6), None, T, "u"),
        (8, 16, None, "cattle", T, "u"),
        (9, 1, dt.date(2021, 12, 7), "cattle", T, "u"),
        (10, 17, dt.date(2021, 12, 8), "cattle", T, "u"),
        (11, 17, dt.date(2021, 12, 8), "sheep", T, "u"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["auction_requests"])


def test_create_auctions_rules(spark):
    days = spark.createDataFrame([(1, dt.date(2020, 1, 1), "Yard")], SCHEMAS["auction_days"])
    new = create_auctions(_requests(spark), days)
    sales = sorted((r.sale_id, r.species, r.day_id) for r in new.sales.collect())
    assert sales == [("C10", "cattle", 10), ("C12", "cattle", 12), ("S10", "sheep", 10), ("S11", "sheep", 11), ("S12", "sheep", 12)]
    assert sorted(r.day_id for r in new.days.collect()) == [10, 11, 12]
    reasons = {r.request_id: r.reason for r in new.rejects.collect()}
    assert set(reasons) == {5, 6, 7, 8, 9, 10, 11}
    assert reasons[9] == "day already exists"
    assert reasons[10] == reasons[11] == "conflicting requests for the day"
    assert all(len(r.start_time) == 8 for r in new.sales.collect())


def test_new_days_have_their_saleyard(spark, data_root):
    days = spark.createDataFrame([], SCHEMAS["auction_days"])
    yards = spark.createDataFrame([(10, "North"), (12, "South"), (99, "West")], SCHEMAS["requested_saleyards"])
    new = create_auctions(_requests(spark), days, saleyards=yards).days.collect()
    assert {r.day_id: r.saleyard for r in new} == {10: "North", 11: "unknown", 12: "South", 1: "unknown"}

    tables = os.path.join(data_root, "sf0.001")
    booked = {r.day_id: r.saleyard for r in AuctionTables(spark, tables).requested_saleyards.collect()}
    spark.conf.set("spark.yardbook.run.id", uuid.uuid4().hex)
    try:
        for name, job in (("create_auctions", create_auctions_job), ("setup_auction_days", setup_auction_days)):
            job(spark, tables).collect()
            added = AuctionTables(spark, f"{setup_dir(spark, name, tables)}/tables").auction_days.collect()
            assert added and all(r.saleyard == booked[r.day_id] for r in added)
    finally:
        spark.conf.unset("spark.yardbook.run.id")


def test_register_clients_rules(spark):
    # Made-up staged registrations: a repeat, a paddle clash, a taken paddle and an unopened day.
    staged = spark.createDataFrame(
        [
            (7, "f", 2, "A1", 1),
            (7, "f", 3, "A1", 1),
            (7, "f", 4, "B2", 2),
            (7, "f", 5, "C3", 2),
            (7, "f", 6, "D4", 3),
            (8, "g", 2, "E5", 1),
        ],
        "day_id bigint, file_name string, line_number int, client_id string, paddle int",
    )
    open_days = spark.createDataFrame([(7,)], "day_id bigint")
    regs = spark.createDataFrame([(7, 3, "X", T)], SCHEMAS["registrations"])
    out = register_clients(staged, open_days, regs)
    assert sorted(tuple(r) for r in out.rows.collect()) == [(7, 1, "A1")]
    reasons = {(r.file_name, r.line_number): r.reason for r in out.rejects.collect()}
    assert reasons == {
        ("f", 4): "paddle staged for two clients",
        ("f", 5): "paddle staged for two clients",
        ("f", 6): "paddle already registered",
        ("g", 2): "day not opened",
    }


def test_setup_restart_appends_nothing_twice(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="setup-")
    first = sorted(tuple(r) for r in setup_days(spark, tables, out).collect())
    counts = {t: spark.read.parquet(f"{out}/tables/{t}.parquet").count() for t in ("auction_days", "auctions", "registrations", "lots")}
    again = sorted(tuple(r) for r in setup_days(spark, tables, out).collect())
    assert first == again
    assert counts == {t: spark.read.parquet(f"{out}/tables/{t}.parquet").count() for t in counts}
    keys = spark.read.parquet(f"{out}/tables/lots.parquet").groupBy("sale_id", "lot_number").count()
    assert keys.where("count > 1").count() == 0
    assert all(r[1] in (1, 2) for r in first)


def test_presale_load_leaves_results_empty(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="setup-")
    setup_days(spark, tables, out)
    lots = spark.read.parquet(f"{out}/tables/lots.parquet")
    assert lots.where("avg_weight_kg IS NOT NULL OR buyer_paddle IS NOT NULL OR unit_price IS NOT NULL OR passed_in IS NOT NULL").count() == 0
    staged = lots.select("sale_id", "lot_number").distinct()
    restaged = lots.withColumns({"file_name": F.col("sale_id"), "line_number": F.col("quantity")})
    again = load_presale_lots(restaged, spark.read.parquet(f"{out}/tables/auctions.parquet"), lots)
    assert again.rows.count() == 0 and staged.count() == lots.count()


def _brute_register(staged, open_days, taken):
    rows = {}
    for day, _, _, cid, paddle in staged:
        rows.setdefault((day, paddle), set()).add(cid)
    return sorted(
        (day, paddle, next(iter(ids)))
        for (day, paddle), ids in rows.items()
        if len(ids) == 1 and day in open_days and (day, paddle) not in taken
    )


def _brute_presale(staged, open_sales, taken):
    versions = {}
    for r in staged:
        key = (r["sale_id"].strip().upper(), r["lot_number"].strip().upper())
        versions.setdefault(key, set()).add(tuple(r[c] for c in FILE_FIELDS))
    out = []
    for key, v in versions.items():
        if len(v) == 1 and key[0] in open_sales and key not in taken:
            out.append(key)
    return sorted(out)


FILE_FIELDS = [
    "lot_number", "seller_paddle", "agent_id", "auctioneer_id", "breed", "sex", "age", "quantity",
    "avg_weight_kg", "reserve", "buyer_paddle", "unit_price", "passed_in",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_setup_jobs_match_brute_force(spark, data_root, folder):
    from tests.oracle import duckdb_rows
    from yardbook.plans.setup import CREATE_AUCTIONS_SQL, create_auctions as create_job
    from yardbook.sources.tables import AuctionTables
    from yardbook.sources.uploads import parse_lot_files, parse_registration_files

    tables = os.path.join(data_root, folder)
    db = AuctionTables(spark, tables)
    sales = sorted(tuple(r) for r in create_job(spark, tables).drop("start_time").collect())
    assert sales == sorted(duckdb_rows(tables, CREATE_AUCTIONS_SQL)[1])

    new = create_auctions(db.auction_requests, db.auction_days)
    open_days = {r.day_id for r in db.auction_days.collect()} | {r.day_id for r in new.days.collect()}
    taken = {(r.day_id, r.paddle) for r in db.registrations.collect()}
    staged = [tuple(r) for r in parse_registration_files(db.upload_lines).accepted.collect()]
    days = db.auction_days.select("day_id").unionByName(new.days.select("day_id"))
    got = register_clients(parse_registration_files(db.upload_lines).accepted, days, db.registrations)
    assert sorted(tuple(r) for r in got.rows.collect()) == _brute_register(staged, open_days, taken)

    open_sales = {r.sale_id.strip().upper() for r in db.auctions.collect()} | {r.sale_id for r in new.sales.collect()}
    lot_keys = {(r.sale_id.strip().upper(), r.lot_number.strip().upper()) for r in db.lots.select("sale_id", "lot_number").collect()}
    staged_lots = parse_lot_files(db.upload_lines, "cattle").accepted.unionByName(parse_lot_files(db.upload_lines, "sheep").accepted)
    sale_rows = db.auctions.select("sale_id", "species", "day_id").unionByName(new.sales.select("sale_id", "species", "day_id"))
    loaded = load_presale_lots(staged_lots, sale_rows, db.lots)
    got_keys = sorted((r.sale_id, r.lot_number) for r in loaded.rows.collect())
    assert got_keys == _brute_presale([r.asDict() for r in staged_lots.collect()], open_sales, lot_keys)


def test_append_completes_a_half_committed_target(spark, data_root):
    out = tempfile.mkdtemp(prefix="setup-")
    name, target = f"{out}/run", f"{out}/run/tables/lots.parquet"
    setup_days(spark, os.path.join(data_root, "sf0.001"), name)
    whole = spark.read.parquet(target)
    expected = whole.count()
    # A stop while the first append commits leaves some files and no marker.
    staged = spark.read.parquet(f"{name}/stage/lots")
    half = f"{out}/half.parquet"
    staged.limit(expected // 2).write.parquet(half)
    os.remove(f"{half}/_SUCCESS")
    publish(spark, staged, half, ["sale_id", "lot_number"])
    publish(spark, staged, half, ["sale_id", "lot_number"])
    assert spark.read.parquet(half).count() == staged.count() == expected


def test_named_run_resumes_and_its_tables_are_readable(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.yardbook.run.id", uuid.uuid4().hex)
    try:
        first = register_clients_job(spark, tables).count()
        assert register_clients_job(spark, tables).count() == first > 0
        root = f"{setup_dir(spark, 'register_clients', tables)}/tables"
    finally:
        spark.conf.unset("spark.yardbook.run.id")
    appended = AuctionTables(spark, root).registrations
    assert appended.count() == first and appended.where("registered_at IS NULL").count() == 0
