"""Streams equal their batch jobs for any split into batches, across restarts and replays."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import canonical
from yardbook.operators.audit import audit_access
from yardbook.operators.ledger import attendance, client_totals, day_ledger
from yardbook.plans.ledger import AS_OF
from yardbook.sources.tables import LOTS, read_table
from yardbook.streaming.attendance import current_attendance, start_attendance_stream
from yardbook.streaming.audit import audited, start_audit_stream
from yardbook.operators.validation import unresolved_lot_parties
from yardbook.streaming.common import compact, current, await_all, table_stream
from yardbook.streaming.ledger import LedgerPaths, current_client_totals, current_ledger, start_ledger_streams


def _split(spark, df, parts):
    """Write ``df`` as ``parts`` files; return the file paths in order."""
    d = tempfile.mkdtemp(prefix="split-")
    df.repartition(parts).write.mode("overwrite").parquet(d)
    return sorted(glob.glob(os.path.join(d, "part-*.parquet")))


def _land(files, root, name):
    """Copy files into the table folder ``<root>/<name>.parquet`` as they would arrive."""
    target = os.path.join(root, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def _same(a, b):
    assert canonical(tuple(r) for r in a.collect()) == canonical(tuple(r) for r in b.collect())


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def test_ledger_stream_resumes_and_replays(spark, tables):
    lots = read_table(spark, tables, "lots")
    regs = read_table(spark, tables, "registrations")
    clients = read_table(spark, tables, "auction_clients")
    files = _split(spark, lots.unionByName(lots.limit(500)), 5)
    src = tempfile.mkdtemp(prefix="landing-")
    paths = LedgerPaths(tempfile.mkdtemp(prefix="ledger-"))

    _land(files[:2], src, "lots")
    await_all(start_ledger_streams(table_stream(spark, src, "lots", 1), regs, clients, paths))
    _same(current_ledger(spark, paths, regs, clients), day_ledger(spark.read.parquet(f"{src}/lots.parquet"), regs, clients))

    _land(files[2:], src, "lots")
    await_all(start_ledger_streams(table_stream(spark, src, "lots", 1), regs, clients, paths))
    expected = day_ledger(lots, regs, clients)
    _same(current_ledger(spark, paths, regs, clients), expected)
    _same(current_client_totals(spark, paths, clients), client_totals(lots, regs, clients))

    batches = sorted(os.listdir(paths.amounts))
    await_all(start_ledger_streams(table_stream(spark, src, "lots", 1), regs, clients, paths))
    assert sorted(os.listdir(paths.amounts)) == batches
    _same(current_ledger(spark, paths, regs, clients), expected)


def test_attendance_stream(spark, tables):
    regs = read_table(spark, tables, "registrations")
    days = read_table(spark, tables, "auction_days")
    clients = read_table(spark, tables, "auction_clients")
    src = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="attendance-")
    _land(_split(spark, regs, 3), src, "registrations")
    q = start_attendance_stream(table_stream(spark, src, "registrations", 1), days, AS_OF, f"{out}/u", f"{out}/c")
    q.awaitTermination()
    _same(current_attendance(spark, f"{out}/u", clients), attendance(regs, days, clients, AS_OF))


def test_audit_stream_counts_resent_rows_once(spark, tables):
    log = read_table(spark, tables, "access_log")
    grants = read_table(spark, tables, "privilege_grants")
    src = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="audit-")
    _land(_split(spark, log.unionByName(log.limit(300)), 4), src, "access_log")
    start_audit_stream(table_stream(spark, src, "access_log", 1), grants, out).awaitTermination()
    _same(audited(spark, out), audit_access(log, grants))
    denied = spark.read.parquet(f"{out}/alerts")
    assert denied.where("allowed").count() == 0
    assert denied.count() == audit_access(log, grants).where("NOT allowed").count()


def test_compaction_keeps_current_values(spark, tables):
    from yardbook.streaming.ledger import compact_ledger

    lots = read_table(spark, tables, "lots")
    regs = read_table(spark, tables, "registrations")
    clients = read_table(spark, tables, "auction_clients")
    files = _split(spark, lots, 4)
    src = tempfile.mkdtemp(prefix="landing-")
    paths = LedgerPaths(tempfile.mkdtemp(prefix="ledger-"))
    _land(files[:2], src, "lots")
    await_all(start_ledger_streams(table_stream(spark, src, "lots", 1), regs, clients, paths, with_rejects=False))
    compact_ledger(spark, paths)
    top = max(int(d.split("=")[1]) for d in os.listdir(paths.amounts) if d.startswith("batch_id="))
    assert os.listdir(paths.amounts + "_compacted") == [f"upto={top}"]
    _land(files[2:], src, "lots")
    await_all(start_ledger_streams(table_stream(spark, src, "lots", 1), regs, clients, paths, with_rejects=False))
    got = current_ledger(spark, paths, regs, clients)
    assert "batch_id" in got._jdf.queryExecution().executedPlan().toString()
    _same(got, day_ledger(lots, regs, clients))
    compact_ledger(spark, paths)
    _same(current_ledger(spark, paths, regs, clients), day_ledger(lots, regs, clients))
    _same(current_client_totals(spark, paths, clients), client_totals(lots, regs, clients))


def test_single_file_table_streams(spark, tables):
    out = tempfile.mkdtemp(prefix="single-")
    stream = table_stream(spark, tables, "registrations")
    q = stream.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/c")
    q.trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{out}/rows").count() == read_table(spark, tables, "registrations").count()


def test_dedupe_stream_counts_a_hot_group_once(spark):
    from yardbook.streaming.common import dedupe_stream

    # Made-up rows: one row copied 3,000 times across files, plus 200 distinct rows.
    hot = spark.range(3000).selectExpr("1 AS k", "'hot' AS v")
    rest = spark.range(200).selectExpr("CAST(id + 2 AS INT) AS k", "'x' AS v")
    src = tempfile.mkdtemp(prefix="landing-")
    hot.unionByName(rest).repartition(6).write.mode("overwrite").parquet(f"{src}/rows")
    out = tempfile.mkdtemp(prefix="dedupe-")
    stream = spark.readStream.schema("k INT, v STRING").option("maxFilesPerTrigger", 2).parquet(f"{src}/rows")
    q = (
        dedupe_stream(stream, ["k", "v"])
        .writeStream.format("parquet")
        .option("path", f"{out}/rows")
        .option("checkpointLocation", f"{out}/c")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = spark.read.parquet(f"{out}/rows")
    assert rows.count() == 201
    assert rows.where("k = 1").count() == 1
    # One state holds each different row once.
    assert [state["numRowsTotal"] for state in q.lastProgress["stateOperators"]] == [201]


def test_digests_tell_similar_rows_apart(spark):
    from yardbook.streaming.common import _digest

    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("a", None), (None, "a"), (None, None), ("-", None), ("1:a", "b"), ("a", "1:b")]
    frame = spark.createDataFrame(rows, "x string, y string")
    assert frame.select(_digest(["x", "y"])).distinct().count() == len(rows)


def test_lots_without_a_seller_are_rejected_and_unknown_paddles_listed_once(spark):
    src, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ledger-")
    # Made-up lots: paddles 1 and 2 are registered on day 1 only.
    lots = [("known", 1, 1, 2), ("no buyer", 1, 1, None), ("no seller", 1, None, 2), ("strange", 1, 9, 9), ("other day", 2, 1, 2)]
    named = spark.createDataFrame(lots, "lot_number string, day_id long, seller_paddle int, buyer_paddle int")
    missing = [f for f in LOTS.fields if f.name not in named.columns]
    named.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]).write.parquet(f"{src}/lots.parquet")
    regs = spark.createDataFrame([(1, 1, "A"), (1, 2, "B")], "day_id long, paddle int, client_id string")
    clients = spark.createDataFrame([("A",), ("B",)], "client_id string")
    paths = LedgerPaths(out)
    await_all(start_ledger_streams(table_stream(spark, src, "lots"), regs, clients, paths))
    assert {r.lot_number for r in spark.read.parquet(paths.rejects).collect()} == {"no seller", "strange", "other day"}
    unknown = spark.read.parquet(paths.unknown_paddles).collect()
    assert {r.day_id: sorted(r.unknown) for r in unknown} == {1: [9], 2: [1, 2]}


def test_compaction_leaves_a_batch_that_is_being_written(spark):
    root = tempfile.mkdtemp(prefix="batches-") + "/values"
    schema = "k string, v int"
    for batch, rows in enumerate([[("a", 1)], [("b", 2)], [("a", 3)]]):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/batch_id={batch}")
    os.rename(f"{root}/batch_id=1/_SUCCESS", f"{root}-marker")
    empty = spark.createDataFrame([], schema)
    assert compact(spark, root, ["k"], ["v"], empty) == 0
    os.rename(f"{root}-marker", f"{root}/batch_id=1/_SUCCESS")
    assert sorted(tuple(r) for r in current(spark, root, ["k"], ["v"], empty).collect()) == [("a", 3), ("b", 2)]
    assert compact(spark, root, ["k"], ["v"], empty) == 2
    assert sorted(tuple(r) for r in current(spark, root, ["k"], ["v"], empty).collect()) == [("a", 3), ("b", 2)]


def test_rejected_lots_are_those_with_unresolved_parties(spark, data_root):
    db = os.path.join(data_root, "sf0.001")
    lots, regs, clients = (read_table(spark, db, t) for t in ("lots", "registrations", "auction_clients"))
    # A paddle held by a client missing from the client table resolves, so it rejects nothing.
    clients = clients.where("client_id < 'N'")
    paths = LedgerPaths(tempfile.mkdtemp(prefix="ledger-"))
    await_all(start_ledger_streams(table_stream(spark, db, "lots"), regs, clients, paths))
    rejected = spark.read.parquet(paths.rejects).select("sale_id", "lot_number").distinct()
    expected = unresolved_lot_parties(lots, regs).select("sale_id", "lot_number").distinct()
    _same(rejected, expected)
    _same(current_client_totals(spark, paths, clients), client_totals(lots, regs, clients))
