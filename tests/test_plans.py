"""Physical plans: filters reach the scan, no cross join, no Python in the hot path."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from yardbook.operators import ledger as L
from yardbook.operators.audit import audit_access
from yardbook.operators.layout import KEY_COLUMNS, lookup_clustered, read_clustered_lots, write_clustered_lots
from yardbook.operators.lots import distinct_lots, lot_lookup, seller_pair_count
from yardbook.operators.results import apply_lot_results, passed_in_reserve_gap
from yardbook.sources.tables import AuctionTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def db(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return AuctionTables(spark, os.path.join(data_root, "sf0.01"))


def test_pair_count_has_no_cross_join(db):
    p = plan(seller_pair_count(db.lots, 69))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_clustered_copy_keeps_rows_and_skips_files(spark, db):
    path = os.path.join(tempfile.mkdtemp(prefix="layout-"), "lots")
    write_clustered_lots(db.lots, path, files=8)
    copy = read_clustered_lots(spark, path)
    assert sorted(map(tuple, copy.collect()), key=str) == sorted(map(tuple, db.lots.collect()), key=str)

    some = db.lots.select("sale_id", "lot_number").limit(3).collect()
    pairs = [(r.sale_id.lower() + " ", r.lot_number) for r in some]
    found = lookup_clustered(spark, path, pairs)
    assert "EqualTo(sale_key," in plan(found)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, lot_lookup(db.lots, pairs).collect()), key=str)

    for species_dir in glob.glob(os.path.join(path, "species=*")):
        ranges = []
        for f in glob.glob(os.path.join(species_dir, "*.parquet")):
            t = pq.read_table(f, columns=KEY_COLUMNS)
            if t.num_rows:
                keys = list(zip(t.column("sale_key").to_pylist(), t.column("lot_key").to_pylist()))
                assert keys == sorted(keys)
                ranges.append((keys[0], keys[-1]))
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_no_task_gathers_the_different_lots_of_a_whole_scan(db):
    scan = plan(distinct_lots(db.lots)).split("Exchange hashpartitioning")
    assert len(scan) == 2 and "Aggregate" not in scan[1]


@pytest.fixture
def no_broadcast(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("job", [apply_lot_results, passed_in_reserve_gap])
def test_results_are_set_with_one_shuffle_of_the_lots(db, no_broadcast, job):
    p = plan(job(db.lots, db.lot_results))
    # One for the lots, one for the entries.
    assert p.count("Exchange hashpartitioning") == 2, p


def test_ledger_of_a_snapshot_does_not_shuffle_its_lots(db):
    p = plan(L.snapshot_ledger(db.lots, db.registrations, db.auction_clients))
    assert not [line for line in p.splitlines() if "Exchange hashpartitioning" in line and "sale_id" in line]
    lots = db.lots.distinct()
    got, expected = (f(lots, db.registrations, db.auction_clients) for f in (L.snapshot_ledger, L.day_ledger))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
