"""Streaming jobs over a tables folder: each streams one table through to the end.

A job streams the table's files (``trigger(availableNow=True)``), waits for
the stream to finish, folds the committed update batches into a snapshot and
returns the current result read from its sinks.  Run
again with the same run id, it resumes from its checkpoints and only new files
are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.plans.audit import AUDIT_ACCESS_SQL
from yardbook.plans.ledger import AS_OF, CLIENT_ATTENDANCE_SQL, CLIENT_DAY_LEDGER_SQL, CLIENT_LIFETIME_TOTALS_SQL
from yardbook.session import open_tables
from yardbook.streaming.attendance import compact_attendance, current_attendance, start_attendance_stream
from yardbook.streaming.audit import audited, start_audit_stream
from yardbook.streaming.common import await_all, table_stream
from yardbook.streaming.ledger import (
    LedgerPaths,
    compact_ledger,
    current_client_totals,
    current_ledger,
    start_ledger_streams,
)
from yardbook.streaming.results import compact_entries, current_entries, start_results_streams, write_lots_snapshot
from yardbook.workspace import run_dir


def run_ledger_streams(spark: SparkSession, tables_dir: str, out: str) -> LedgerPaths:
    """Stream the lots into the day ledger, the client totals and the rejects."""
    db = open_tables(spark, tables_dir)
    paths = LedgerPaths(out)
    await_all(start_ledger_streams(table_stream(spark, tables_dir, "lots"), db.registrations, db.auction_clients, paths))
    compact_ledger(spark, paths)
    return paths


def stream_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registration's sold and bought amounts, kept current as lots arrive."""
    db = open_tables(spark, tables_dir)
    paths = run_ledger_streams(spark, tables_dir, run_dir(spark, "stream_ledger"))
    return current_ledger(spark, paths, db.registrations, db.auction_clients)


def stream_client_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's lifetime sold and bought totals, kept current as lots arrive."""
    db = open_tables(spark, tables_dir)
    paths = LedgerPaths(run_dir(spark, "stream_client_totals"))
    await_all(
        start_ledger_streams(
            table_stream(spark, tables_dir, "lots"),
            db.registrations,
            db.auction_clients,
            paths,
            with_rejects=False,
        )
    )
    compact_ledger(spark, paths)
    return current_client_totals(spark, paths, db.auction_clients)


def stream_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly attendance per client, recounted as registrations arrive."""
    db = open_tables(spark, tables_dir)
    out = run_dir(spark, "stream_attendance")
    sink = f"{out}/attendance_updates"
    q = start_attendance_stream(table_stream(spark, tables_dir, "registrations"), db.auction_days, AS_OF, sink, f"{out}/checkpoints/attendance")
    q.awaitTermination()
    compact_attendance(spark, sink)
    return current_attendance(spark, sink, db.auction_clients)


def stream_lot_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current result entry per lot, applied as entries are keyed in; lots snapshot upserted."""
    db = open_tables(spark, tables_dir)
    out = run_dir(spark, "stream_lot_results")
    await_all(start_results_streams(table_stream(spark, tables_dir, "lot_results"), db.lots, out))
    compact_entries(spark, out)
    current = current_entries(spark, out)
    write_lots_snapshot(db.lots, current, f"{out}/lots")
    return current


def stream_access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests labelled allowed or denied as the access log streams in; denials alerted."""
    db = open_tables(spark, tables_dir)
    out = run_dir(spark, "stream_access_audit")
    start_audit_stream(table_stream(spark, tables_dir, "access_log"), db.privilege_grants, out).awaitTermination()
    return audited(spark, out)


# The current entry per matched canonical lot key.
STREAM_LOT_RESULTS_SQL = """WITH k AS (SELECT DISTINCT upper(trim(sale_id)) AS sk, upper(trim(lot_number)) AS lk FROM lots),
e AS (SELECT DISTINCT * FROM lot_results)
SELECT sale_id, lot_number, entry_id, entered_at, buyer_paddle, unit_price, passed_in FROM (
  SELECT upper(trim(e.sale_id)) AS sale_id, upper(trim(e.lot_number)) AS lot_number, e.entry_id, e.entered_at,
         e.buyer_paddle, e.unit_price, e.passed_in,
         row_number() OVER (PARTITION BY upper(trim(e.sale_id)), upper(trim(e.lot_number))
                            ORDER BY e.entered_at DESC, e.entry_id DESC) AS rn
  FROM e JOIN k ON k.sk = upper(trim(e.sale_id)) AND k.lk = upper(trim(e.lot_number))) WHERE rn = 1"""

# A stream's final result equals the batch job's over the same rows.
STREAM_LEDGER_SQL = CLIENT_DAY_LEDGER_SQL
STREAM_CLIENT_TOTALS_SQL = CLIENT_LIFETIME_TOTALS_SQL
STREAM_ATTENDANCE_SQL = CLIENT_ATTENDANCE_SQL
STREAM_ACCESS_AUDIT_SQL = AUDIT_ACCESS_SQL
