"""Setting up auction days from requests and uploaded files.

A set-up run first stages everything it will append (parsed upload rows, new
days and sales, registrations, presale lots, quarantined requests and lines)
under its run folder, each staged table written once; only then does it publish, appending
staged rows whose keys the target tables do not hold yet.  A run stopped at
any point and started again with the same run id reuses what was staged and
appends nothing twice; if a table has changed since, it starts from the tables as they are.

The tables folder given to a job is read, never written: appended rows go to
``<run>/tables/<name>.parquet``, which together with the given folder is the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators import setup as S
from yardbook.session import open_tables
from yardbook.sources.tables import LOT_COLUMNS, AuctionTables, table_path
from yardbook.sources.uploads import parse_lot_files, parse_registration_files
from yardbook.workspace import path_exists, run_dir, write_once

TABLE_KEYS = {
    "auction_days": ["day_id"],
    "auctions": ["sale_id"],
    "registrations": ["day_id", "paddle"],
    "lots": ["sale_id", "lot_number"],
}


INPUTS = [*TABLE_KEYS, "auction_requests", "requested_saleyards", "upload_lines"]


def setup_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The run folder of a set-up job for the tables as they are now."""
    return run_dir(spark, job, inputs=[table_path(tables_dir, name) for name in INPUTS])


def publish(spark: SparkSession, staged: DataFrame, target: str, keys: list[str]) -> None:
    """Append the staged rows whose keys ``target`` does not hold yet.

    Files of an append that was stopped before it committed count as held too.
    """
    rows = staged
    if path_exists(spark, target):
        held = spark.read.schema(staged.schema).parquet(target)
        rows = staged.join(held.select(*keys).distinct(), keys, "left_anti")
    rows.write.mode("append").parquet(target)


def _staged_auctions(db: AuctionTables, out: str, saleyards: DataFrame | None = None) -> S.NewAuctions:
    """New days and sales; jobs that append the days give the ``saleyards`` booked for them."""
    new = S.create_auctions(db.auction_requests, db.auction_days, saleyards=saleyards)
    return S.NewAuctions(
        write_once(new.days, f"{out}/stage/auction_days"),
        write_once(new.sales, f"{out}/stage/auctions"),
        write_once(new.rejects, f"{out}/quarantine/auction_requests"),
    )


def _open_days(db: AuctionTables, new: S.NewAuctions) -> DataFrame:
    return db.auction_days.select("day_id").unionByName(new.days.select("day_id"))


def _open_sales(db: AuctionTables, new: S.NewAuctions) -> DataFrame:
    cols = ["sale_id", "species", "day_id"]
    return db.auctions.select(*cols).unionByName(new.sales.select(*cols))


def _staged_registrations(db: AuctionTables, new: S.NewAuctions, out: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_registration_files(db.upload_lines)
    accepted = write_once(parsed.accepted, f"{out}/stage/parsed_registrations")
    parse_rejects = write_once(parsed.rejects, f"{out}/quarantine/registration_lines")
    loaded = S.register_clients(accepted, _open_days(db, new), db.registrations)
    timed = loaded.rows.withColumn("registered_at", F.current_timestamp())
    rows = write_once(timed, f"{out}/stage/registrations")
    load_rejects = write_once(loaded.rejects, f"{out}/quarantine/registrations")
    rejected = parse_rejects.select("day_id", "file_name", "line_number").unionByName(
        load_rejects.select("day_id", "file_name", "line_number")
    )
    return rows, rejected


def _staged_lots(db: AuctionTables, new: S.NewAuctions, out: str) -> tuple[DataFrame, DataFrame]:
    cattle = parse_lot_files(db.upload_lines, "cattle")
    sheep = parse_lot_files(db.upload_lines, "sheep")
    accepted = write_once(cattle.accepted.unionByName(sheep.accepted), f"{out}/stage/parsed_lots")
    parse_rejects = write_once(cattle.rejects.unionByName(sheep.rejects), f"{out}/quarantine/lot_lines")
    loaded = S.load_presale_lots(accepted, _open_sales(db, new), db.lots)
    rows = write_once(loaded.rows, f"{out}/stage/lots")
    load_rejects = write_once(loaded.rejects, f"{out}/quarantine/lots")
    rejected = parse_rejects.select("day_id", "file_name", "line_number").unionByName(
        load_rejects.select("day_id", "file_name", "line_number")
    )
    return rows, rejected


def _publish_all(spark: SparkSession, out: str, staged: dict[str, DataFrame]) -> None:
    for name, df in staged.items():
        publish(spark, df, table_path(f"{out}/tables", name), TABLE_KEYS[name])


def setup_days(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Open requested days, load their files, publish, and summarise per new day."""
    db = open_tables(spark, tables_dir)
    new = _staged_auctions(db, out, db.requested_saleyards)
    regs, reg_rejected = _staged_registrations(db, new, out)
    lots, lot_rejected = _staged_lots(db, new, out)
    _publish_all(
        spark, out, {"auction_days": new.days, "auctions": new.sales, "registrations": regs, "lots": lots}
    )
    return S.day_summary(new.days, new.sales, regs, lots, reg_rejected.unionByName(lot_rejected))


def setup_auction_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole day set-up: what each newly opened day received."""
    return setup_days(spark, tables_dir, setup_dir(spark, "setup_auction_days", tables_dir))


def create_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New sales opened from the day requests; days and sales are appended."""
    out = setup_dir(spark, "create_auctions", tables_dir)
    db = open_tables(spark, tables_dir)
    new = _staged_auctions(db, out, db.requested_saleyards)
    _publish_all(spark, out, {"auction_days": new.days, "auctions": new.sales})
    return spark.read.parquet(table_path(f"{out}/tables", "auctions")).select(
        "sale_id", "species", "day_id", "auction_date", "start_time"
    )


def parse_registration_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded registration files as typed staged rows (view ``staged_registrations``); bad lines quarantined."""
    parsed = parse_registration_files(open_tables(spark, tables_dir).upload_lines)
    out = run_dir(spark, "parse_registration_files")
    parsed.rejects.write.mode("overwrite").parquet(f"{out}/quarantine/registration_lines")
    parsed.accepted.createOrReplaceTempView("staged_registrations")
    return parsed.accepted


def _parse_lots_job(spark: SparkSession, tables_dir: str, species: str) -> DataFrame:
    parsed = parse_lot_files(open_tables(spark, tables_dir).upload_lines, species)
    out = run_dir(spark, f"parse_{species}_lot_files")
    parsed.rejects.write.mode("overwrite").parquet(f"{out}/quarantine/lot_lines")
    parsed.accepted.createOrReplaceTempView(f"staged_{species}_lots")
    return parsed.accepted


def parse_cattle_lot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded cattle presale files as typed staged lots; bad lines quarantined."""
    return _parse_lots_job(spark, tables_dir, "cattle")


def parse_sheep_lot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded sheep presale files as typed staged lots; bad lines quarantined."""
    return _parse_lots_job(spark, tables_dir, "sheep")


def register_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations appended from the uploaded client files of open days."""
    out = setup_dir(spark, "register_clients", tables_dir)
    db = open_tables(spark, tables_dir)
    new = _staged_auctions(db, out)
    regs, _ = _staged_registrations(db, new, out)
    _publish_all(spark, out, {"registrations": regs})
    return spark.read.parquet(table_path(f"{out}/tables", "registrations")).select("day_id", "paddle", "client_id")


def load_presale_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presale lots appended from the uploaded lot files of open sales."""
    out = setup_dir(spark, "load_presale_lots", tables_dir)
    db = open_tables(spark, tables_dir)
    new = _staged_auctions(db, out)
    lots, _ = _staged_lots(db, new, out)
    _publish_all(spark, out, {"lots": lots})
    return spark.read.parquet(table_path(f"{out}/tables", "lots")).select(*LOT_COLUMNS)


# Sales opened from valid requests (start_time is the moment of opening).
CREATE_AUCTIONS_SQL = """WITH r AS (SELECT *, lower(trim(lot_type)) AS kind FROM auction_requests),
v AS (SELECT DISTINCT day_id, auction_date, kind FROM r
      WHERE kind IN ('cattle', 'sheep', 'both') AND auction_date IS NOT NULL
        AND day_id NOT IN (SELECT day_id FROM auction_days)),
ok AS (SELECT * FROM v WHERE day_id IN (SELECT day_id FROM v GROUP BY day_id HAVING count(*) = 1)),
s AS (SELECT day_id, auction_date, 'cattle' AS species FROM ok WHERE kind IN ('cattle', 'both')
      UNION ALL SELECT day_id, auction_date, 'sheep' FROM ok WHERE kind IN ('sheep', 'both'))
SELECT CASE species WHEN 'cattle' THEN 'C' ELSE 'S' END || CAST(day_id AS VARCHAR) AS sale_id,
       species, day_id, auction_date FROM s"""
