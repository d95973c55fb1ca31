"""Post result entries onto stored lots, run after run.

The store of one set of lots is a folder that all executors share:

* ``lots``: the lots with their current results, in blocks of whole sales;
* ``entries/batch=n``: the entries that batch ``n`` posted;
* ``quarantine/batch=n``: those whose lot is unknown;
* ``renewed/batch=n``: the blocks of lots that the batch changed;
* ``days/batch=n``: what the batch changed per day; a batch counts once this is complete.

A run posts the entries that no complete batch has.  It works on the lots that these name,
and rewrites only their blocks.  What a batch changes follows from all entries of its lots, in
the order of entry, so entries may arrive late, and in as many runs as one likes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions import canon, lot_price
from yardbook.functions.columns import MONEY
from yardbook.operators.joins import broadcast_if_small
from yardbook.operators.results import RESULT_COLUMNS
from yardbook.sources.tables import LOT_COLUMNS
from yardbook.workspace import cut_lineage, is_complete, list_dirs, write_once

KEY = ["sale_key", "lot_key"]
DAYS = f"entry_date date, entries long, unknown_entries long, value_change {MONEY}"
# Bytes of the lots table that one block holds, more or less; a task sorts a block in memory.
BLOCK_BYTES = 4 * 1024 * 1024


def _keyed(rows: DataFrame, blocks: int) -> DataFrame:
    """Add the canonical lot key, and the block of its sale."""
    keyed = rows.withColumns({"sale_key": canon("sale_id"), "lot_key": canon("lot_number")})
    return keyed.withColumn("block", F.pmod(F.xxhash64("sale_key"), F.lit(blocks)).cast("int"))


def open_store(lots: DataFrame, store: str, lots_bytes: int) -> DataFrame:
    """The stored lots, taken over from ``lots`` if the store is new.

    Beside its current results, a lot keeps its price from before any entry, and the time and
    id of the entry that it shows.
    """
    blocks = max(1, lots_bytes // BLOCK_BYTES)
    # Copies share a block, so they are found where the block is written.
    rows = _keyed(lots.select(*LOT_COLUMNS), blocks).repartition(blocks, "block").distinct()
    first = {"first_price": lot_price(), "posted": F.lit(None).cast("struct<entered_at: timestamp, entry_id: long>")}
    path = f"{store}/lots"
    if not is_complete(lots.sparkSession, path):
        rows.withColumns(first).write.mode("overwrite").partitionBy("block").parquet(path)
    return lots.sparkSession.read.parquet(path)


def complete_batches(spark: SparkSession, store: str) -> list[int]:
    """The numbers of the batches that were posted whole."""
    numbers = [int(name.removeprefix("batch=")) for name in list_dirs(spark, f"{store}/days")]
    return sorted(n for n in numbers if is_complete(spark, f"{store}/days/batch={n}"))


def _read_batches(spark: SparkSession, store: str, kind: str, batches: list[int], schema) -> DataFrame:
    paths = [f"{store}/{kind}/batch={n}" for n in batches]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _value_changes(entries: DataFrame, lots: DataFrame) -> DataFrame:
    """How each day's entries changed the value of their lots: ``entry_date`` and ``change``, per lot key.

    On a day the last entry of a lot counts, until a later day has one.
    """
    order = F.struct("entered_at", "entry_id", "unit_price", "passed_in")
    last = entries.groupBy(*KEY, "entry_date").agg(F.max(order).alias("last"))
    facts = lots.select(*KEY, "species", "quantity", "avg_weight_kg", "first_price")
    price = lot_price(unit_price=F.col("last.unit_price"), passed_in=F.col("last.passed_in"))

    def total(value: Column) -> Column:
        return F.sum(F.coalesce(value, F.lit(0).cast(MONEY))).cast(MONEY)

    values = last.join(facts, KEY).groupBy(*KEY, "entry_date").agg(total(price).alias("value"), total(F.col("first_price")).alias("first"))
    before = F.coalesce(F.lag("value").over(Window.partitionBy(*KEY).orderBy("entry_date")), F.col("first"))
    return values.select("entry_date", (F.col("value") - before).cast(MONEY).alias("change"))


def _repost(lots: DataFrame, entries: DataFrame, blocks: int, path: str) -> DataFrame:
    """Write the lots with the results of their last entry, unless they show a later one, to ``path``.

    Lots and entries meet by block, so that the lots are dealt out once for both the join and the files.
    """
    order = F.struct(F.struct("entered_at", "entry_id").alias("posted"), *RESULT_COLUMNS)
    last = entries.groupBy("block", *KEY).agg(F.max(order).alias("last")).repartition(blocks, "block")
    newer = F.coalesce(F.col("last.posted") > F.col("posted"), F.col("last").isNotNull() & F.col("posted").isNull())
    changed = {c: F.when(newer, F.col(f"last.{c}")).otherwise(F.col(c)) for c in [*RESULT_COLUMNS, "posted"]}
    merged = lots.repartition(blocks, "block").join(last, ["block", *KEY], "left").withColumns(changed).select(*lots.columns)
    spark, setting = lots.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        merged.write.mode("overwrite").partitionBy("block").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


def _write_blocks(spark: SparkSession, store: str, batch: int) -> None:
    """Put the blocks that a batch renewed in the place of the old ones; all others keep their files."""
    renewed = spark.read.parquet(f"{store}/renewed/batch={batch}")
    renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(f"{store}/lots")


def post_entries(lots: DataFrame, entries: DataFrame, store: str, lots_bytes: int) -> None:
    """Post the entries that ``store`` has not posted yet, as one batch; see the module for what it holds.

    Entries re-sent whole count once.  A run that stopped before its batch was complete is
    repeated by the next one: it writes the same batch again, and results already set stay.
    """
    spark = lots.sparkSession
    done = complete_batches(spark, store)
    batch = max(done, default=-1) + 1
    if is_complete(spark, f"{store}/renewed/batch={batch}"):  # a run may have stopped while it put these in place
        _write_blocks(spark, store, batch)
    stored = open_store(lots, store, lots_bytes)
    blocks = max(1, lots_bytes // BLOCK_BYTES)
    all_entries = _keyed(entries, blocks).withColumn("entry_date", F.to_date("entered_at"))
    posted = _read_batches(spark, store, "entries", done, all_entries.schema)
    fresh = all_entries.dropDuplicates(["entry_id"]).join(posted.select("entry_id"), "entry_id", "left_anti")
    fresh = cut_lineage(fresh.select(*all_entries.columns), f"{store}/entries/batch={batch}")
    if fresh.isEmpty():
        return

    named = broadcast_if_small(fresh.select(*KEY).distinct())
    touched = [r.block for r in fresh.select("block").distinct().collect()]
    renewed = _repost(stored.where(F.col("block").isin(touched)), fresh, blocks, f"{store}/renewed/batch={batch}")
    # Lots that an entry names show one now.
    own_lots = renewed.where("posted is not null").select(*KEY, "species", "quantity", "avg_weight_kg", "first_price")
    own_lots = cut_lineage(own_lots.join(named, KEY, "left_semi"), f"{store}/named/batch={batch}")
    unknown = fresh.join(own_lots.select(*KEY).distinct(), KEY, "left_anti")
    unknown = cut_lineage(unknown.withColumn("reason", F.lit("unknown lot")), f"{store}/quarantine/batch={batch}")

    earlier = posted.join(named, KEY, "left_semi")
    taken_back = _value_changes(earlier, own_lots).withColumn("change", -F.col("change"))
    changes = _value_changes(earlier.unionByName(fresh), own_lots).unionByName(taken_back)
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast(MONEY)
    parts = [
        fresh.select("entry_date", F.lit(1).cast("long").alias("entries"), none.alias("unknown_entries"), no_money.alias("value_change")),
        unknown.select("entry_date", none, F.lit(1).cast("long"), no_money),
        changes.select("entry_date", none, none, "change"),
    ]
    sums = [F.sum(c).alias(c) for c in ("entries", "unknown_entries")] + [F.sum("value_change").cast(MONEY).alias("value_change")]
    days = parts[0].union(parts[1]).union(parts[2]).groupBy("entry_date").agg(*sums)

    _write_blocks(spark, store, batch)
    write_once(days, f"{store}/days/batch={batch}")


def posted_days(spark: SparkSession, store: str) -> DataFrame:
    """A row per day with entries: how many, how many of unknown lots, the value sold after it and its change."""
    days = _read_batches(spark, store, "days", complete_batches(spark, store), DAYS).groupBy("entry_date").agg(
        F.sum("entries").alias("entries"), F.sum("unknown_entries").alias("unknown_entries"), F.sum("value_change").alias("change")
    )
    first = spark.read.parquet(f"{store}/lots").agg(F.coalesce(F.sum("first_price"), F.lit(0)).alias("first")).first().first
    # One row per day of the calendar.
    so_far = F.sum("change").over(Window.orderBy("entry_date"))
    return days.select(
        "entry_date",
        "entries",
        "unknown_entries",
        (F.lit(first) + so_far).cast(MONEY).alias("value_sold"),
        F.col("change").cast(MONEY).alias("value_change"),
    )


def posted_lots(spark: SparkSession, store: str) -> DataFrame:
    """The stored lots with their current results."""
    return spark.read.parquet(f"{store}/lots").select(*LOT_COLUMNS)
