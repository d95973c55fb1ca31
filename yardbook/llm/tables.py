"""The corpus tables of a folder, and what several jobs do with their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Text bytes that one group of documents handled together in a Python task may hold.
BLOCK_BYTES = 8 * 1024 * 1024


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those with the smallest hashes of ``key``; all if there are fewer.

    Rows are sifted by their hash before they are sorted, so that tasks together return
    little more than ``size`` rows, however many tasks there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    share = min(1.0, (1.2 * size + 100) / max(1, rows.count()))
    return rows.where(place <= int(share * (1 << 30))).orderBy(place, key).limit(size)


def held_apart(doc_id: Column | str, folds: int, fold: int) -> Column:
    """True for the ids whose CRC-32, taken over the id as text, falls in ``fold``; null ids never do."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def kept_documents(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decided`` keeps, with all their columns.

    ``decided`` has ``doc_id``, ``text_hash`` (xxHash64 of the text) and ``kept`` for every
    row.  Of rows that repeat both an id and its text, as many stay as were kept.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    kept = decided.where("kept").groupBy(number.alias("number"), F.col("text_hash").alias("hash"))
    rows = docs.select(number.alias("number"), F.xxhash64("text").alias("hash"), F.struct(*docs.columns).alias("row"))
    joined = rows.join(kept.agg(F.count("*").alias("times")).hint("merge"), ["number", "hash"])
    place = F.row_number().over(Window.partitionBy("number", "hash").orderBy("number", "hash"))
    return joined.withColumn("place", place).where("place <= times").select("row.*")
