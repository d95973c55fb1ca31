"""Stream sources, idempotent batch sinks and reading back current values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.sources.tables import SCHEMAS, conform, table_path
from yardbook.workspace import is_complete, is_file, list_dirs, path_exists, write_once

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless another provider was configured.

    The jobs keep state for every key they have seen; RocksDB holds it on local
    disk with checkpointed snapshots instead of in executor memory.
    """
    current = spark.conf.get(STATE_STORE, IN_MEMORY_STORE)
    if current == IN_MEMORY_STORE:
        spark.conf.set(STATE_STORE, ROCKSDB_STORE)


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with its declared schema.

    A table stored as a folder streams the files that land in it; a table
    stored as one file streams that file from its parent folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, _, file_name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", file_name)
        path = parent
    return conform(reader.parquet(path), name)


def _digest(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart by the text of ``columns``, each with its length, or a mark for null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*parts)))


def _first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each digest in every batch of rows."""
    for batch in batches:
        codes = batch.column("_digest").dictionary_encode().indices.to_numpy()
        yield batch.take(pa.array(np.sort(np.unique(codes, return_index=True)[1])))


def dedupe_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``stream`` with exact repeats across the whole stream counted once.

    The state store keeps a digest per row, not the row.  Streaming deduplication
    sends every copy of a row to one state partition, so copies that arrive together
    are dropped before: of a large group, one row per batch of some thousand rows is left.
    """
    keyed = stream.select(*columns).withColumn("_digest", _digest(columns))
    return keyed.mapInArrow(_first_rows, keyed.schema).dropDuplicates(["_digest"]).drop("_digest")


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch a no-op.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``df`` writing batch folders under ``sink`` with its own checkpoint."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(batch_writer(sink)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def batches(spark: SparkSession, path: str, schema_of: DataFrame) -> DataFrame:
    """All batch folders under ``path``; ``schema_of`` (an empty frame) if none was written yet."""
    if not path_exists(spark, path):
        return schema_of.withColumn("batch_id", F.lit(0).cast("int"))
    return spark.read.parquet(path)


def latest(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value per key: the row of the highest batch id."""
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )


def _compacted_upto(spark: SparkSession, path: str) -> int | None:
    """Highest batch id folded into a complete snapshot of ``path``, if any."""
    done = [
        int(d.split("=", 1)[1])
        for d in list_dirs(spark, f"{path}_compacted")
        if d.startswith("upto=") and is_complete(spark, f"{path}_compacted/{d}")
    ]
    return max(done) if done else None


def current(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema_of: DataFrame
) -> DataFrame:
    """Current value per key: the newest snapshot plus the batch folders after it.

    Batch folders already folded into the snapshot are pruned by their
    ``batch_id`` partition value and never read.
    """
    upto = _compacted_upto(spark, path)
    recent = batches(spark, path, schema_of)
    if upto is None:
        return latest(recent, keys, values)
    snap = spark.read.parquet(f"{path}_compacted/upto={upto}").withColumn("batch_id", F.lit(upto).cast("int"))
    recent = recent.where(F.col("batch_id") > upto).select(*snap.columns)
    return latest(snap.unionByName(recent), keys, values)


def compact(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema_of: DataFrame
) -> int | None:
    """Fold the committed batch folders of ``path`` into ``<path>_compacted/upto=<id>``.

    A batch that is still being written, and all after it, are left for the next time.

    The snapshot holds one row per key; readers use it with the later batch
    folders (see :func:`current`).  Nothing is deleted, and a snapshot that was
    already written is reused.  Returns the highest batch id folded in.
    """
    written, upto = set(list_dirs(spark, path)), _compacted_upto(spark, path)
    top = -1 if upto is None else upto
    while f"batch_id={top + 1}" in written and is_complete(spark, f"{path}/batch_id={top + 1}"):
        top += 1
    if top < 0:
        return None
    if upto is None or upto < top:
        recent = batches(spark, path, schema_of).where(F.col("batch_id") <= top)
        if upto is not None:
            snap = spark.read.parquet(f"{path}_compacted/upto={upto}").withColumn("batch_id", F.lit(upto).cast("int"))
            recent = snap.unionByName(recent.where(F.col("batch_id") > upto).select(*snap.columns))
        folded = latest(recent, keys, values)
        write_once(folded, f"{path}_compacted/upto={top}")
    return top
