"""Access requests labelled allowed or denied as the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.operators.audit import AUDIT_COLUMNS, label_requests
from yardbook.streaming.common import dedupe_stream, use_rocksdb_state


def start_audit_stream(log_stream: DataFrame, grants: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Label each new request id and write denied ones to an alerts folder too.

    Rows already seen are dropped in the state store (rows sharing a request
    id are copies), so a re-sent row counts once; the grants are a small static table joined to every batch.
    """
    use_rocksdb_state(log_stream.sparkSession)
    labelled = label_requests(
        dedupe_stream(log_stream, ["request_id", "principal", "privilege", "object_name"]),
        grants,
    ).select(*AUDIT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/audit/batch_id={batch_id}")
        batch.where(~F.col("allowed")).write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    writer = labelled.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{out}/checkpoints/audit"
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def audited(spark: SparkSession, out: str) -> DataFrame:
    """All requests labelled so far."""
    return spark.read.parquet(f"{out}/audit").select(*AUDIT_COLUMNS)
