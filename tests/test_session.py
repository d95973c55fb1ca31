"""Session sizing sets only what the user left unset."""

import os

import pytest

from yardbook import session
from yardbook.session import size_session, table_bytes
from yardbook.sources.tables import table_path

KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_sizing_respects_user_settings(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert table_bytes(spark, table_path(tables, "lots")) > 0
    spark.conf.unset(KEY)
    size_session(spark, tables)
    assert int(spark.conf.get(KEY)) >= spark.sparkContext.defaultParallelism
    spark.conf.set(KEY, "7")
    size_session(spark, tables)
    assert spark.conf.get(KEY) == "7"
    spark.conf.unset(KEY)


def test_sizes_follow_the_tables_that_are_open(spark, tmp_path):
    for name, rows in (("small", 10), ("large", 200_000)):
        spark.range(rows).coalesce(1).write.parquet(f"{tmp_path}/{name}/lots.parquet")
    size_session(spark, f"{tmp_path}/small")
    small = int(spark.conf.get(KEY))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(session, "TARGET_PARTITION_BYTES", 64 * 1024)
        size_session(spark, f"{tmp_path}/large")
    assert int(spark.conf.get(KEY)) > small
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) == 8 * 1024
    size_session(spark, f"{tmp_path}/small")
    assert int(spark.conf.get(KEY)) == small
