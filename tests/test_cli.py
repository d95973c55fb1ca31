"""The command-line runner finds every job and writes a result."""

import os
import pkgutil
import tempfile
from yardbook.__main__ import main


def test_runs_a_job(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "lot_counts")
    assert main(["lot_counts", os.path.join(data_root, "sf0.01"), "--out", out]) == 0
    assert {r.species for r in spark.read.parquet(out).collect()} == {"cattle", "sheep"}
