"""Where jobs write: a folder under the cluster's shared checkpoint folder.

Jobs that materialise tables, streaming checkpoints or quarantine files write
under ``spark.checkpoint.dir``, the shared folder every executor can reach.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a folder set on the context).  A
    local session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = "file://" + tempfile.mkdtemp(prefix="yardbook-")
    sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str, run_id: str | None = None, inputs: Sequence[str] = ()) -> str:
    """Folder of one run of a job.

    The run is named by ``run_id`` or the session's ``spark.yardbook.run.id``; a job
    started again under the same name resumes: streams read only new files and set-up jobs
    append nothing twice.  Without a name, every run starts anew.  A job that keeps what it
    made from files or folders names them as ``inputs``: when one of them changes, or others
    are given, its next run has a folder of its own instead of answering with old rows.
    """
    run_id = run_id or spark.conf.get("spark.yardbook.run.id", None) or uuid.uuid4().hex
    folder = f"{shared_dir(spark)}/yardbook/{job}/{run_id}"
    return f"{folder}/{state_of(spark, inputs)}" if inputs else folder


def _located(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers and writers resolve them.

    A path without a scheme belongs to the cluster's default file system, which
    need not be the driver's disk.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def state_of(spark: SparkSession, paths: Sequence[str]) -> str:
    """A name for what the files or folders at ``paths`` hold now; it changes when one of them does."""
    found = []
    for path in paths:
        hpath, fs = _located(spark, path)
        if fs.exists(hpath):
            held, status = fs.getContentSummary(hpath), fs.getFileStatus(hpath)
            found.append((path.rstrip("/"), held.getLength(), held.getFileCount(), status.getModificationTime()))
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists."""
    hpath, fs = _located(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a single file (not a folder)."""
    hpath, fs = _located(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    hpath, fs = _located(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a Parquet write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier attempt already committed it.

    Spark commits a Parquet write as a whole, so a stopped job leaves either
    nothing or a complete folder; a rerun reuses the complete folder, which is
    what makes multi-step jobs restartable.  Returns the folder read back.
    """
    spark = df.sparkSession
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
