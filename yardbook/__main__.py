"""Run one yardbook job from the command line.

    python -m yardbook <job> <tables_dir> [--out PATH] [--show N] [--run-id NAME]

Writes the job's result as Parquet to ``--out`` (replacing it), or prints the
first ``--show`` rows.  ``python -m yardbook --list`` lists the jobs.  Run it
with ``spark-submit`` on a cluster, with ``spark.checkpoint.dir`` set to a
shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from yardbook.plans import audit, cleaning, ledger, lots, parties, reports, results, sales, setup, statements, streams, trace, validation

_MODULES = [reports, ledger, parties, lots, validation, results, audit, setup, streams, sales, statements, cleaning, trace]


def jobs() -> dict[str, object]:
    """Every public job function ``(spark, tables_dir) -> DataFrame`` of the plans modules."""
    found = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="yardbook", description="Run one yardbook job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--run-id", help="resume the run of this name, or start it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(f"{n}: {(available[n].__doc__ or '').strip().splitlines()[0]}" for n in sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job from --list and a tables folder (unknown job {args.job!r})")
    spark = SparkSession.builder.appName(f"yardbook-{args.job}").getOrCreate()
    if args.run_id:
        spark.conf.set("spark.yardbook.run.id", args.run_id)
    df = available[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
