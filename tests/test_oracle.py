"""Each job equals its reference SQL (DuckDB over the same Parquet tables).

Jobs and SQL are paired by name: ``FOO_SQL`` in a plans module states what
the function ``foo`` of that module returns.
"""

import importlib
import os

import pytest

from tests.oracle import assert_same

MODULES = ["reports", "ledger", "parties", "lots", "validation", "results", "audit", "streams", "sales", "trace", "statements", "cleaning"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"yardbook.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=f"{m}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql(spark, data_root, fn, sql):
    tables = os.path.join(data_root, "sf0.01")
    assert_same(fn(spark, tables), tables, sql)
