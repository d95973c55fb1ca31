"""Table changes on immutable Parquet tables.

Parquet files are never changed in place: each change returns a new DataFrame
that a job writes as a new snapshot.  NULL predicates behave as in SQL: an
``UPDATE`` or ``DELETE`` whose condition is NULL for a row leaves that row alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_to(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows laid out as a table with ``schema``: columns in its order, missing ones NULL.

    The insert-into-named-columns form: the target's other columns get NULL.
    """
    empty = rows.sparkSession.createDataFrame([], schema)
    return empty.unionByName(rows.select(*[c for c in rows.columns if c in schema.fieldNames()]), allowMissingColumns=True)


def add_nullable_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns of the given types, NULL on every existing row."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()})


def add_default_column(df: DataFrame, name: str, value, type_: str) -> DataFrame:
    """Add a non-null column holding a default value."""
    return df.withColumn(name, F.lit(value).cast(type_))


def _holds(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true."""
    hit = _holds(predicate)
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~_holds(predicate))


def update_joined(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Set ``columns`` of target rows from the change row with the same keys.

    ``changes`` must hold at most one row per key (aggregate it first); target
    rows without a change keep their values, NULLs in a change are written.
    """
    flagged = changes.select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"_new_{c}") for c in columns],
        F.lit(True).alias("_matched"),
    )
    joined = target.join(flagged, list(keys), "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.withColumns(
        {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    ).select(*target.columns)


def add_joined(target: DataFrame, amounts: DataFrame, keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Add an amount to columns of the target rows with the same keys; NULL counts as 0 when adding.

    ``columns`` maps each target column to that of ``amounts``, which holds at most one row
    per key.  Where the amount is NULL the column keeps its value.
    """
    named = amounts.select(*keys, *[F.col(a).alias(f"_add_{c}") for c, a in columns.items()])
    added = {
        c: F.when(F.col(f"_add_{c}").isNull(), F.col(c))
        .otherwise(F.coalesce(F.col(c), F.lit(0)) + F.col(f"_add_{c}"))
        .cast(target.schema[c].dataType)
        for c in columns
    }
    return target.join(named, list(keys), "left").withColumns(added).select(*target.columns)


def update_from_subquery(
    target: DataFrame,
    aggregate: DataFrame,
    keys: Sequence[str],
    column: str,
    value: str,
    default,
    predicate: Column | None = None,
) -> DataFrame:
    """Set ``column`` from a per-key aggregate on selected rows; ``default`` if absent.

    The correlated ``SET c = (SELECT COUNT(...) WHERE k = t.k)`` form becomes
    one grouped aggregate joined back by key.
    """
    agg = aggregate.select(*[F.col(k) for k in keys], F.col(value).alias("_agg"))
    joined = target.join(agg, list(keys), "left")
    new = F.coalesce(F.col("_agg"), F.lit(default))
    if predicate is not None:
        new = F.when(_holds(predicate), new).otherwise(F.col(column))
    return joined.withColumn(column, new.cast(target.schema[column].dataType)).select(*target.columns)
