"""Validations that list the dirty keys the other operators have to tolerate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions import canon
from yardbook.operators.lots import distinct_lots
from yardbook.operators.parties import resolved_paddles
from yardbook.sources.tables import LOT_COLUMNS


def registration_key_conflicts(registrations: DataFrame) -> DataFrame:
    """Paddles given to two or more different clients on one day.

    Registrations are reduced to distinct (key, client) pairs with a row
    count; keys are counted first, and id lists are built only for the keys
    in conflict.
    """
    pairs = (
        registrations.select("day_id", "paddle", canon("client_id").alias("cid"))
        .groupBy("day_id", "paddle", "cid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = ["day_id", "paddle"]
    conflicts = (
        pairs.groupBy(*keys)
        .agg(F.count("cid").alias("ids"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("ids") >= 2)
        .select(*keys, "rows")
    )
    lists = (
        pairs.where(F.col("cid").isNotNull())
        .join(conflicts.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("cid")).alias("client_ids"))
    )
    return conflicts.join(lists, keys).select("day_id", "paddle", "client_ids", "rows")


def lot_key_conflicts(lots: DataFrame) -> DataFrame:
    """Lot keys held by two or more differing rows, with version and row counts."""
    versions = lots.groupBy(*LOT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(canon("sale_id").alias("sale_id"), canon("lot_number").alias("lot_number"))
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def client_id_case_conflicts(clients: DataFrame) -> DataFrame:
    """Client ids stored more than once in different case or spacing.

    Rows are counted per canonical id first; stored ids are listed only for
    the ids held by two or more rows.
    """
    keyed = clients.where(F.col("client_id").isNotNull()).withColumn("key", canon("client_id"))
    counts = (
        keyed.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("full_name").alias("names"))
        .where(F.col("n") >= 2)
    )
    lists = (
        keyed.join(counts.select("key"), "key", "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("client_id")).alias("stored_ids"))
    )
    return counts.join(lists, "key").select(F.col("key").alias("client_id"), "stored_ids", "names")


def unresolved_lot_parties(lots: DataFrame, registrations: DataFrame) -> DataFrame:
    """Lots whose seller or buyer paddle names nobody on the lot's day.

    A seller role row for a NULL or unresolved seller paddle, a buyer role row
    for a set but unresolved buyer paddle.
    """
    d = distinct_lots(lots)
    known = resolved_paddles(registrations).select("day_id", "paddle", F.lit(True).alias("ok"))
    roles = d.select(
        "sale_id",
        "lot_number",
        "day_id",
        F.inline(
            F.array(
                F.struct(F.lit("seller").alias("role"), F.col("seller_paddle").alias("paddle")),
                F.struct(F.lit("buyer").alias("role"), F.col("buyer_paddle").alias("paddle")),
            )
        ),
    ).where((F.col("role") == "seller") | F.col("paddle").isNotNull())
    return (
        roles.join(known, ["day_id", "paddle"], "left")
        .where(F.col("ok").isNull())
        .select("sale_id", "lot_number", "day_id", "role", "paddle")
    )
