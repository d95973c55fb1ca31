"""Who a paddle, a client id or an agent id names.

A paddle belongs to one day: ``(day_id, paddle)`` names a client through the
registrations of that day.  Registrations are dirty (repeated rows, a paddle
given twice, ids in the wrong case), so a key resolves only when its
registrations carry exactly one distinct non-null canonical client id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions import canon


def resolved_paddles(registrations: DataFrame) -> DataFrame:
    """``(day_id, paddle, client_id)`` for every key that names one client.

    min and max of the canonical id per key are partial aggregates, so a hot
    day or paddle is combined on the map side before the shuffle.
    """
    return (
        registrations.select("day_id", "paddle", canon("client_id").alias("cid"))
        .groupBy("day_id", "paddle")
        .agg(F.min("cid").alias("lo"), F.max("cid").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("day_id", "paddle", F.col("lo").alias("client_id"))
    )


def client_ids(clients: DataFrame) -> DataFrame:
    """Distinct canonical client ids of the client table."""
    return clients.select(canon("client_id").alias("client_id")).where(
        F.col("client_id").isNotNull()
    ).distinct()


def client_names(clients: DataFrame) -> DataFrame:
    """``(client_id, name)``: a client's name is that of its row with the smallest stored id."""
    return (
        clients.where(F.col("client_id").isNotNull())
        .groupBy(canon("client_id").alias("client_id"))
        .agg(F.min_by("full_name", "client_id").alias("name"))
    )


def agent_names(agents: DataFrame) -> DataFrame:
    """``(agent_key, name)`` of stock agents by canonical id (auctioneers included)."""
    return (
        agents.where(F.col("agent_id").isNotNull())
        .groupBy(canon("agent_id").alias("agent_key"))
        .agg(F.min_by("full_name", "agent_id").alias("name"))
    )


def registered_paddles(registrations: DataFrame, clients: DataFrame) -> DataFrame:
    """Resolved ``(day_id, paddle, client_id)`` whose client is in the client table."""
    return resolved_paddles(registrations).join(client_ids(clients), "client_id", "left_semi")
