"""Access audit: label each logged request allowed or denied by the grants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["request_id", "principal", "privilege", "object_name", "allowed"]


def _asked(requests: DataFrame) -> DataFrame:
    """Requests with ``asked_privilege`` and ``asked_object`` in the form that grants are stored in."""
    return requests.withColumns(
        {
            "asked_privilege": F.upper(F.trim("privilege")),
            "asked_object": F.lower(F.trim("object_name")),
        }
    )


def label_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``allowed`` to each request row.

    A request is allowed if a grant of its exact principal has privilege ALL
    or the request's privilege (trimmed, upper case) on object ``*`` or the
    request's object (trimmed, lower case).  A NULL object or a principal
    without grants is denied.

    Four grant keys can allow a request; each is looked up by a left join to the
    distinct grants, so a request stays one row, in a batch and in a stream.
    """
    labelled, hits = _asked(requests), []
    for privilege in ("ALL", None):
        for obj in ("*", None):
            held = grants.where(F.lit(True) if privilege is None else F.col("privilege") == privilege)
            held = held.where(F.lit(True) if obj is None else F.col("object_name") == obj)
            keys = {"principal": "principal"}
            keys |= {} if privilege else {"asked_privilege": "privilege"}
            keys |= {} if obj else {"asked_object": "object_name"}
            hits.append(f"_hit{len(hits)}")
            found = held.select(*[F.col(c).alias(k) for k, c in keys.items()]).distinct().withColumn(hits[-1], F.lit(True))
            labelled = labelled.join(found, list(keys), "left")
    allowed = F.col("object_name").isNotNull() & F.coalesce(*hits, F.lit(False))
    return labelled.withColumn("allowed", allowed).select(*requests.columns, "allowed")


def grant_review(log: DataFrame, grants: DataFrame) -> DataFrame:
    """Per grant: the requests it covers, those that no other grant covers, and its last use.

    Requests count once per id.  They are summed per principal, privilege and object
    before they meet the grants, so a busy principal is a few rows by then.
    """
    asked = ["principal", "asked_privilege", "asked_object"]
    usage = (
        _asked(log.where(F.col("object_name").isNotNull()).dropDuplicates(["request_id"]))
        .groupBy(*asked)
        .agg(F.count(F.lit(1)).alias("n"), F.max("logged_at").alias("last"))
    )
    covering = F.array_distinct(
        F.array(
            *[
                F.struct(p.alias("privilege"), o.alias("object_name"))
                for p in (F.col("asked_privilege"), F.lit("ALL"))
                for o in (F.col("asked_object"), F.lit("*"))
            ]
        )
    )
    key = ["principal", "privilege", "object_name"]
    used = usage.select(*asked, "n", "last", F.inline(covering)).join(grants.select(*key).distinct(), key)
    alone = used.groupBy(*asked).agg(F.count(F.lit(1)).alias("grants"))
    per_grant = (
        used.join(alone, asked)
        .groupBy(*key)
        .agg(
            F.sum("n").alias("requests"),
            F.sum(F.when(F.col("grants") == 1, F.col("n"))).alias("sole_requests"),
            F.max("last").alias("last_used"),
        )
    )
    return grants.select(*key).join(per_grant, key, "left").select(
        *key,
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("sole_requests", F.lit(0)).cast("bigint").alias("sole_requests"),
        "last_used",
    )


def audit_access(log: DataFrame, grants: DataFrame) -> DataFrame:
    """One labelled row per distinct request id (rows sharing an id are copies)."""
    requests = log.select("request_id", "principal", "privilege", "object_name").dropDuplicates(["request_id"])
    return label_requests(requests, grants).select(*AUDIT_COLUMNS)


def denials_by_principal(audited: DataFrame) -> DataFrame:
    """Requests and denied requests per principal."""
    return audited.groupBy("principal").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("allowed")).alias("denied")
    )


def audit_daily(log: DataFrame, grants: DataFrame) -> DataFrame:
    """Requests and denied requests per calendar day of logging."""
    requests = log.select(
        "request_id", "principal", "privilege", "object_name", F.to_date("logged_at").alias("log_date")
    ).dropDuplicates(["request_id"])
    return (
        label_requests(requests, grants)
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("allowed")).alias("denied"))
    )
