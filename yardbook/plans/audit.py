"""Access audit of the request log against the grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators import audit as A
from yardbook.session import open_tables


def audit_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request labelled allowed or denied by the grants."""
    db = open_tables(spark, tables_dir)
    return A.audit_access(db.access_log, db.privilege_grants)


def access_denials_by_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and denials per principal."""
    return A.denials_by_principal(audit_access(spark, tables_dir))


def access_audit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and denials per calendar day of logging."""
    db = open_tables(spark, tables_dir)
    return A.audit_daily(db.access_log, db.privilege_grants)


def grant_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each grant was used, when last, and what depends on it alone."""
    db = open_tables(spark, tables_dir)
    return A.grant_review(db.access_log, db.privilege_grants)


# Each distinct request with whether some grant allows it.
AUDIT_ACCESS_SQL = """WITH r AS (SELECT DISTINCT request_id, principal, privilege, object_name FROM access_log)
SELECT r.request_id, r.principal, r.privilege, r.object_name,
       r.object_name IS NOT NULL AND EXISTS (
         SELECT 1 FROM privilege_grants g
         WHERE g.principal = r.principal
           AND (g.privilege = 'ALL' OR g.privilege = upper(trim(r.privilege)))
           AND (g.object_name = '*' OR g.object_name = lower(trim(r.object_name)))) AS allowed
FROM r"""

# Requests and denials per principal.
ACCESS_DENIALS_BY_PRINCIPAL_SQL = f"""WITH a AS ({AUDIT_ACCESS_SQL})
SELECT principal, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE NOT allowed) AS BIGINT) AS denied
FROM a GROUP BY principal"""

# Requests and denials per day of logging.
ACCESS_AUDIT_DAILY_SQL = f"""WITH a AS ({AUDIT_ACCESS_SQL}),
d AS (SELECT DISTINCT request_id, CAST(logged_at AS DATE) AS log_date FROM access_log)
SELECT d.log_date, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE NOT a.allowed) AS BIGINT) AS denied
FROM a JOIN d USING (request_id) GROUP BY d.log_date"""

# Per grant: covered requests, those covered by it alone, and the last use.
GRANT_REVIEW_SQL = """WITH r AS (
  SELECT request_id, any_value(principal) AS principal, any_value(privilege) AS privilege,
         any_value(object_name) AS object_name, any_value(logged_at) AS logged_at
  FROM access_log GROUP BY request_id),
c AS (SELECT r.request_id, r.logged_at, g.principal, g.privilege, g.object_name,
             count(*) OVER (PARTITION BY r.request_id) AS grants
      FROM r JOIN privilege_grants g ON g.principal = r.principal
       AND (g.privilege = 'ALL' OR g.privilege = upper(trim(r.privilege)))
       AND (g.object_name = '*' OR g.object_name = lower(trim(r.object_name)))
      WHERE r.object_name IS NOT NULL)
SELECT g.principal, g.privilege, g.object_name, CAST(count(c.request_id) AS BIGINT) AS requests,
       CAST(count(c.request_id) FILTER (WHERE c.grants = 1) AS BIGINT) AS sole_requests, max(c.logged_at) AS last_used
FROM privilege_grants g LEFT JOIN c USING (principal, privilege, object_name)
GROUP BY g.principal, g.privilege, g.object_name"""
