"""SQL building blocks shared by the reference queries of the jobs.

They state, for DuckDB over the same Parquet tables, what the Spark operators
compute: lot prices, paddle resolution and client and agent names.
"""

# Money value of a lot row: per kg for cattle, per head for sheep, rounded to cents.
PRICE = """CAST(CASE WHEN passed_in THEN NULL
     WHEN species = 'cattle' THEN round(quantity * avg_weight_kg * unit_price, 2)
     WHEN species = 'sheep' THEN round(quantity * unit_price, 2) END AS DECIMAL(18,2))"""

# Distinct lots rows with their price.
PRICED_LOTS = f"""priced AS (SELECT d.*, {PRICE} AS price FROM (SELECT DISTINCT * FROM lots) d)"""

# (day_id, paddle) keys that name exactly one canonical client id.
RESOLVED = """resolved AS (
  SELECT day_id, paddle, min(upper(trim(client_id))) AS client_id
  FROM registrations GROUP BY day_id, paddle
  HAVING count(DISTINCT upper(trim(client_id))) = 1)"""

# Canonical client ids of the client table.
CLIENT_IDS = """client_ids AS (
  SELECT DISTINCT upper(trim(client_id)) AS client_id FROM auction_clients WHERE client_id IS NOT NULL)"""

# A client's name: the full_name of its row with the smallest stored id.
CLIENT_NAMES = """client_names AS (
  SELECT cid, full_name AS name FROM (
    SELECT upper(trim(client_id)) AS cid, full_name,
           row_number() OVER (PARTITION BY upper(trim(client_id)) ORDER BY client_id) AS rn
    FROM auction_clients WHERE client_id IS NOT NULL) WHERE rn = 1)"""

# An agent's name by canonical id.
AGENT_NAMES = """agent_names AS (
  SELECT ak, full_name AS name FROM (
    SELECT upper(trim(agent_id)) AS ak, full_name,
           row_number() OVER (PARTITION BY upper(trim(agent_id)) ORDER BY agent_id) AS rn
    FROM stock_agents WHERE agent_id IS NOT NULL) WHERE rn = 1)"""

# Registrations that name a known client.
REGISTERED = f"""{CLIENT_IDS},
{RESOLVED},
registered AS (SELECT * FROM resolved WHERE client_id IN (SELECT client_id FROM client_ids))"""
