"""Sale clearance and agent sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.operators import guides, sales as O
from yardbook.plans.sql import PRICED_LOTS, RESOLVED
from yardbook.session import open_tables


def sale_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearance per sale: lots and head offered and sold, lots passed in, value sold."""
    db = open_tables(spark, tables_dir)
    return O.sale_summary(db.lots, db.auctions, db.auction_days)


def agent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots and head offered and sold, and value sold, per stock agent and year."""
    db = open_tables(spark, tables_dir)
    return O.agent_sales(db.lots, db.stock_agents, db.auctions, db.auction_days)


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lots, head and prices per species and breed, with the change on the month before."""
    db = open_tables(spark, tables_dir)
    return O.market_report(db.lots, db.auctions, db.auction_days)


def reserve_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested reserve for every lot awaiting sale: the median price of comparable lots in the year before."""
    db = open_tables(spark, tables_dir)
    return guides.reserve_guide(db.lots, db.auctions, db.auction_days)


def buyer_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and year: days attended, and lots, head and value bought."""
    db = open_tables(spark, tables_dir)
    return O.buyer_activity_by_year(db.lots, db.registrations, db.auction_days)


_MEASURES = """CAST(count(p.sale_id) AS BIGINT) AS lots_offered,
       CAST(count(p.price) AS BIGINT) AS lots_sold,
       CAST(count(*) FILTER (WHERE p.passed_in) AS BIGINT) AS lots_passed_in,
       CAST(coalesce(sum(p.quantity), 0) AS BIGINT) AS head_offered,
       CAST(coalesce(sum(CASE WHEN p.price IS NOT NULL THEN p.quantity END), 0) AS BIGINT) AS head_sold,
       CAST(sum(p.price) AS DECIMAL(18,2)) AS value_sold"""

# Per sale of the sales table: offered, sold and passed-in lots, head, and value sold.
SALE_SUMMARY_SQL = f"""WITH {PRICED_LOTS}
SELECT a.sale_id, a.species, a.day_id, d.auction_date, d.saleyard,
       {_MEASURES}
FROM auctions a LEFT JOIN auction_days d ON d.day_id = a.day_id
LEFT JOIN priced p ON upper(trim(p.sale_id)) = upper(trim(a.sale_id))
GROUP BY a.sale_id, a.species, a.day_id, d.auction_date, d.saleyard"""

# The date of each known sale.
_SALE_DATES = """dates AS (SELECT DISTINCT upper(trim(a.sale_id)) AS sk, d.auction_date
  FROM auctions a JOIN auction_days d ON d.day_id = a.day_id)"""

# Per canonical agent id and year: offered, sold and passed-in lots, head, and value sold.
AGENT_SALES_SQL = f"""WITH {PRICED_LOTS},
{_SALE_DATES},
names AS (SELECT ak, full_name, firm FROM (
    SELECT upper(trim(agent_id)) AS ak, full_name, firm,
           row_number() OVER (PARTITION BY upper(trim(agent_id)) ORDER BY agent_id) AS rn
    FROM stock_agents WHERE agent_id IS NOT NULL) WHERE rn = 1)
SELECT n.ak AS agent_id, n.full_name, n.firm, CAST(year(d.auction_date) AS INTEGER) AS year,
       {_MEASURES}
FROM names n JOIN priced p ON upper(trim(p.agent_id)) = n.ak
JOIN dates d ON d.sk = upper(trim(p.sale_id))
GROUP BY n.ak, n.full_name, n.firm, year(d.auction_date)"""

# Per month, species and breed: what sold, at which prices, and the change of the average price.
MARKET_REPORT_SQL = f"""WITH {PRICED_LOTS},
{_SALE_DATES},
m AS (
  SELECT CAST(date_trunc('month', d.auction_date) AS DATE) AS month, p.species, lower(trim(p.breed)) AS breed,
         CAST(count(*) AS BIGINT) AS lots, CAST(sum(p.quantity) AS BIGINT) AS head,
         CAST(sum(p.price) AS DOUBLE) / nullif(CAST(sum(CASE WHEN p.species = 'cattle'
           THEN p.quantity * p.avg_weight_kg ELSE p.quantity END) AS DOUBLE), 0) AS avg_price,
         min(p.unit_price) AS low_price, max(p.unit_price) AS high_price
  FROM priced p JOIN dates d ON d.sk = upper(trim(p.sale_id)) WHERE p.price IS NOT NULL GROUP BY ALL)
SELECT m.*, m.avg_price - b.avg_price AS price_change
FROM m LEFT JOIN m b ON b.species = m.species AND b.breed IS NOT DISTINCT FROM m.breed
  AND b.month = m.month - INTERVAL 1 MONTH"""

# Per client and year of registration: days attended and what the client bought that year.
BUYER_ACTIVITY_BY_YEAR_SQL = f"""WITH {PRICED_LOTS},
{RESOLVED},
years AS (SELECT day_id, CAST(year(auction_date) AS INTEGER) AS year FROM auction_days),
attended AS (
  SELECT r.client_id, y.year, CAST(count(*) AS BIGINT) AS days_attended
  FROM (SELECT DISTINCT day_id, upper(trim(client_id)) AS client_id FROM registrations WHERE client_id IS NOT NULL) r
  JOIN years y ON y.day_id = r.day_id GROUP BY r.client_id, y.year),
bought AS (
  SELECT r.client_id, y.year, count(*) AS lots, sum(p.quantity) AS head, sum(p.price) AS value
  FROM priced p JOIN resolved r ON r.day_id = p.day_id AND r.paddle = p.buyer_paddle
  JOIN years y ON y.day_id = p.day_id
  WHERE p.price IS NOT NULL GROUP BY r.client_id, y.year)
SELECT a.client_id, a.year, a.days_attended,
       CAST(coalesce(b.lots, 0) AS BIGINT) AS lots_bought, CAST(coalesce(b.head, 0) AS BIGINT) AS head_bought,
       CAST(b.value AS DECIMAL(18,2)) AS value_bought
FROM attended a LEFT JOIN bought b ON b.client_id = a.client_id AND b.year = a.year"""

# The median is taken over the comparable lots themselves.
RESERVE_GUIDE_SQL = """WITH dated AS (
  SELECT l.*, upper(trim(l.breed)) AS bk, upper(trim(l.sex)) AS xk, d.auction_date
  FROM (SELECT DISTINCT * FROM lots) l
  JOIN auctions a ON upper(trim(a.sale_id)) = upper(trim(l.sale_id))
  JOIN auction_days d ON d.day_id = a.day_id),
waiting AS (SELECT *, row_number() OVER () AS n FROM dated
            WHERE buyer_paddle IS NULL AND unit_price IS NULL AND passed_in IS NULL),
found AS (SELECT w.n, count(*) AS lots, median(CAST(s.unit_price * 100 AS BIGINT)) AS cents
          FROM waiting w JOIN dated s
            ON s.species = w.species AND s.bk = w.bk AND s.xk = w.xk
           AND s.auction_date < w.auction_date AND s.auction_date >= w.auction_date - INTERVAL 1 YEAR
          WHERE s.unit_price IS NOT NULL AND s.passed_in IS NOT TRUE GROUP BY w.n)
SELECT w.sale_id, w.lot_number, w.species, w.breed, w.sex, w.reserve, coalesce(f.lots, 0) AS comparable_lots,
       CAST(CAST(floor(f.cents + 0.5) AS BIGINT) * 0.01 AS DECIMAL(8,2)) AS guide_price
FROM waiting w LEFT JOIN found f ON f.n = w.n"""
