"""Small hand-built auction tables for exact expected values.

Clients A, B, C and D (D never registers), one agent, four days each holding
both sales.  Prices come from quantity 1 and weight 1.00, so a lot's price is
its unit price.  Client names, ids and agents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from yardbook.sources.tables import SCHEMAS, AuctionTables

AS_OF = dt.datetime(2020, 9, 27, 12, 0, 0)


def _lot(species, day, lot, seller, buyer, price, **over):
    row = {
        "sale_id": ("C" if species == "cattle" else "S") + str(day),
        "lot_number": str(lot),
        "species": species,
        "day_id": day,
        "seller_paddle": seller,
        "agent_id": "AG1",
        "auctioneer_id": "AG1",
        "breed": "Angus" if species == "cattle" else "Merino",
        "sex": "B",
        "age": 2,
        "quantity": 1,
        "avg_weight_kg": Decimal("1.00") if species == "cattle" else None,
        "reserve": None,
        "buyer_paddle": buyer,
        "unit_price": None if price is None else Decimal(price),
        "passed_in": None if price is None else False,
    }
    row.update(over)
    return row


DAYS = [
    (1, dt.date(2019, 9, 27)),
    (2, dt.date(2019, 12, 31)),
    (3, dt.date(2020, 1, 1)),
    (4, dt.date(2020, 9, 27)),
]
REGISTRATIONS = [(1, 1, "A"), (2, 1, "A"), (2, 2, "B"), (3, 1, "B"), (3, 2, "C"), (4, 1, "A"), (4, 2, "C")]
LOTS = [
    _lot("cattle", 2, 1, 1, 2, "100.25"),
    _lot("cattle", 3, 1, 1, 2, "200.25"),
    _lot("cattle", 3, 2, 2, None, None),
    _lot("cattle", 4, 1, 1, 9, "10.00"),
    _lot("sheep", 3, 1, 2, 1, "50.00"),
]


def frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def trap_tables(spark: SparkSession, lots=None, registrations=None) -> AuctionTables:
    days = [{"day_id": d, "auction_date": date, "saleyard": "Yard"} for d, date in DAYS]
    sales = [
        {"sale_id": p + str(d), "species": s, "day_id": d, "start_time": "09:00:00"}
        for d, _ in DAYS
        for p, s in (("C", "cattle"), ("S", "sheep"))
    ]
    clients = [{"client_id": c, "full_name": f"Name {c}"} for c in "ABCD"]
    agents = [{"agent_id": "AG1", "full_name": "Agent One", "firm": None, "is_auctioneer": True}]
    regs = registrations or [
        {"day_id": d, "paddle": p, "client_id": c, "registered_at": dt.datetime(2019, 1, 1)}
        for d, p, c in REGISTRATIONS
    ]
    return AuctionTables(
        spark,
        None,
        auction_days=frame(spark, "auction_days", days),
        auctions=frame(spark, "auctions", sales),
        auction_clients=frame(spark, "auction_clients", clients),
        stock_agents=frame(spark, "stock_agents", agents),
        registrations=frame(spark, "registrations", regs),
        lots=frame(spark, "lots", lots or LOTS),
    )
