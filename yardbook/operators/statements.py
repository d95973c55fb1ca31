"""Statements of what each client sold and bought on a sale day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.columns import MONEY
from yardbook.operators.ledger import paddle_amounts
from yardbook.operators.lots import sold_lots
from yardbook.operators.parties import resolved_paddles


def client_statements(lots: DataFrame, registrations: DataFrame) -> DataFrame:
    """A line per sold lot and party, with the party's balance of the day over all its paddles.

    A lot whose seller and buyer are one client gives that client two lines; a paddle that names
    nobody gives none.  Balances are summed per paddle before they meet the registrations, and
    the lines join once, on their day and paddle.
    """
    sold = sold_lots(lots)
    paddles = resolved_paddles(registrations)
    balance = F.sum(F.coalesce("sold", F.lit(0)) - F.coalesce("bought", F.lit(0))).cast(MONEY)
    balances = paddles.join(paddle_amounts(sold), ["day_id", "paddle"]).groupBy("client_id", "day_id").agg(balance.alias("balance"))
    accounts = paddles.join(balances, ["client_id", "day_id"])
    side = lambda name, paddle: F.struct(F.lit(name).alias("side"), F.col(paddle).alias("paddle"))
    sides = F.inline(F.array(side("sold", "seller_paddle"), side("bought", "buyer_paddle")))
    lines = sold.select("day_id", "sale_id", "lot_number", "quantity", "price", sides).where("paddle is not null")
    return lines.join(accounts, ["day_id", "paddle"]).select(
        "client_id", "day_id", "side", "sale_id", "lot_number", "quantity", "price", "balance"
    )
