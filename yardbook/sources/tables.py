"""Schemas of the auction tables and a reader for a folder of Parquet tables.

Each table is stored as ``<root>/<name>.parquet`` (a file or a folder of part
files).  Reading selects the declared columns with their declared types, so a
projection of two columns reads two columns and every operator sees the same
schema whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOTS = _schema(
    ("sale_id", S),
    ("lot_number", S),
    ("species", S),
    ("day_id", L),
    ("seller_paddle", I),
    ("agent_id", S),
    ("auctioneer_id", S),
    ("breed", S),
    ("sex", S),
    ("age", I),
    ("quantity", I),
    ("avg_weight_kg", T.DecimalType(6, 2)),
    ("reserve", T.DecimalType(5, 2)),
    ("buyer_paddle", I),
    ("unit_price", T.DecimalType(8, 2)),
    ("passed_in", B),
)

SCHEMAS: dict[str, T.StructType] = {
    "auction_days": _schema(("day_id", L), ("auction_date", D), ("saleyard", S)),
    "auctions": _schema(("sale_id", S), ("species", S), ("day_id", L), ("start_time", S)),
    "auction_clients": _schema(("client_id", S), ("full_name", S), ("trading_name", S)),
    "stock_agents": _schema(("agent_id", S), ("full_name", S), ("firm", S), ("is_auctioneer", B)),
    "registrations": _schema(("day_id", L), ("paddle", I), ("client_id", S), ("registered_at", TS)),
    "lots": LOTS,
    "lot_results": _schema(
        ("entry_id", L),
        ("sale_id", S),
        ("lot_number", S),
        ("buyer_paddle", I),
        ("unit_price", T.DecimalType(8, 2)),
        ("passed_in", B),
        ("entered_at", TS),
        ("entered_by", S),
    ),
    "auction_requests": _schema(
        ("request_id", L),
        ("day_id", L),
        ("auction_date", D),
        ("lot_type", S),
        ("requested_at", TS),
        ("requested_by", S),
    ),
    "requested_saleyards": _schema(("day_id", L), ("saleyard", S)),
    "upload_lines": _schema(("file_name", S), ("line_number", I), ("line", S)),
    "access_log": _schema(
        ("request_id", L),
        ("logged_at", TS),
        ("principal", S),
        ("host", S),
        ("privilege", S),
        ("object_name", S),
    ),
    "privilege_grants": _schema(
        ("principal", S),
        ("privilege", S),
        ("object_name", S),
        ("grant_option", B),
        ("is_role", B),
    ),
}

LOT_COLUMNS = [f.name for f in LOTS.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns, cast to their declared types."""
    schema = SCHEMAS[name]
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one auction table from a folder of Parquet tables."""
    return conform(spark.read.parquet(table_path(root, name)), name)


class AuctionTables:
    """The auction tables of one folder, read lazily by attribute name.

    ``db.lots`` is ``read_table(spark, root, "lots")``; a table may be replaced
    by any DataFrame with the same columns (``db.replace(lots=new_lots)``), which
    is how a job runs over a changed snapshot.
    """

    def __init__(self, spark: SparkSession, root: str | None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "AuctionTables":
        merged = dict(self._frames)
        merged.update(frames)
        return AuctionTables(self.spark, self.root, **merged)
