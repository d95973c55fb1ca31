"""Uploaded CSV files, one row per line, parsed into typed staged rows.

Uploads arrive as ``(file_name, line_number, line)`` rows, so every line is
parsed independently with built-in string expressions: files of any number
and size parse in parallel, and a bad line is quarantined with its file, line
number and reason instead of failing the load.

* ``<day>Clients.csv``: client id, paddle; no quoting, split at every comma.
* ``C<day>.csv`` and ``S<day>.csv``: the 13 lot fields below; fields may be
  enclosed in double quotes and then may hold commas.

Line 1 is the header.  One trailing carriage return is removed (files written
with CRLF line ends), and blank lines are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared layout of a registration file, in file order: header name, column, type.
REGISTRATION_FIELDS = [("clientId", "client_id", "string"), ("clientNumber", "paddle", "int")]

# Paddle numbers a registration file may carry.
PADDLE_RANGE = (1, 65535)

# Declared layout of a lot file, in file order: header name, column, type.
LOT_FIELDS = [
    ("lotNumber", "lot_number", "string"),
    ("seller", "seller_paddle", "int"),
    ("agent", "agent_id", "string"),
    ("auctioneer", "auctioneer_id", "string"),
    ("breed", "breed", "string"),
    ("sex", "sex", "string"),
    ("age", "age", "int"),
    ("quantity", "quantity", "int"),
    ("averageWeight", "avg_weight_kg", "decimal(6,2)"),
    ("reserve", "reserve", "decimal(5,2)"),
    ("buyer", "buyer_paddle", "int"),
    ("sellingPrice", "unit_price", "decimal(8,2)"),
    ("passedIn", "passed_in", "boolean"),
]

# The sheep layout without the weight column, for files written that way.
SHEEP_FIELDS_12 = [f for f in LOT_FIELDS if f[1] != "avg_weight_kg"]

# Text fields of a lot file that are ids, compared in upper case.
LOT_ID_FIELDS = {"lot_number", "agent_id", "auctioneer_id"}

REGISTRATION_FILE = r"^([0-9]+)Clients\.csv$"
LOT_FILE = {"cattle": r"^(C([0-9]+))\.csv$", "sheep": r"^(S([0-9]+))\.csv$"}

# A comma that is not inside double quotes: an even number of quotes follows it.
UNQUOTED_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NULL_TEXT = r"\N"


class MalformedLines(ValueError):
    """Raised by a strict parse when some data lines were rejected."""


@dataclass
class Parsed:
    """Accepted rows and quarantined lines of one parse."""

    accepted: DataFrame
    rejects: DataFrame

    def strict(self) -> "Parsed":
        """Raise :class:`MalformedLines` if any line was rejected, else return self."""
        bad = self.rejects.limit(5).collect()
        if bad:
            detail = "; ".join(f"{r.file_name}:{r.line_number} {r.reason}" for r in bad)
            raise MalformedLines(f"rejected lines, first ones: {detail}")
        return self


def data_lines(lines: DataFrame, file_pattern: str) -> DataFrame:
    """Non-header, non-blank lines of the files whose name matches, with ``text``."""
    return (
        lines.where(F.col("file_name").rlike(file_pattern) & (F.col("line_number") > 1))
        .withColumn("text", F.regexp_replace("line", "\r$", ""))
        .where(F.trim("text") != "")
    )


def _rejects(df: DataFrame, *extra: str) -> DataFrame:
    return df.where(F.col("reason").isNotNull()).select(
        *extra, "file_name", "line_number", "line", "reason"
    )


def parse_registration_files(lines: DataFrame) -> Parsed:
    """Registration files into ``(day_id, file_name, line_number, client_id, paddle)``.

    A line is accepted with exactly two fields, a client id that is neither
    empty nor ``\\N``, and a paddle that is a whole number from 1 to 65535.
    """
    rows = data_lines(lines, REGISTRATION_FILE)
    fields = F.split("text", ",", -1)
    cid, paddle = [_field_value(F.trim(F.get(fields, i)), kind)[0] for i, (_, _, kind) in enumerate(REGISTRATION_FIELDS)]
    lo, hi = PADDLE_RANGE
    reason = (
        F.when(F.size(fields) != len(REGISTRATION_FIELDS), F.lit(f"expected {len(REGISTRATION_FIELDS)} fields"))
        .when(cid.isNull(), F.lit("missing client id"))
        .when(paddle.isNull() | (paddle < lo) | (paddle > hi), F.lit(f"paddle not a number from {lo} to {hi}"))
    )
    parsed = rows.select(
        F.regexp_extract("file_name", REGISTRATION_FILE, 1).try_cast("bigint").alias("day_id"),
        "file_name",
        "line_number",
        "line",
        F.upper(cid).alias("client_id"),
        paddle.alias("paddle"),
        reason.alias("reason"),
    )
    accepted = parsed.where(F.col("reason").isNull()).select(
        "day_id", "file_name", "line_number", "client_id", "paddle"
    )
    return Parsed(accepted, _rejects(parsed, "day_id"))


def _field_value(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, parse failure flag) of one field's text; empty or ``\\N`` is NULL."""
    missing = text.isNull() | (text == "") | (text == NULL_TEXT)
    if kind == "string":
        return F.when(~missing, text), F.lit(False)
    if kind == "int":
        value = F.when(text.rlike(WHOLE), text.try_cast("int"))
    elif kind == "boolean":
        value = F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))
    else:
        value = F.when(text.rlike(DECIMAL), text.try_cast(kind))
    return F.when(~missing, value), ~missing & value.isNull()


def parse_lot_files(lines: DataFrame, species: str, layout: list[tuple[str, str, str]] | None = None) -> Parsed:
    """Lot files of one species into typed staged lots.

    ``layout`` is the files' field list, by default the 13 fields of
    ``LOT_FIELDS`` (``SHEEP_FIELDS_12`` reads sheep files without a weight
    column; missing columns come out NULL).  A line is accepted with closed quotes,
    exactly that many fields, a lot number, and every non-null numeric field parsing
    (whole numbers; decimals that fit their column; passed-in 0 or 1).  Text
    is trimmed; the lot number and ids are upper-cased.
    """
    layout = layout or LOT_FIELDS
    pattern = LOT_FILE[species]
    rows = data_lines(lines, pattern).withColumn(
        "f", F.transform(F.split("text", UNQUOTED_COMMA, -1), _unquote)
    )
    quotes = F.length("text") - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))
    values, reasons = [], [
        F.when(quotes % 2 == 1, F.lit("unclosed quote")),
        F.when(F.size("f") != len(layout), F.lit(f"expected {len(layout)} fields")),
    ]
    for i, (header, column, kind) in enumerate(layout):
        value, bad = _field_value(F.get(F.col("f"), i), kind)
        if column in LOT_ID_FIELDS:
            value = F.upper(value)
        values.append(value.alias(column))
        if column == "lot_number":
            reasons.append(F.when(value.isNull(), F.lit("missing lot number")))
        else:
            reasons.append(F.when(bad, F.lit(f"{header} not a valid {kind}")))
    present = {c for _, c, _ in layout}
    values += [F.lit(None).cast(kind).alias(c) for _, c, kind in LOT_FIELDS if c not in present]
    parsed = rows.select(
        F.regexp_extract("file_name", pattern, 2).try_cast("bigint").alias("day_id"),
        F.upper(F.regexp_extract("file_name", pattern, 1)).alias("sale_id"),
        "file_name",
        "line_number",
        "line",
        *values,
        F.coalesce(*reasons).alias("reason"),
    )
    columns = ["day_id", "sale_id", "file_name", "line_number"] + [c for _, c, _ in LOT_FIELDS]
    accepted = parsed.where(F.col("reason").isNull()).select(*columns)
    return Parsed(accepted, _rejects(parsed, "day_id", "sale_id"))


def _unquote(x: Column) -> Column:
    """Field text: trimmed, enclosing double quotes removed (``""`` inside is one quote)."""
    t = F.trim(x)
    quoted = t.rlike('^".*"$') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    return F.trim(F.when(quoted, inner).otherwise(t))
