"""Upload parsing against a brute-force line-by-line parse with Python's csv module."""

import csv
import os
import re
from decimal import Decimal, InvalidOperation

import pytest

from yardbook.sources.tables import SCHEMAS, read_table
from yardbook.sources.uploads import LOT_FIELDS, parse_lot_files, parse_registration_files

HEADER = "lotNumber,seller,agent,auctioneer,breed,sex,age,quantity,averageWeight,reserve,buyer,sellingPrice,passedIn"
# Made-up upload lines covering the dirty cases: CR line ends, quoted commas, short and long rows,
# bad numbers, empty fields, \N, mixed-case ids, repeated keys, blank lines and a header-only file.
LINES = [
    ("C7.csv", 1, HEADER + "\r"),
    ("C7.csv", 2, '"1",12,"k_varrow",Y_Grical,"Angus, polled",b,3,"10","450.50","2.10",,,\r'),
    ("C7.csv", 3, '2,\\N,A_One,A_Two,Angus,C,,4,,,,,0\r'),
    ("C7.csv", 4, '3,5,A_One,A_Two,Angus,C,2,ten,400,,,,\r'),
    ("C7.csv", 5, "4,5,A_One,A_Two,Angus,C,2,3,400\r"),
    ("C7.csv", 6, '5,5,A_One,A_Two,Angus,C,2,3,400,,,,,"x"\r'),
    ("C7.csv", 7, "\r"),
    ("C7.csv", 8, ',5,A_One,A_Two,Angus,C,2,3,400,,,,\r'),
    ("C7.csv", 9, '"1",12,"k_varrow",Y_Grical,"Angus, polled",b,3,"10","450.50","2.10",,,\r'),
    ("C7.csv", 10, '6,5,A_One,A_Two,"He said ""hi""",C,2,3,345.678,,,,2\r'),
    ("C7.csv", 11, '7,5,A_One,A_Two,Angus,C,1.5,3,99999.99,,,,1\r'),
    ("C7.csv", 12, "8,5,A_One,A_Two,Angus,C,1,3,12345.678,,,,1"),
    ("S7.csv", 1, HEADER),
    ("C8.csv", 1, HEADER),
    ("7Clients.csv", 1, "clientId,clientNumber"),
    ("7Clients.csv", 2, "abc12 ,1"),
    ("7Clients.csv", 3, "ABC12,1"),
    ("7Clients.csv", 4, "XYZ9,42O"),
    ("7Clients.csv", 5, "XYZ9,70000"),
    ("7Clients.csv", 6, "\\N,3"),
    ("7Clients.csv", 7, ",4"),
    ("7Clients.csv", 8, "QQ1,5,late"),
    ("7Clients.csv", 9, "QQ2,6\r"),
    ("7Clients.csv", 10, "   "),
]


def _fits(text, precision, scale):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    try:
        v = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) - (-v.as_tuple().exponent) <= precision - scale or abs(v) < 1 else None


def brute_lots(lines, prefix):
    out = []
    for name, no, line in lines:
        m = re.fullmatch(prefix + r"([0-9]+)\.csv", name)
        if not m or no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 13:
            continue
        vals = []
        ok = True
        for raw, (_, col, kind) in zip(fields, LOT_FIELDS):
            t = raw.strip()
            if t in ("", "\\N"):
                vals.append(None)
                continue
            if kind == "string":
                vals.append(t.upper() if col in ("lot_number", "agent_id", "auctioneer_id") else t)
            elif kind == "int":
                ok &= bool(re.fullmatch(r"[+-]?[0-9]+", t))
                vals.append(int(t) if ok else None)
            elif kind == "boolean":
                ok &= t in ("0", "1")
                vals.append(t == "1")
            else:
                p, s = map(int, kind[len("decimal("):-1].split(","))
                v = _fits(t, p, s)
                ok &= v is not None
                vals.append(v)
        if ok and vals[0] is not None:
            out.append((int(m.group(1)), name, no, *vals))
    return sorted(out, key=str)


def brute_registrations(lines):
    out = []
    for name, no, line in lines:
        m = re.fullmatch(r"([0-9]+)Clients\.csv", name)
        if not m or no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            continue
        f = text.split(",")
        if len(f) != 2 or f[0].strip() in ("", "\\N") or not re.fullmatch(r"[+-]?[0-9]+", f[1].strip()):
            continue
        p = int(f[1].strip())
        if 1 <= p <= 65535:
            out.append((int(m.group(1)), name, no, f[0].strip().upper(), p))
    return sorted(out)


def _frame(spark, lines):
    return spark.createDataFrame(lines, SCHEMAS["upload_lines"])


def _spark_rows(df):
    return sorted((tuple(r) for r in df.drop("sale_id").collect()), key=str)


def test_lot_lines_match_brute_force(spark):
    parsed = parse_lot_files(_frame(spark, LINES), "cattle")
    assert _spark_rows(parsed.accepted) == brute_lots(LINES, "C")
    assert [r.line_number for r in parsed.accepted.orderBy("line_number").collect()] == [2, 3, 9]
    first = parsed.accepted.where("line_number = 2").first()
    assert (first.agent_id, first.breed, first.sex, first.avg_weight_kg) == ("K_VARROW", "Angus, polled", "b", Decimal("450.50"))


def test_every_lot_data_line_is_accepted_or_rejected(spark):
    parsed = parse_lot_files(_frame(spark, LINES), "cattle")
    accepted = {r.line_number for r in parsed.accepted.collect()}
    rejected = {r.line_number for r in parsed.rejects.collect()}
    assert not accepted & rejected
    assert accepted | rejected == {2, 3, 4, 5, 6, 8, 9, 10, 11, 12}
    reasons = {r.line_number: r.reason for r in parsed.rejects.collect()}
    assert reasons[5] == reasons[6] == "expected 13 fields"
    assert reasons[8] == "missing lot number"
    assert "quantity" in reasons[4] and "passedIn" in reasons[10] and "age" in reasons[11]
    assert "averageWeight" in reasons[12]


def test_header_only_file_gives_nothing(spark):
    assert parse_lot_files(_frame(spark, LINES), "sheep").accepted.count() == 0


def test_registration_lines(spark):
    parsed = parse_registration_files(_frame(spark, LINES))
    assert sorted(tuple(r) for r in parsed.accepted.collect()) == brute_registrations(LINES)
    assert {r.line_number for r in parsed.rejects.collect()} == {4, 5, 6, 7, 8}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_upload_files_match_brute_force(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "upload_lines")
    local = [tuple(r) for r in lines.collect()]
    assert sorted(tuple(r) for r in parse_registration_files(lines).accepted.collect()) == brute_registrations(local)
    for species, prefix in (("cattle", "C"), ("sheep", "S")):
        assert _spark_rows(parse_lot_files(lines, species).accepted) == brute_lots(local, prefix)


def test_strict_parse_raises_on_bad_lines(spark):
    from yardbook.sources.uploads import MalformedLines

    parsed = parse_lot_files(_frame(spark, LINES), "cattle")
    with pytest.raises(MalformedLines):
        parsed.strict()
    clean = [l for l in LINES if l[0] == "C7.csv" and l[1] in (1, 2, 3)]
    assert parse_lot_files(_frame(spark, clean), "cattle").strict().accepted.count() == 2


def test_twelve_field_sheep_layout(spark):
    from yardbook.sources.uploads import SHEEP_FIELDS_12

    # Made-up sheep file written without the weight column.
    lines = [
        ("S9.csv", 1, "lotNumber,seller,agent,auctioneer,breed,sex,age,quantity,reserve,buyer,sellingPrice,passedIn"),
        ("S9.csv", 2, '1,4,A_One,A_Two,"Merino",W,2,40,3.50,,,'),
        ("S9.csv", 3, "2,4,A_One,A_Two,Merino,W,2,40,,3.50,,,"),
    ]
    parsed = parse_lot_files(_frame(spark, lines), "sheep", SHEEP_FIELDS_12)
    rows = parsed.accepted.collect()
    assert [(r.lot_number, r.reserve, r.avg_weight_kg, r.buyer_paddle) for r in rows] == [("1", Decimal("3.50"), None, None)]
    assert [r.line_number for r in parsed.rejects.collect()] == [3]


def test_unclosed_quotes_are_quarantined(spark):
    # Made-up lines with one stray quote in the first, a middle and the last field.
    fields = ["12", "5", "A_One", "B_Two", "Angus", "b", "3", "10", "450.5", "3.10", "7", "3.20", "0"]
    lines = [("C9.csv", 1, "header")]
    for at in (0, 4, 12):
        stray = list(fields)
        stray[at] = '"' + stray[at]
        lines.append(("C9.csv", at + 2, ",".join(stray)))
    parsed = parse_lot_files(_frame(spark, lines), "cattle")
    assert parsed.accepted.count() == 0
    assert [r.reason for r in parsed.rejects.collect()] == ["unclosed quote"] * 3
