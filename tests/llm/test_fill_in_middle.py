"""Fill-in-the-middle examples against a plain version of the same rules, on made-up texts."""

import hashlib
import re

import pytest

from yardbook.llm import fill_in_middle as fim

COLUMNS = "doc_id long, text string, output string, form int"


def plainly(doc_id, text, rearranged=90, suffix_first=20):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    first, second = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rearranged:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("slice_bytes", [fim.SLICE_BYTES, 40])
def test_examples_and_their_texts(spark, slice_bytes, monkeypatch):
    monkeypatch.setattr(fim, "SLICE_BYTES", slice_bytes)
    # Made-up texts: markers and parts of markers, characters of one to four bytes, empty, null and long ones.
    texts = ["", None, "a", "é", " ", "\n\x00\t", "one two", "<", "<S", "P><", "x<P>y", "<M>", "𝄞é ß", "12ab", "<S" * 40]
    texts += ["Words, and 3 numbers.\r\n" * (i % 40) + "é" * i for i in range(200)] + ["long text é " * 100_000]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    rows += [(6, "one two", "", 0), (6, "another text", "", 0), (None, "no id", "", 0)]
    made = fim.fill_in_middle(spark.createDataFrame(rows, COLUMNS).repartition(3))
    got = made.withColumn("restored", fim.original_text("form", "output")).collect()
    found = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=repr)
    assert found == sorted((plainly(doc_id, text) for doc_id, text, *_ in rows), key=repr)
    assert sorted(r.restored for r in got) == sorted(text or "" for _, text, *_ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_are_parameters(spark):
    docs = spark.createDataFrame([(i, "some made-up text") for i in range(300)], "doc_id long, text string")
    assert {r.form for r in fim.fill_in_middle(docs, rearranged=100, suffix_first=100).collect()} == {"spm"}
    assert {r.form for r in fim.fill_in_middle(docs, rearranged=0).collect()} == {"plain"}


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], COLUMNS)).collect() == []
