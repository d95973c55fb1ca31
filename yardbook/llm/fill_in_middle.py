"""Turn texts into fill-in-the-middle examples.

A text is cut into units, runs of ASCII letters and single other characters.  Two drawn
places part its units into a prefix, a middle and a suffix, which are put into a new order
behind markers, so that a model learns to fill in what lies between two known parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.tables import read_corpus
from yardbook.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, how many are rearranged, and of 100 rearranged ones, how many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

# UTF-8 bytes of text cut into units in one go; a longer text is one batch of its own.
SLICE_BYTES = 1 << 20
# A byte that UTF-8 never uses parts the units of a text while they are cut.
_BETWEEN = b"\xff"
# Over the bytes of UTF-8: a run of letters, another ASCII character, or one beyond ASCII.
_UNIT = r"([A-Za-z]+|[\x00-@\[-`{-\x7f]|[\x80-\xff][\x80-\xbf]*)"


def draws(doc_id: Column | str, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on ``doc_id`` and ``seed`` alone; a null id counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    digest = F.sha2(name.cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _joined(units: pa.Array, owners: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen units of each text, joined."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owners[chosen], minlength=texts))])
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))


def rearrange(texts: pa.Array, draws: list[np.ndarray], rearranged: int, suffix_first: int) -> list[pa.Array]:
    """The number of units, form, output, and characters in prefix and middle of each of ``texts`` (no nulls)."""
    marked = pc.or_(pc.match_substring(texts, PREFIX), pc.match_substring(texts, SUFFIX))
    plain = pc.or_(pc.or_(marked, pc.match_substring(texts, MIDDLE)), pc.equal(texts, ""))
    plain = pc.or_(plain, pa.array(draws[2] % 100 >= rearranged))

    cut = pc.replace_substring_regex(texts.cast(pa.large_binary()), _UNIT, rb"\1" + _BETWEEN)
    lists = pc.split_pattern(cut, _BETWEEN)
    units, owners = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    # Every unit has the separator behind it, so that each list ends with an empty one.
    count = pc.list_value_length(lists).to_numpy() - 1
    ordinals = np.arange(len(owners)) - np.repeat(np.cumsum(count + 1) - count - 1, count + 1)
    places = [draws[i] % (count + 1) for i in range(2)]
    first, second = np.minimum(*places)[owners], np.maximum(*places)[owners]
    roles = [ordinals < first, (ordinals >= first) & (ordinals < second), ordinals >= second]
    prefix, middle, suffix = (_joined(units, owners, role, len(texts)) for role in roles)

    def joined(*parts: pa.Array | str) -> pa.Array:
        parts = [pa.scalar(x.encode(), pa.large_binary()) if isinstance(x, str) else x for x in parts]
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())

    turned = pa.array(draws[3] % 100 < suffix_first)
    form = pc.if_else(plain, "plain", pc.if_else(turned, "spm", "psm"))
    normal = joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    other = joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    output = pc.if_else(plain, texts.cast(pa.large_string()), pc.if_else(turned, other, normal))
    missing = pa.scalar(None, pa.int64())
    sizes = [pc.if_else(plain, missing, pc.utf8_length(x.cast(pa.large_string())).cast(pa.int64())) for x in (prefix, middle)]
    return [pa.array(count, pa.int64()), form, output.cast(pa.string()), *sizes]


def fill_in_middle(
    docs: DataFrame, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Make a fill-in-the-middle example of each whole document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    row: ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` (the text as it is, without the two lengths).
    Plain are ``100 - rearranged`` of 100 texts, empty ones and those that hold a marker.
    Null texts count as empty.  Rows that repeat a ``doc_id`` are cut by the same draws.
    """
    columns = ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"]

    def apply(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            numbers = [table.column(f"draw{i}").to_numpy() for i in range(4)]
            for part in slices(texts := table.column("text"), SLICE_BYTES):
                made = rearrange(texts[part], [x[part] for x in numbers], rearranged, suffix_first)
                yield pa.RecordBatch.from_arrays([table.column("doc_id")[part], *made], columns)

    drawn = [x.alias(f"draw{i}") for i, x in enumerate(draws("doc_id", seed))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *drawn)
    schema = "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long"
    return rows.mapInArrow(apply, schema)


def original_text(form: Column | str, output: Column | str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    form, output = (F.col(x) if isinstance(x, str) else x for x in (form, output))

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fill_in_middle`` over the whole ``documents`` table, with digests of each output and of the text rebuilt from it."""
    made = fill_in_middle(read_corpus(spark, tables_dir, "documents"))
    digest = F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256")
    restored = F.sha2(original_text("form", "output").cast("binary"), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest, restored)
