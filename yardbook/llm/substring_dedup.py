"""Remove passages that an earlier document has too.

A window is a fixed number of consecutive words.  Windows that occur in several places
are found by exchanging their compressed hashes.  Their text then goes to shards, each
for the windows with certain rarest words, so that equal windows meet.  A shard builds
suffix automata of its reference passages in the order of their documents, and streams
each later passage through them: wherever the matching length reaches a whole window,
the window is a repeat.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from yardbook.llm.fingerprints import SENT, mark_shared, owner_bits, send, shared_with_others
from yardbook.llm.tables import BLOCK_BYTES, read_corpus
from yardbook.llm.words import batches, mix, sequence_hashes, word_hashes

WORDS = 13
# Words whose smallest hash in a window decides on its shard.
KEY_WORDS = 5
# Windows that one passage sent to a shard starts, at most.
PASSAGE_WINDOWS = 32
# Bits of a window's hash beyond those that number all windows: 1 in 256 is sent to a shard in vain.
SPARE_BITS = 8
LAST = 2**63 - 1  # stands for a null doc_id, which comes after all others

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class SuffixAutomaton:
    """Recognises every run of words of the sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.next.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for ``word`` after ``state`` alone; a copy of ``target`` if that has longer runs too."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """Matching statistics: how many words up to and with each word are a run that was added."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            found.append(length)
        return found


class Block:
    """The windows of the documents that one task holds."""

    def __init__(self, table: pa.Table, n: int, bits: int):
        self.n = n
        self.texts = [data for _, run in batches(table.column("text")) for data in run]
        self.ids = [LAST if x is None else x for x in table.column("doc_id").to_pylist()]
        hashes, counts = [], []
        for _, run in batches(table.column("text")):
            words, bounds = word_hashes(run)
            hashes.append(words)
            counts.append(np.diff(bounds))
        words, counts = np.concatenate(hashes), np.concatenate(counts)
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        ends = np.repeat(self.bounds[1:], counts)
        self.starts = np.flatnonzero(np.arange(len(words)) + n <= ends)
        self.owner = np.repeat(np.arange(len(counts)), counts)[self.starts]
        self.prints = sequence_hashes(words, self.starts, ends[self.starts], n) >> np.uint64(64 - bits)
        grams = sequence_hashes(words, np.arange(len(words)), ends, min(KEY_WORDS, n))
        keys = grams[self.starts]
        for place in range(1, n - min(KEY_WORDS, n) + 1):
            np.minimum(keys, grams[self.starts + place], out=keys)
        self.keys = mix(keys)

    def passages(self, marked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[tuple[int, bytes]]]:
        """Runs of windows that occur elsewhere too and have one key: first window, length, and key with text."""
        _, where, counts = np.unique(self.prints, return_inverse=True, return_counts=True)
        again = ((counts > 1) | shared_with_others(marked))[where.reshape(-1)]
        at = np.flatnonzero(again)
        if not len(at):
            return at, at, []
        keys, starts, owner = self.keys[at], self.starts[at], self.owner[at]
        parted = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
        firsts = np.concatenate([[0], np.flatnonzero(parted) + 1])
        lengths = np.diff(firsts, append=len(at))
        cuts = -(-lengths // PASSAGE_WINDOWS)
        steps = np.arange(int(cuts.sum())) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        firsts = np.repeat(firsts, cuts) + steps * PASSAGE_WINDOWS
        lengths = np.minimum(np.repeat(lengths, cuts) - steps * PASSAGE_WINDOWS, PASSAGE_WINDOWS)
        found, held, words = [], -1, []
        places = zip(self.owner[at[firsts]].tolist(), self.starts[at[firsts]].tolist(), lengths.tolist(), strict=True)
        for (doc, start, length), rarest in zip(places, self.keys[at[firsts]].tolist(), strict=True):
            if doc != held:
                held, words, offset = doc, self.texts[doc].split(), int(self.bounds[doc])
            found.append((rarest, b" ".join(words[start - offset : start - offset + length + self.n - 1])))
        return at[firsts], lengths, found


ASKED = "shard long, sender long, keys binary, docs binary, texts binary, marked binary"
ANSWERED = "sender long, shard long, firsts binary, repeats binary, marked binary"


def _pack(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _asker(n: int, bits: int, shards: int):
    """Send the distinct passages of a block to their shards, with the first document here that has each."""

    def ask(key: tuple, table: pa.Table, marked: pa.Table) -> pa.Table:
        block = Block(table, n, bits)
        first, _, passages = block.passages(marked)
        docs: dict[tuple[int, bytes], int] = {}
        for passage, doc in zip(passages, block.owner[first].tolist(), strict=True):
            docs[passage] = min(docs.get(passage, LAST), block.ids[doc])
        sender = key[0].as_py()
        # What marks the repeated windows comes back with the answers, on a row of its own.
        rows = [(-1 - sender, sender, b"", b"", b"", _pack(marked))]
        dealt: dict[int, list[tuple[int, bytes]]] = {}
        for passage in sorted(docs):
            dealt.setdefault(passage[0] % shards, []).append(passage)
        for shard, held in dealt.items():
            keys = np.array([key for key, _ in held], np.uint64).tobytes()
            ids = np.array([docs[passage] for passage in held], np.int64).tobytes()
            rows.append((shard, sender, keys, ids, b"\n".join([text for _, text in held]), b""))
        names = ["shard", "sender", "keys", "docs", "texts", "marked"]
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return ask


def _repeats(passages: list[tuple[bytes, int]], n: int) -> dict[bytes, int]:
    """Which windows of each passage an earlier document has, as bits; given with each passage's first document."""
    automaton, found = SuffixAutomaton(), {}
    waiting: list[list[bytes]] = []
    before = None
    for text, doc in sorted(passages, key=lambda x: x[1]):
        if doc != before:
            for words in waiting:
                automaton.add(words)
            waiting, before = [], doc
        words = text.split(b" ")
        lengths = automaton.matches(words)[n - 1 :]
        found[text] = sum(1 << at for at, length in enumerate(lengths) if length >= n)
        waiting.append(words)
    return found


def _answerer(n: int):
    """Tell each sender the first document that has a passage, and which of its windows are older still."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["shard"] < 0:
            kept = [(r["sender"], r["shard"], b"", b"", r["marked"]) for r in rows]
        else:
            firsts: dict[int, dict[bytes, int]] = {}
            asked = []
            for row in rows:
                keys = np.frombuffer(row["keys"], np.uint64).tolist()
                held = list(zip(keys, row["texts"].split(b"\n"), strict=True))
                asked.append((row["sender"], row["shard"], held))
                for (key, text), doc in zip(held, np.frombuffer(row["docs"], np.int64).tolist(), strict=True):
                    group = firsts.setdefault(key, {})
                    group[text] = min(group.get(text, LAST), doc)
            old = {key: _repeats(list(group.items()), n) for key, group in firsts.items() if len(group) > 1}
            kept = []
            for sender, shard, held in asked:
                first = np.array([firsts[key][text] for key, text in held], np.int64)
                repeats = np.array([old[key][text] if key in old else 0 for key, text in held], np.uint32)
                kept.append((sender, shard, first.tobytes(), repeats.tobytes(), b""))
        names = ["sender", "shard", "firsts", "repeats", "marked"]
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 3]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*kept, strict=True), kinds, strict=True)], names)

    return answer


def _cut(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the removed words and the white space after them."""
    edges = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    changes = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    parts, at = [], 0
    for start, end in zip(changes[::2].tolist(), changes[1::2].tolist(), strict=True):
        parts.append(text[at : edges[start]])
        at = edges[end]
    return b"".join([*parts, text[at:]])


def _cutter(n: int, bits: int, shards: int, columns: list[str]):
    """Remove the repeated windows of a block's documents."""

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, rows = Block(table, n, bits), answers.to_pylist()
        marked = next(pa.ipc.open_stream(r["marked"]).read_all() for r in rows if r["shard"] < 0)
        first, lengths, passages = block.passages(marked)
        told: dict[tuple[int, bytes], tuple[int, int]] = {}
        dealt: dict[int, list[tuple[int, bytes]]] = {}
        for passage in sorted(set(passages)):
            dealt.setdefault(passage[0] % shards, []).append(passage)
        for row in rows:
            if row["shard"] >= 0:
                docs, repeats = np.frombuffer(row["firsts"], np.int64), np.frombuffer(row["repeats"], np.uint32)
                told.update(zip(dealt[row["shard"]], zip(docs.tolist(), repeats.tolist(), strict=True), strict=True))
        edges = np.zeros(int(block.bounds[-1]) + 1, np.int64)
        for window, length, passage in zip(first.tolist(), lengths.tolist(), passages, strict=True):
            doc, repeats = told[passage]
            if doc < block.ids[block.owner[window]]:
                repeats = (1 << length) - 1
            start = int(block.starts[window])
            for at in range(length) if repeats else ():
                if repeats >> at & 1:
                    edges[start + at] += 1
                    edges[start + at + n] -= 1
        removed = np.cumsum(edges) > 0
        texts, words, gone, digests = [], [], [], []
        for at, text in enumerate(block.texts):
            part = removed[block.bounds[at] : block.bounds[at + 1]]
            text = _cut(text, part) if part.any() else text
            texts.append(text.decode())
            words.append(len(part))
            gone.append(int(part.sum()))
            digests.append(hashlib.sha256(b" ".join(text.split())).hexdigest())
        made = {
            "text": pa.array(texts, pa.string()),
            "n_words": pa.array(words, pa.int64()),
            "n_removed": pa.array(gone, pa.int64()),
            "kept_sha256": pa.array(digests, pa.string()),
        }
        return pa.table({name: made[name] if name in made else table.column(name) for name in columns})

    return cut


def remove_repeats(docs: DataFrame, n: int = WORDS, columns: list[str] | None = None) -> DataFrame:
    """Remove each word covered by a window of ``n`` words that a document with a smaller ``doc_id`` has too.

    Words are runs of characters other than ASCII white space.  Windows are judged on the
    texts as given.  Returns all columns of ``docs`` with what is left of ``text``, and
    ``n_words`` (before), ``n_removed`` and ``kept_sha256`` (of the kept words joined by one
    space), or those of ``columns`` only; columns of these names in ``docs`` are replaced.
    Null texts become empty.  Null ids come after all others; rows that share an id do not
    shorten each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    bits = min(63, max(32, math.ceil(math.log2(size + 1)) - 2 + SPARE_BITS))
    owners = owner_bits(size // 5)
    made = ["n_words", "n_removed", "kept_sha256"]
    given = [c for c in docs.columns if c not in made and (columns is None or c in columns or c in ("doc_id", "text"))]
    columns = columns or [*given, *made]
    key = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    dealt = docs.select(*given).groupBy(key)

    def sender(key: tuple, table: pa.Table) -> pa.Table:
        return send(key[0].as_py(), np.unique(Block(table, n, bits).prints), owners, bits)

    marked = mark_shared(dealt.applyInArrow(sender, SENT))
    asked = dealt.cogroup(marked.groupBy("sender")).applyInArrow(_asker(n, bits, blocks), ASKED)
    answers = asked.groupBy("shard").applyInArrow(_answerer(n), ANSWERED)
    kinds = {f.name: f.dataType for f in docs.schema.fields}
    kinds |= {"text": StringType(), "n_words": LongType(), "n_removed": LongType(), "kept_sha256": StringType()}
    schema = StructType([StructField(name, kinds[name]) for name in columns])
    return dealt.cogroup(answers.groupBy("sender")).applyInArrow(_cutter(n, bits, blocks, columns), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``remove_repeats`` over the whole ``documents`` table of a folder, without the texts."""
    docs = read_corpus(spark, tables_dir, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    return remove_repeats(docs, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])
