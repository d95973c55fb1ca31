"""SentencePiece encoding and decoding by a shared-prefix Viterbi search.

Text is split into marked words: white-space marks and the characters after them.  The
distinct words of a batch are sorted, which is the depth-first order of their trie, and
the search keeps its forward states along the current path: a word starts from the state
at the longest prefix that it shares with the word before it.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from yardbook.llm.tables import read_corpus
from yardbook.llm.words import BETWEEN, distinct_parts, slices, spread

MODEL = "piece_bpe_32k.model"
MARK = "▁"
# UTF-8 bytes of text encoded in one go.
SLICE_BYTES = 8 << 20
# Memory that a Python process spends on words whose ids it may need again, and pairs of pieces it remembers.
CACHE_BYTES = 224 << 20
REMEMBERED = 1_000_000


class Lattice:
    """Best segmentations of words into pieces, for models of either kind.

    In a unigram model the best path to a position has the highest sum of scores.  In a
    BPE model scores rank merges, and a path is what merging gives if each two neighbours
    on it stay apart when merged alone; exactly one piece extends such a path.
    """

    def __init__(self, scores: dict[str, float], merges: bool):
        self.scores, self.merges = scores, merges
        # A trie: each node leads to others by character, and by "" to the piece that ends there.
        self.root: dict = {}
        for piece in scores:
            node = self.root
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = piece
        self.unknown = min(scores.values(), default=0.0) - 10
        # After each piece, whether others can follow it in the encoding of a BPE model.
        self.follow: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours, the best-ranked first and the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves two pieces apart when it starts from their characters alone."""
        merged = self._merge(left + right)
        self.pairs += 1
        found = self.follow[left][right] = merged == ([left, right] if left else [right])
        return found

    def segment(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """The pieces of each of the sorted ``words``; a character without a piece is one of its own."""
        if self.pairs > REMEMBERED:
            self.follow.clear()
            self.pairs = 0
        root, scores, follow, merges = self.root, self.scores, self.follow, self.merges
        # For each prefix of the path: its last piece, what can follow that, its score, and the
        # pieces begun by its end, as their start and how far they have come in the trie.
        path, last, after, total, begun = "", [""], [follow[""]], [0.0], [[(0, root)]]
        for word in words:
            shared = len(os.path.commonprefix([path, word]))
            for states in (last, after, total, begun):
                del states[shared + 1 :]
            path, open_ = word, begun[shared]
            for end in range(shared, len(word)):
                letter, going_on = word[end], []
                best, score = letter, total[end] + self.unknown
                for start, node in open_:
                    node = node.get(letter)
                    if node is None:
                        continue
                    going_on.append((start, node))
                    piece = node.get("")
                    if piece is None:
                        continue
                    if merges:
                        found = after[start].get(piece)
                        if self._may_follow(last[start], piece) if found is None else found:
                            best = piece
                    elif total[start] + scores[piece] > score:
                        best, score = piece, total[start] + scores[piece]
                last.append(best)
                after.append(follow[best] if merges else None)
                total.append(score)
                going_on.append((end + 1, root))
                begun.append(going_on)
                open_ = going_on
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]


class Codec:
    """Encodes and decodes texts with a SentencePiece model, given as its file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        special = {i for i in ids if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        self.ids = {self.model.id_to_piece(i): i for i in ids if i not in special}
        self.coded = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in ids if self.model.is_byte(i)}
        scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        # Merge ranks are whole numbers; the scores of a unigram model are log probabilities.
        self.lattice = Lattice(scores, merges=all(score == int(score) for score in scores.values()))
        values = {i: self.model.id_to_piece(i).replace(MARK, " ").encode() for i in ids if i not in special}
        values |= {i: bytes([value]) for value, i in self.bytes.items()}
        self.values = [values.get(i, b"") for i in ids]
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _other(self, piece: str) -> bytes:
        """The ids of a character without a piece."""
        ids = [self.bytes[value] for value in piece.encode()] if self.bytes else [self.model.unk_id()]
        return np.array(ids, np.int32).tobytes()

    def _ids(self, pieces: list[str]) -> bytes:
        return b"".join([self.coded.get(piece) or self._other(piece) for piece in pieces])

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct marked words of texts, the words of all texts in turn, and each text's bounds there."""
        mark = MARK.encode()
        parted = pc.replace_substring(pa.array([self.model.normalize(x) for x in texts]).cast(pa.binary()), mark, BETWEEN + mark)
        # Several marks in a row start one word, and so does the first of a text.
        parted = pc.replace_substring_regex(parted, r"(\xe2\x96\x81)\xff", r"\1")
        return distinct_parts(pc.replace_substring_regex(parted, r"^\xff", ""))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and each text's bounds there."""
        if self.size > CACHE_BYTES:
            self.known.clear()
            self.size = 0
        words, numbers, bounds = self.split(texts)
        words = words.to_pylist()
        new = sorted(set(words).difference(self.known))
        self.known.update((word, self._ids(pieces)) for word, pieces in self.lattice.segment(new))
        # A word takes two objects, a place in a dictionary, two bytes a character and four an id.
        self.size += 250 * len(new) + 6 * sum(map(len, new))
        coded = [self.known[word] for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids = np.frombuffer(b"".join(coded), np.int32)[spread((np.cumsum(sizes) - sizes)[numbers], sizes[numbers])]
        return ids, np.concatenate([[0], np.cumsum(sizes[numbers])])[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space that encoding puts before it."""
        return b"".join(map(self.values.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    """The model, loaded once in each Python process."""
    return Codec(model)


def encode_documents(docs: DataFrame, model: bytes, check: bool = False, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all if None) and ``ids``, the SentencePiece ids of the whole ``text``; null texts have none.

    A column named ``ids`` in ``docs`` is replaced.
    With ``check``, ``restored`` says whether decoding the ids gives the text back.
    """
    made = ["ids", "restored"] if check else ["ids"]
    names = [c for c in columns or docs.columns if c not in made]

    def encode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for table in tables:
            for part in slices(pc.fill_null(table.column("text"), ""), SLICE_BYTES):
                texts = pc.fill_null(table.column("text")[part], "").to_pylist()
                ids, bounds = codec.encode(texts)
                found = [table.column(name)[part] for name in names]
                found.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)))
                if check:
                    decoded = (codec.decode(ids[start:stop]) for start, stop in zip(bounds, bounds[1:]))
                    found.append(pa.array([text == other for text, other in zip(texts, decoded, strict=True)]))
                yield pa.RecordBatch.from_arrays(found, [*names, *made])

    schema = docs.select(*names).schema.add("ids", ArrayType(IntegerType()))
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(encode, schema.add("restored", "boolean") if check else schema)


def decode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Replace ``decoded`` in ``docs`` by the text that its ``ids`` stand for; null ids give an empty text."""
    names = [c for c in docs.columns if c != "decoded"]

    def decode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for table in tables:
            lists = table.column("ids").fill_null([])
            ids, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
            texts = [codec.decode(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])]
            kept = [table.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*names, "decoded"])

    return docs.select(*names).mapInArrow(decode, docs.select(*names).schema.add("decoded", "string"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of every document, and whether decoding them gives its whole text back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = file.read()
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, model, check=True, columns=["doc_id"])
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "restored")
