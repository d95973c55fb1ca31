"""Token alignment against a plain version that encodes whole texts with both libraries, on made-up texts."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from yardbook.llm import token_alignment
from yardbook.llm.byte_bpe import byte_letters
from yardbook.llm.perfect_hash import perfect_hash
from yardbook.llm.token_alignment import BYTE_TOKENIZER, PIECE_MODEL, align_documents

COLUMNS = "doc_id long, text string, n_a string, groups int"
needs_models = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{BYTE_TOKENIZER}", encoding="utf-8") as definition, open(f"{folder}/{PIECE_MODEL}", "rb") as model:
        return definition.read(), model.read()


def plainly(rows, definition, model):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    letters = byte_letters()

    def value_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    assert ByteLevel().decode([first.id_to_token(220)]) == " "
    grouped = []
    for _, text, *_ in rows:
        text, groups = text or "", []
        a = [(i, bytes(letters[x] for x in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, value_b(i)) for i in second.encode(text)]
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            at_a = at_b = 0
            held = ([], [])
            while a or b:
                if at_a <= at_b:
                    i, value = a.pop(0)
                    held[0].append(i)
                    at_a += len(value)
                else:
                    i, value = b.pop(0)
                    held[1].append(i)
                    at_b += len(value)
                if at_a == at_b:
                    groups.append(held)
                    held = ([], [])
        grouped.append(groups)
    docs = Counter(pair for groups in grouped for pair in {(x, y) for a, b in groups for x in a for y in b})
    top = defaultdict(int)
    for (x, _), count in docs.items():
        top[x] = max(top[x], count)
    for (doc_id, *_), groups in zip(rows, grouped, strict=True):
        links = [(x, y) for a, b in groups for x in a for y in b]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(docs[x] == top[x[0]] for x in links),
            sum(docs[x] for x in links),
            written,
        )


@needs_models
@pytest.mark.parametrize("small", [False, True])
def test_links_and_their_counts(spark, tmp_path, monkeypatch, small):
    if small:  # many slices, hashed parts, tables and vectors
        for name, value in {"SLICE_BYTES": 50, "CALL_BYTES": 40, "HELD_PAIRS": 64, "HASHED_PAIRS": 100, "TABLE_PAIRS": 300, "FAN_IN": 2}.items():
            monkeypatch.setattr(token_alignment, name, value)
    # Made-up texts with white space of every kind, control strings, marks, nulls and a very long word.
    texts = ["", None, " a  b \n c", " ", "  ", "a ", "a\n", "\n a", "it's <|endoftext|> </s> don't", "é   x \x1c y", "x▁y", "\x00 b"]
    texts += ["naïveté 𝄞𝄞 12345 ::== 　 z", "tab\t\tx  ", "word " * 3000, "x" * 3000, "a  b", "\x1f  c", "é ﬁ", "\r\n\r\n "]
    texts += [f"text number {i} reads {'over and ' * (i % 9)}antidisestablishment{i % 7}" for i in range(150)]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(3, "another row", "", 0), (3, "another row", "", 0), (None, "no id", "", 0)]
    definition, model = models()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = sorted(map(tuple, align_documents(docs, definition, model, str(tmp_path)).collect()), key=repr)
    assert got == sorted(plainly(rows, definition, model), key=repr)


@needs_models
def test_empty_table(spark, tmp_path):
    assert align_documents(spark.createDataFrame([], COLUMNS), *models(), str(tmp_path)).collect() == []


@pytest.mark.parametrize("size", [0, 1, 7, 20_000])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.unique(np.random.default_rng(size).integers(-(2**62), 2**62, size))
    assert sorted(perfect_hash(keys).places(keys)) == list(range(len(keys)))
