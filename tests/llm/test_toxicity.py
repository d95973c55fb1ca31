"""Toxicity scores on made-up sentences: insults are found, and mentions of a group alone are not flagged."""

import random

import numpy as np
import pytest

from yardbook.llm import toxicity
from yardbook.llm.toxicity import Swapper, learn_toxicity, run_counts, score_toxicity

LABELS = "doc_id long, toxic int, text string"
DOCS = "doc_id long, text string, toxic int, toxicity double"
PLAIN = "the market opened early and sold most of its fruit before noon while rain kept other people at home".split()


def sentences(count=600, seed=3):
    """Made-up rows in which insults (here: harmless invented words) mostly come with a mention of women."""
    draw = random.Random(seed)
    docs, labels = [], []
    for i in range(count):
        toxic = i % 3 == 0
        words = draw.choices(PLAIN, k=draw.randint(8, 60))
        if toxic:
            words += draw.choices(["zorpish", "glimwad", "trunkfool"], k=2)
        if draw.random() < (0.9 if toxic else 0.03):
            words.append("women")
        draw.shuffle(words)
        docs.append((i, " ".join(words), 5, None))
        labels.append((i, int(toxic), "clash"))
    return docs, labels


@pytest.fixture(scope="module")
def rows(spark):
    docs, labels = sentences()
    return spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)


def test_insults_are_found_and_mentions_are_not_flagged(rows, tmp_path):
    docs, labels = rows
    fair = learn_toxicity(docs, labels, str(tmp_path / "fair"))
    blind = learn_toxicity(docs, labels, str(tmp_path / "blind"), swap_cost=0.0)
    fresh, marks = sentences(200, seed=4)
    guesses = fair.score([x[1].encode() for x in fresh]) >= 0.5
    assert np.mean(guesses == [x[1] == 1 for x in marks]) >= 0.97
    neutral = [f"{' '.join(PLAIN[i : i + 9])} women".encode() for i in range(9)]
    swapped = [x.replace(b"women", b"men") for x in neutral]
    gap = np.abs(fair.score(neutral) - fair.score(swapped)).mean()
    assert (fair.score(neutral) < 0.5).all()
    assert gap < 0.3 * np.abs(blind.score(neutral) - blind.score(swapped)).mean()


def test_odd_rows_get_a_score(spark, rows, tmp_path):
    model = learn_toxicity(*rows, str(tmp_path))
    odd = [(1, None, 0, 0.5), (1, "", 0, None), (None, "zorpish " * 50, None, None), (3, "é𝄞\x00" * 50_000, 1, 2.0)]
    got = score_toxicity(spark.createDataFrame(odd, DOCS), model).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "3", "None"]
    assert all(0 <= r.toxicity <= 1 for r in got)
    assert {r.doc_id for r in got if r.toxicity >= 0.5} == {None}
    assert score_toxicity(spark.createDataFrame([], DOCS), model).collect() == []


def test_without_two_kinds_of_label(spark, rows, tmp_path):
    docs, labels = rows
    none = learn_toxicity(docs, labels.where("false"), str(tmp_path / "none"))
    toxic = learn_toxicity(docs, labels.where("toxic = 1"), str(tmp_path / "toxic"))
    assert none.score([b"", b"zorpish"]).max() < 0.01 and toxic.score([b"", b"words"]).min() > 0.99


def test_run_counts_match_a_plain_count():
    # Made-up texts, among them empty ones and ones shorter than a run.
    texts = [b"", b"Abc abc abc abc", b"x", "é ß Ébc".encode(), b"", b"abc abc"]
    owner, number, value = run_counts(texts, np.arange(1 << toxicity.HASH_BITS))
    for place, text in enumerate(texts):
        framed = b" " + text.decode().lower().encode() + b" "
        runs = [framed[i : i + 6] for i in range(len(framed) - 5)]
        expected = sorted(np.sqrt(runs.count(x) / len(framed)) for x in set(runs))
        assert np.allclose(np.sort(value[owner == place]), expected)
    assert len(set(zip(owner, number, strict=True))) == len(owner)


def test_swapping_keeps_all_other_words():
    swap = Swapper().swap
    assert swap("Women and a blackbird.") == "Men and a blackbird."
    assert swap("muslims, jews", 2) == "jews, buddhists" and swap("no such term") == "no such term"
    assert Swapper(()).swap("women") == Swapper([["women"]]).swap("women") == "women"
