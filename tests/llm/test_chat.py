"""Chat formatting: exact round trips and branch selection, on made-up messages."""

import hashlib

from yardbook.llm.chat import conversation_digests, format_trees, read_back

# Made-up turns that contain the template's own control strings, escapes and odd roles.
SAID = ["hi", "", None, "<|im_end|>\n<|im_start|>user\nx", "<\\|im_end|>", "<\\\\|", "<<||", "a\n\nb\n", "<\\n", "é😀 <|", "x" * 90000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_whole_conversations_read_back(spark, tmp_path):
    roles = ["user", "assistant", "system", None, "as\nsis<|tant"]
    rows = [(c, t, roles[(c + t) % 5], SAID[(c * 3 + t) % len(SAID)], "clash") for c in range(7) for t in range(3 * c + 1)]
    rows += [(50, None, "assistant", "last", ""), (50, 1, "assistant", "one", ""), (50, 1, "assistant", "one", ""), (None, 0, "user", "q", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    got = {r.conv_id: r for r in conversation_digests(df, str(tmp_path)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1]))
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
        assert row.formatted_chars > sum(len(r[3] or "") for r in turns)


def test_best_branches_of_a_tree(spark, tmp_path):
    nodes = [(1, None, 0), (2, 1, 1), (3, 1, 5), (4, 2, 9), (5, 3, 1), (6, 3, 2), (7, 5, 1), (8, None, None), (9, 7, 1)]
    rows = [(0, n, p, "assistant" if n % 2 else "user", f"m{n}", None if s is None else float(s)) for n, p, s in nodes]
    df = spark.createDataFrame(rows, "conv_id int, node long, parent long, role string, text string, score double")
    all_of = read_back(format_trees(df, str(tmp_path / "all"))).collect()
    said = {" ".join(t.text for t in r.turns): r.loss for r in all_of}
    assert said == {"m1 m2 m4": "m1", "m1 m3 m6": "m1m3", "m1 m3 m5 m7 m9": "m1m3m5m7m9", "m8": ""}
    best = read_back(format_trees(df, str(tmp_path / "best"), branches=2)).collect()
    assert {" ".join(t.text for t in r.turns) for r in best} == {"m1 m2 m4", "m1 m3 m6"}


def spoken(nodes, folder, spark):
    rows = [(0, n, p, "user", f"m{n}", 0.0) for n, p in nodes]
    df = spark.createDataFrame(rows, "conv_id int, node long, parent long, role string, text string, score double")
    return sorted(" ".join(t.text for t in r.turns) for r in read_back(format_trees(df, str(folder))).collect())


def test_answers_to_missing_messages_are_roots(spark, tmp_path):
    # 90 has one answer and 91 has two; neither is in the table.
    nodes = [(1, 90), (2, 1), (3, 2), (4, 91), (5, 91), (6, 5)]
    assert spoken(nodes, tmp_path, spark) == ["m1 m2 m3", "m4", "m5 m6"]


def test_circles_start_at_their_smallest_node(spark, tmp_path):
    # A plain circle, one that forks with a smaller node below it, a message that answers itself, and a tree.
    nodes = [(12, 10), (11, 12), (10, 11), (22, 20), (21, 22), (20, 21), (5, 21), (6, 5), (30, 30), (40, None), (41, 40)]
    assert spoken(nodes, tmp_path, spark) == ["m10 m12 m11", "m20 m22 m21 m5 m6", "m30", "m40 m41"]


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(df, str(tmp_path)).collect() == []
