"""Reply trees formatted as chat conversations.

Messages that answer each other form trees.  Every path from a root to a leaf is a
branch; the best branches of a conversation are written out with a template that marks
turns and with a mask over what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.workspace import cut_lineage

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings inside a text; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def _answering(messages: DataFrame) -> DataFrame:
    """``node`` and ``parent`` of the messages whose parent is in the table, and how many ``answers`` that parent has."""
    links = messages.where("parent is not null").select("node", "parent")
    known = links.select("parent", F.lit(1).alias("answers"), F.lit(0).alias("held"))
    known = known.unionAll(messages.select("node", F.lit(0), F.lit(1))).groupBy("parent")
    known = known.agg(F.sum("answers").alias("answers"), F.sum("held").alias("held")).where("held > 0 and answers > 0")
    return links.join(known.drop("held"), "parent")


def _chains(messages: DataFrame, work_dir: str) -> DataFrame:
    """Split trees where they branch: each ``node`` gets the first node of its chain and its place there.

    Pointers to an earlier node of the chain double their reach each round, so a long
    conversation takes as many rounds as its length has binary digits.  Nodes that have
    found the first one of their chain take no part in later rounds.  Nodes of a circle
    find none and are left out.
    """
    inner = _answering(messages).where("answers = 1")
    firsts = messages.select("node").join(inner, "node", "left_anti")
    jumps = inner.select("node", F.col("parent").alias("head"), F.lit(1).cast("long").alias("place"), F.lit(False).alias("found"))
    jumps = jumps.unionAll(firsts.select("node", "node", F.lit(0).cast("long"), F.lit(True)))
    jumps = cut_lineage(jumps, f"{work_dir}/jumps-0")
    rounds = jumps.where("not found").count().bit_length()
    for step in range(1, rounds + 1):
        searching = jumps.where("not found")
        if searching.isEmpty():
            break
        ahead = jumps.select(
            F.col("node").alias("head"),
            F.col("head").alias("next"),
            F.col("place").alias("more"),
            F.col("found").alias("ends"),
        )
        place = (F.col("place") + F.col("more")).alias("place")
        further = searching.join(ahead, "head").select("node", F.col("next").alias("head"), place, F.col("ends").alias("found"))
        jumps = cut_lineage(jumps.where("found").unionAll(further), f"{work_dir}/jumps-{step}")
    return jumps.where("found").drop("found")


def _branches(messages: DataFrame, chains: DataFrame, work_dir: str) -> tuple[DataFrame, bool]:
    """Every root-to-leaf path as an array of chains, with its mean message score; one self-join per fork passed.

    Also tells whether the paths reach all messages, which those in circles or below them prevent.
    """
    sums = messages.select("node", "score").join(chains, "node").groupBy("head")
    sums = sums.agg(F.sum("score").alias("score"), F.count("*").alias("held"))
    firsts = messages.select(F.col("node").alias("head"), "conv_id", "parent").join(sums, "head")
    above = chains.select(F.col("node").alias("parent"), F.col("head").alias("above"))
    # Roots have nothing above: they need not meet in a join.
    roots = firsts.where("parent is null").withColumn("above", F.lit(None).cast("long"))
    links = firsts.where("parent is not null").join(above, "parent", "left").unionByName(roots).drop("parent")
    links = cut_lineage(links, f"{work_dir}/links")
    front = links.where("above is null").select("conv_id", "head", F.array("head").alias("chains"), "score", "held")
    forks = links.where("above is not null").select(F.col("above").alias("head")).distinct()
    below = links.where("above is not null").select(
        F.col("above").alias("head"),
        F.col("head").alias("next"),
        F.col("score").alias("more"),
        F.col("held").alias("longer"),
    )
    ended, reached = [], 0
    while True:
        front = cut_lineage(front, f"{work_dir}/front-{len(ended)}")
        if ended and front.isEmpty():
            break
        reached += front.count()
        ended.append(front.join(forks, "head", "left_anti"))
        front = front.join(below, "head").select(
            "conv_id",
            F.col("next").alias("head"),
            F.concat("chains", F.array("next")).alias("chains"),
            (F.col("score") + F.col("more")).alias("score"),
            (F.col("held") + F.col("longer")).alias("held"),
        )
    paths = ended[0]
    for more in ended[1:]:
        paths = paths.unionAll(more)
    score = (F.col("score") / F.col("held")).alias("score")
    whole = reached == links.count() and chains.count() == messages.count()
    return paths.select("conv_id", "chains", F.col("head").alias("branch"), score), whole


def _open_circles(messages: DataFrame, work_dir: str) -> DataFrame:
    """Make the message with the smallest ``node`` of every circle a root.

    Each node looks twice as far up each round and keeps the smallest node it passes; nodes
    that look past a root drop out.  Once all have looked further than there are nodes,
    they look at the nodes of circles, all of which have then seen their whole circle.
    """
    jumps = _answering(messages).select("node", F.col("parent").alias("head"), F.col("node").alias("lowest"))
    jumps = cut_lineage(jumps, f"{work_dir}/looks-0")
    for step in range(1, jumps.count().bit_length() + 1):
        ahead = jumps.select(F.col("node").alias("head"), F.col("head").alias("next"), F.col("lowest").alias("lower"))
        jumps = jumps.join(ahead, "head").select("node", F.col("next").alias("head"), F.least("lowest", "lower").alias("lowest"))
        jumps = cut_lineage(jumps, f"{work_dir}/looks-{step}")
    circles = jumps.select(F.col("head").alias("node")).distinct()
    starts = jumps.where("node = lowest").join(circles, "node", "left_semi").select("node", F.lit(True).alias("starts"))
    parent = F.when(F.col("starts").isNull(), F.col("parent"))
    return cut_lineage(messages.join(starts, "node", "left").withColumn("parent", parent).drop("starts"), f"{work_dir}/opened")


def format_trees(messages: DataFrame, work_dir: str, branches: int | None = None) -> DataFrame:
    """Write the best ``branches`` (all if None) of every conversation as one text each.

    ``messages`` needs ``conv_id``, ``node`` (a unique long), ``parent`` (the node it answers,
    null for a root), ``role``, ``text`` and ``score``; other columns are ignored.  Null
    roles and texts are empty, null scores 0.  Branches rank by the mean score of their
    messages, then by their last node.  A message whose parent is not in the table is a root.
    Where messages answer each other in a circle, the one with the smallest ``node`` is a root,
    so every message is in some branch.  Returns ``conv_id`` (the root's), ``branch`` (the last
    node's chain), ``formatted`` and ``loss_spans``: where each assistant text stands in it, in
    code points.  ``work_dir`` is a folder that all executors share.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    messages = messages.select("conv_id", "node", "parent", empty("role"), empty("text"), score)
    chains = _chains(messages, f"{work_dir}/chains")
    paths, whole = _branches(messages, chains, f"{work_dir}/branches")
    if not whole:
        messages = _open_circles(messages, f"{work_dir}/circles")
        chains = _chains(messages, f"{work_dir}/opened-chains")
        paths, _ = _branches(messages, chains, f"{work_dir}/opened-branches")
    if branches is not None:
        best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "branch")
        paths = paths.withColumn("order", F.row_number().over(best)).where(F.col("order") <= branches)
    parts = paths.select("conv_id", "branch", F.posexplode("chains").alias("chain", "head"))
    turns = parts.join(chains, "head").join(messages.select("node", "role", "text"), "node")

    opening = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    said = escape(F.col("text")).alias("said")
    turns = turns.select("conv_id", "branch", "chain", "place", "role", opening.alias("opening"), said)
    length = F.char_length("opening") + F.char_length("said") + len(END)
    earlier = Window.partitionBy("branch").orderBy("chain", "place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(length).over(earlier), F.lit(0)) + F.char_length("opening")
    turns = turns.withColumn("start", start)
    span = F.when(F.col("role") == ASSISTANT, F.struct("start", F.char_length("said").cast("long").alias("length")))
    written = F.struct("chain", "place", F.concat("opening", "said", F.lit(END)).alias("turn"))
    return turns.groupBy("conv_id", "branch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(written)), lambda x: x["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations whose rows answer each other in the order of ``turn``, as messages for ``format_trees``.

    ``conversations`` needs ``conv_id``, ``turn``, ``role``, ``text`` and ``node``.  Rows
    without a turn come last; rows that share one follow each other by role and text.
    """
    order = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.asc_nulls_last("text"), F.asc("node")]
    parent = F.lag("node").over(Window.partitionBy("conv_id").orderBy(*order)).alias("parent")
    return conversations.select("conv_id", "node", parent, "role", "text", F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse what ``format_trees`` wrote: adds ``turns`` (role and text) and ``loss``, all text under the mask."""
    parts = F.split("formatted", r"<\|im_end\|>\n", -1)

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(START) + 1))
        said = F.substr(body, F.position(F.lit("\n"), body) + 1)
        return F.struct(_unescape_role(F.substring_index(body, "\n", 1)).alias("role"), unescape(said).alias("text"))

    masked = F.transform("loss_spans", lambda x: unescape(F.substr(F.col("formatted"), x["start"] + 1, x["length"])))
    return formatted.withColumns(
        {"turns": F.transform(F.slice(parts, 1, F.size(parts) - 1), turn), "loss": F.array_join(masked, "")}
    )


def conversation_digests(conversations: DataFrame, work_dir: str) -> DataFrame:
    """Format whole conversations and digest what can be read back from them.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns a row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256``
    (over role, newline, text, newline of each turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.  Rows without a ``conv_id`` are one conversation.
    """
    rows = conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("node"))
    messages = cut_lineage(threads(cut_lineage(rows, f"{work_dir}/rows")), f"{work_dir}/messages")
    back = read_back(format_trees(messages, work_dir))
    line = lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", line), "")).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
