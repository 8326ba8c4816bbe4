"""Chat training texts from reply trees, with DataFrame functions only.

A tree holds messages that answer one another; every way from its root to an unanswered message is
a possible conversation. Ways are found by self-joins that double the reach of each step (parent,
grandparent, great-great-grandparent ...), so a tree of depth ``d`` takes about log2(d) joins, and
no message text travels until the ways are chosen. The best-scored ways of each tree become
conversations in one text format:

    <|turn|>ROLE<|text|>TEXT<|end|>

Control strings inside roles and texts get a backslash after their first character, and one more
if they had some already, so reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import kept

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What common chat templates treat as control strings, after the first character and backslashes.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` restores it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def threads_as_trees(rows: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """Messages in sequence, each as the reply to the one before. Rows that share a position follow
    one another by role and text; a NULL position comes first."""
    place = F.row_number().over(Window.partitionBy(tree).orderBy(order, "role", "text"))
    return rows.select(tree, "role", "text", F.lit(0.0).alias("score"), place.cast("long").alias("message")).withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1)
    )


def best_ways(messages: DataFrame, tree: str, keep: int = 1) -> DataFrame:
    """The ``keep`` best ways of each tree: tree, way (1 is best), back (steps from the end), message.

    A way's score is the sum over its messages (NULL counts 0); ties go to the longer way, then to
    the smaller id of its last message. A reply to an unknown message starts a tree of its own;
    replies that lead in a circle have no root and are left out.
    """
    key = F.concat_ws(":", F.col(tree).isNull().cast("int"), F.col(tree).cast("string")).alias("_tree")
    nodes = kept(messages.select(tree, key, "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    known = nodes.select("_tree", F.col("message").alias("parent"), F.lit(True).alias("_known")).distinct()
    step = kept(
        nodes.join(known, ["_tree", "parent"], "left")
        .select("_tree", "message", F.when(F.col("_known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("depth"))
        .dropDuplicates(["_tree", "message"])
    )
    steps, open_before = [step], None
    while (still_open := step.where(F.col("up").isNotNull()).count()) and still_open != open_before:
        above = step.select("_tree", F.col("message").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_s"), F.col("depth").alias("_d"))
        reached = step.where(F.col("up").isNotNull()).join(above, ["_tree", "up"]).select(
            "_tree", "message", F.col("_up").alias("up"),
            (F.col("score") + F.col("_s")).alias("score"), (F.col("depth") + F.col("_d")).alias("depth"),
        )
        step = kept(step.where(F.col("up").isNull()).unionByName(reached))
        steps.append(step)
        open_before = still_open
    answered = nodes.where(F.col("parent").isNotNull()).select("_tree", F.col("parent").alias("message"))
    rank = F.row_number().over(Window.partitionBy("_tree").orderBy(F.desc("score"), F.desc("depth"), "message"))
    ways = (
        step.where(F.col("up").isNull()).join(answered, ["_tree", "message"], "left_anti")
        .withColumn("way", rank).where(F.col("way") <= keep)
        .select("_tree", "way", "message", F.lit(0).cast("long").alias("back"))
    )
    for i, step in enumerate(steps[:-1]):
        further = ways.join(step.where(F.col("up").isNotNull()), ["_tree", "message"]).select(
            "_tree", "way", F.col("up").alias("message"), (F.col("back") + (1 << i)).alias("back")
        )
        ways = kept(ways.unionByName(further))
    return ways


def conversations(messages: DataFrame, tree: str = "conv_id", keep: int = 1) -> DataFrame:
    """One row per chosen way of ``messages`` (tree, message, parent, role, text, score): tree, way,
    ``formatted`` and ``loss``, the spans (start, length in characters) that a model learns to
    write, which are the assistant's texts. NULL roles and texts are empty."""
    key = F.concat_ws(":", F.col(tree).isNull().cast("int"), F.col(tree).cast("string"))
    said = messages.select(
        tree, key.alias("_tree"), "message", F.coalesce("role", F.lit("")).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("_text"),
    ).withColumn("_head", F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)))
    in_order = Window.partitionBy("_tree", "way").orderBy(F.desc("back"))
    head, text = F.length("_head"), F.length("_text")
    before = F.sum(head + text + len(END)).over(in_order) - text - len(END)
    turns = best_ways(messages, tree, keep).join(said, ["_tree", "message"]).withColumn("_start", before)
    turn = F.struct(
        (-F.col("back")).alias("place"), F.concat("_head", "_text", F.lit(END)).alias("piece"),
        F.when(F.col("role") == "assistant", F.struct(F.col("_start").cast("int").alias("start"), text.alias("length"))).alias("loss"),
    )
    whole = turns.groupBy("_tree", "way").agg(F.first(tree).alias(tree), F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        tree, "way", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["loss"]), lambda s: s.isNotNull()).alias("loss"),
    )


def turns_of(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation, as an array of structs."""
    pieces = F.split(formatted, r"<\|end\|>")
    parts = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.split(p, r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring(p[0], len(TURN) + 1, 1 << 30)).alias("role"), unescaped(p[1]).alias("text")
    ))


def under_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def digest(conversations: DataFrame, tree: str = "conv_id") -> DataFrame:
    """Per conversation what its formatted text holds when read back: number and SHA-256 of the
    turns, and length and SHA-256 of the text under the loss mask."""
    read = conversations.select(
        tree, "formatted", turns_of(F.col("formatted")).alias("turns"), under_loss(F.col("formatted"), F.col("loss")).alias("learnt")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        tree, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
