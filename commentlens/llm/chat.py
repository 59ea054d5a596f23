"""Conversation trees written as chat-formatted text.

A reply names the message it answers, so messages form trees, and each path from a
root to a leaf is a conversation. Paths are found with self-joins that double their
reach: the first ones link each message to its ancestors 1, 2, 4, ... steps up, the
next ones use these links to collect the ancestors of every leaf. A chain of a
thousand messages takes ten rounds. Only DataFrame functions are used.

A turn is written as ``### role: text</turn>`` and a line break. A backslash marks
control strings inside texts, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.storage import stored

OPEN, CLOSE, END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into each control string, and before each backslash."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("###"), F.lit("\\###")), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Every path from a root to a leaf, ranked by score inside its conversation.

    ``messages`` has conv_id, node, parent, role, text and score. Returns conv_id,
    leaf, rank (from 1: highest sum of scores, then smallest leaf), depth (0 at the
    root), role and text, one row per message of a path; with ``best``, only the
    paths ranked so high.

    A parent that is null or unknown makes a root. Null scores count as 0, copies of
    a message once. Messages whose ancestors form a circle have no root and no path.
    """
    tree = stored(messages.select("conv_id", "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
                  .dropDuplicates(["conv_id", "node"]), "chat_messages")
    same = lambda a, b, x, y: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id")) & (F.col(f"{a}.{x}") == F.col(f"{b}.{y}"))
    up = tree.alias("c").join(tree.alias("p"), same("c", "p", "parent", "node")).select("c.conv_id", "c.node", F.col("p.node").alias("above"))
    links = []
    most = tree.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(links) <= most:  # longer than any path without a circle
        up = stored(up, "chat_links")
        if up.isEmpty():
            break
        links.append(up)
        up = up.alias("a").join(up.alias("b"), same("a", "b", "above", "node")).select("a.conv_id", "a.node", "b.above")
    else:
        up = stored(up, "chat_links")  # who has ancestors beyond that is below a circle
        tree = tree.join(up.select("conv_id", "node").distinct(), ["conv_id", "node"], "left_anti")
    leaves = tree.alias("t").join(tree.alias("r"), same("t", "r", "node", "parent"), "left_anti")
    found = leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    for k in reversed(range(len(links))):
        higher = found.alias("f").join(links[k].alias("l"), same("f", "l", "node", "node")).select(
            "f.conv_id", "f.leaf", F.col("l.above").alias("node"), (F.col("f.height") + (1 << k)).alias("height"))
        found = stored(found.union(higher), "chat_paths")
    whole = found.alias("f").join(tree.alias("t"), same("f", "t", "node", "node")).select(
        "f.conv_id", "f.leaf", "f.height", "t.role", "t.text", "t.score")
    ranked = (whole.groupBy("conv_id", "leaf").agg(F.sum("score").alias("score"), F.max("height").alias("top"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))))
    if best is not None:
        ranked = ranked.filter(F.col("rank") <= best)
    return whole.alias("w").join(ranked.alias("r"), same("w", "r", "leaf", "leaf")).select(
        "w.conv_id", "w.leaf", "r.rank", (F.col("r.top") - F.col("w.height")).alias("depth"), "w.role", "w.text")


def format_paths(found: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(conv_id, leaf, rank, formatted, loss): each path as text.

    ``loss`` lists where the texts of ``trained_role`` stand in it (start from 1 and
    length in characters), which is what a model is trained on. A null role or text
    is written as an empty one.
    """
    role, text = F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), escape(F.col("text"))
    order = Window.partitionBy("conv_id", "leaf").orderBy("depth")
    pieces = (found.select("conv_id", "leaf", "rank", "depth", "role", F.concat(F.lit(OPEN), role, F.lit(CLOSE)).alias("head"), text.alias("body"))
              .withColumn("size", F.char_length("head") + F.char_length("body") + len(END))
              .withColumn("end", F.sum("size").over(order)))
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("piece"), (F.col("role") == trained_role).alias("trained"),
                    (F.col("end") - F.col("size") + F.char_length("head") + 1).cast("int").alias("start"),
                    F.char_length("body").alias("length"))
    turns = pieces.groupBy("conv_id", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", "leaf", "rank", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["length"])).alias("loss"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    turn = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.regexp_extract(p, turn, 1)).alias("role"), unescape(F.regexp_extract(p, turn, 2)).alias("text")))


def chained(conversations: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each turn answers the one before.

    Rows with the same turn follow each other by role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
            .select("conv_id", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")))


def digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations, read them back and describe what was read."""
    formatted = format_paths(paths(chained(conversations)))
    turns = F.array_join(F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"]))), "")
    return formatted.select(
        "conv_id", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
