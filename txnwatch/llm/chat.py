"""Conversations from reply trees.

A message names the message it answers.  Self-joins walk from every leaf to its root: each round
doubles the distance covered, so a thread of a thousand turns takes ten rounds.  The paths of a
tree are ranked by the mean score of their messages, and every chosen path is formatted as one
conversation.

The template marks a turn as ``<|start|>role<|role_end|>text<|end|>``.  Inside roles and texts a
backslash is doubled, and one is put behind the first character of every control string, so that
no text can open or close a turn, and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import kept_in_shared_folder

START, ROLE_END, END = "<|start|>", "<|role_end|>", "<|end|>"
#: Strings with a meaning in this template or in other common ones.
CONTROL = (
    START, ROLE_END, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>",
    "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<s>", "</s>",
)


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """``leaf, node, distance``: every message on the way from each leaf to its root.

    ``messages`` has ``node`` and ``parent``; the parent of a root is null or not in the table.
    A node that occurs twice and replies that form a circle raise a ValueError.
    """
    nodes = messages.select("node", "parent")
    count, different = nodes.agg(F.count(F.lit(1)), F.count_distinct(F.struct("node"))).first()
    if count > different:
        raise ValueError(f"{count - different} messages repeat the node of another one")
    parents = nodes.select(F.col("parent").alias("node")).distinct()
    jumps = nodes.join(nodes.select(F.col("node").alias("parent")), "parent").select("node", F.col("parent").alias("up"))
    jumps = kept_in_shared_folder(jumps)
    paths = nodes.join(parents, "node", "left_anti").select(
        F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance")
    )
    step = 1
    while not jumps.isEmpty():
        if step > count:
            raise ValueError("some replies form a circle")
        further = paths.join(jumps, "node").select("leaf", F.col("up").alias("node"), (F.col("distance") + step).alias("distance"))
        paths = kept_in_shared_folder(paths.unionAll(further))
        jumps = kept_in_shared_folder(
            jumps.join(jumps.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select(
                "node", F.col("top").alias("up")
            )
        )
        step *= 2
    return paths


def formatted_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, branch, formatted, score, loss_spans`` for the best ``branches`` paths of every tree.

    ``messages`` has ``tree, node, parent, role, text, score``.  A null role or text is empty and a
    null score counts as 0.  Paths of equal score rank by their leaf.  ``loss_spans`` is the loss mask: the
    ``start`` and ``end`` of each assistant text within ``formatted``, in characters, the end
    exclusive.  Other columns are ignored.
    """
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = messages.select(
        "tree", "node", "score", (F.col("role") == "assistant").alias("learnt"),
        F.concat(F.lit(START), role, F.lit(ROLE_END)).alias("head"), text.alias("body"),
    )
    ahead = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance"))
    length = F.length("head") + F.length("body") + len(END)
    end = F.sum(length).over(ahead) - len(END)
    span = F.when(F.col("learnt"), F.struct((end - F.length("body")).alias("start"), end.alias("end")))
    path = (
        reply_paths(messages)
        .join(turns, "node")
        .select("*", span.alias("span"))
        .groupBy("tree", "leaf")
        .agg(
            F.avg(F.coalesce("score", F.lit(0.0))).alias("score"),
            F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "head", "body"))).alias("turns"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    written = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    return path.withColumn("branch", rank).filter(F.col("branch") <= branches).select(
        "tree", "branch", F.array_join(written, "").alias("formatted"), "score", "loss_spans"
    )


def turns_of(formatted: str) -> Column:
    """The turns read back from a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"\Q" + END + r"\E"), lambda part: part != "")
    body = lambda part: F.substring(part, len(START) + 1, F.length(part))
    return F.transform(
        parts,
        lambda part: F.struct(
            unescaped(F.substring_index(body(part), ROLE_END, 1)).alias("role"),
            unescaped(F.substring_index(body(part), ROLE_END, -1)).alias("text"),
        ),
    )


def replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as reply trees: each turn answers the one
    before.  Equal turns are ordered by role and text, and null turns come first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    return at.select(
        F.col("conv_id").alias("tree"), F.struct("conv_id", "at").alias("node"),
        F.struct("conv_id", (F.col("at") - 1).alias("at")).alias("parent"), "role", "text", F.lit(1.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted and read back: its turns, and the text under the loss mask."""
    done = formatted_conversations(replies(conversations)).withColumn("turns", turns_of("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))
    learnt = F.array_join(F.transform(masked, unescaped), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

