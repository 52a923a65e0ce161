"""Chat transcripts for training, from trees of replies.

Self-joins of messages with their parents double the steps from a message to
its ancestors.  They first rank the paths of a tree, from a first message to a
last reply, by score.  Then they list the messages of each chosen path, which
becomes a conversation with a mask over the assistant's texts.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break.  A text that itself contains such marks gets a backslash between
``<`` and ``|`` (one more than it has there), so no text can open or close a
turn, and removing one backslash restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.session import scratch_table

START, END = "<|im_start|>", "<|im_end|>\n"
TREE, NODE = "tree_id", "message_id"


def _same_message() -> Column:
    """A message joined with one whose tree and id are called ``t`` and ``n``."""
    return F.col(TREE).eqNullSafe(F.col("t")) & (F.col(NODE) == F.col("n"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line, with line breaks written as ``\\n``."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    parts = F.transform(F.split(role, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(parts, "\\"))


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees.

    Each turn answers the one before.  Turns of equal number follow each other
    by role and text, those without a number come last, and repeated rows are
    turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    number = F.row_number().over(order).cast("long")
    rows = conversations.select(F.col("conv_id").alias(TREE), number.alias(NODE), "role", "text")
    parent = F.when(F.col(NODE) > 1, F.col(NODE) - 1)
    return rows.select(TREE, NODE, parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def reply_jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jumps up the reply trees, and the ``leaf`` messages of each ``tree_id``.

    Jump table ``k`` holds each message with its ancestor ``up``, ``2**k`` steps
    above it, if it has one, and the sum ``gain`` of the scores on the way up to
    and with that ancestor.  It comes from joining the table before with itself,
    so long conversations need few rounds and short ones leave them early.
    Messages in a circle of replies, or below one, have no root and no leaves.
    """
    nodes = messages.select(TREE, NODE, "parent_id")
    known = messages.select(F.col(TREE).alias("t"), F.col(NODE).alias("n"), F.coalesce("score", F.lit(0.0)).alias("gain"))
    # a parent that is not among the messages counts as none
    up = nodes.join(known, F.col(TREE).eqNullSafe(F.col("t")) & (F.col("parent_id") == F.col("n")))
    jump = scratch_table(up.select(TREE, NODE, F.col("n").alias("up"), "gain"), "replies")
    jumps, before = [], -1
    while (count := jump.count()) not in (0, before):
        jumps.append(jump)
        far = jump.select(F.col(TREE).alias("t"), F.col(NODE).alias("n"), F.col("up").alias("far"), F.col("gain").alias("more"))
        step = jump.join(far, F.col(TREE).eqNullSafe(F.col("t")) & (F.col("up") == F.col("n")))
        step = step.select(TREE, NODE, F.col("far").alias("up"), (F.col("gain") + F.col("more")).alias("gain"))
        jump, before = scratch_table(step, "replies"), count
    # what still jumps when no path gets shorter is in a circle or below one
    lost = jump.select(F.col(TREE).alias("t"), F.col(NODE).alias("n"))
    answered = (jumps[0] if jumps else jump).select(F.col(TREE).alias("t"), F.col("up").alias("n"))
    leaves = nodes.join(answered, _same_message(), "left_anti").join(lost, _same_message(), "left_anti")
    return jumps, scratch_table(leaves.select(TREE, F.col(NODE).alias("leaf")), "last-replies")


def best_leaves(messages: DataFrame, jumps: list[DataFrame], leaves: DataFrame, branches: int) -> DataFrame:
    """The ``branches`` leaves of each tree whose paths have the greatest mean score, with their rank ``branch``.

    Each leaf climbs to its root by at most one jump of each length and adds up
    their gains, so no path is listed.  A tree's only leaf needs no score.
    """
    crowded = leaves.groupBy(TREE).count().where("count > 1").select(F.col(TREE).alias("t"))
    crowd = F.col(TREE).eqNullSafe(F.col("t"))
    alone = leaves.join(crowded, crowd, "left_anti").select(TREE, "leaf", F.lit(1).alias("branch"))
    rivals = scratch_table(leaves.join(crowded, crowd, "left_semi"), "rival-replies")
    if rivals.isEmpty():
        return alone
    own = messages.select(F.col(TREE).alias("t"), F.col(NODE).alias("n"), F.coalesce("score", F.lit(0.0)).alias("total"))
    climb = rivals.withColumn(NODE, F.col("leaf")).join(own, _same_message()).select(TREE, "leaf", NODE, "total", F.lit(1).cast("long").alias("length"))
    for k in reversed(range(len(jumps))):
        hop = jumps[k].select(F.col(TREE).alias("t"), F.col(NODE).alias("n"), "up", "gain")
        climb = climb.join(hop, _same_message(), "left").select(
            TREE, "leaf", F.coalesce("up", NODE).alias(NODE), (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
            (F.col("length") + F.when(F.col("up").isNotNull(), 1 << k).otherwise(0)).alias("length"),
        )
    best_first = Window.partitionBy(TREE).orderBy(F.desc(F.col("total") / F.col("length")), "leaf")
    ranked = climb.select(TREE, "leaf", F.row_number().over(best_first).alias("branch"))
    return alone.union(ranked.where(F.col("branch") <= branches))


def reply_paths(jumps: list[DataFrame], leaves: DataFrame) -> DataFrame:
    """``leaves`` once for each ``message_id`` on their paths, with the steps ``above`` the leaf.

    Each leaf takes the jumps in turn, from the longest to the shortest, and
    so meets each ancestor exactly once.
    """
    paths = leaves.select("*", F.col("leaf").alias(NODE), F.lit(0).cast("long").alias("above"))
    for k in reversed(range(len(jumps))):
        hop = jumps[k].select(F.col(TREE).alias("t"), F.col(NODE).alias("n"), "up")
        higher = paths.join(hop, _same_message()).select(*leaves.columns, F.col("up").alias(NODE), (F.col("above") + (1 << k)).alias("above"))
        paths = scratch_table(paths.union(higher), "reply-paths")  # else each round would double the plan
    return paths


def format_chats(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best ``branches`` of each reply tree, one conversation per row.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id`` (NULL, or not in the tree: a first message), ``role``,
    ``text`` and ``score``.  A branch's score is the mean of its messages'
    (NULL counts as 0); of equal ones the branch with the least last message
    is first.  NULL roles and texts are empty, and a NULL ``tree_id`` is a tree
    like any other.  Other columns are ignored.

    Returns ``tree_id``, ``leaf``, ``branch`` (rank, from 1), ``chat`` and
    ``loss_spans``: start (from 0) and length in characters of each text by
    ``trained_role``, in order, as it stands in ``chat``.
    """
    jumps, leaves = reply_jumps(messages)
    steps = reply_paths(jumps, best_leaves(messages, jumps, leaves, branches))
    words = messages.select(F.col(TREE).alias("t"), F.col(NODE).alias("n"), "role", "text")
    head = F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = steps.join(words, _same_message()).select(
        TREE, "leaf", "branch", "above", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
        (F.col("role") == trained_role).alias("trained"),
    )
    turns = turns.withColumn("size", F.length("head") + F.length("body") + len(END))
    path = Window.partitionBy(TREE, "leaf").orderBy(F.desc("above"))
    start = F.sum("size").over(path) - F.col("size") + F.length("head")
    span = F.when(F.col("trained"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    placed = turns.select(
        TREE, "leaf", "branch", (-F.col("above")).alias("place"), F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span")
    )
    return placed.groupBy(TREE, "leaf", "branch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "turn"))), lambda t: t["turn"]), "").alias("chat"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_chat(chat: Column) -> Column:
    """The turns of a formatted chat: an array of ``role`` and ``text``."""
    pieces = F.split(F.substring(chat, len(START) + 1, 2**31 - 1), r"<\|im_start\|>")
    body = lambda piece: F.regexp_replace(piece, r"<\|im_end\|>\n$", "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape_role(F.substring_index(piece, "\n", 1)).alias("role"),
            unescape(F.regexp_replace(body(piece), r"^[^\n]*\n", "")).alias("text"),
        ),
    )


def loss_text(chat: Column, spans: Column) -> Column:
    """All text under the mask, in order and as it was before escaping."""
    cut = lambda span: unescape(F.substring(chat, (span["start"] + 1).cast("int"), span["length"].cast("int")))
    return F.array_join(F.transform(spans, cut), "")
