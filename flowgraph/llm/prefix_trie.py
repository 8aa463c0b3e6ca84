"""The trie of conversation openings: which turns many conversations share, and what sharing them saves.

A node stands for one sequence of turns that at least one conversation starts
with.  Sequences are compared by hashes of their turns, so no conversation is
ever gathered in one place, and each level of the trie is a plain aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgraph.llm.tree_totals import subtree_totals
from flowgraph.llm.workspace import Workspace

#: Turns of one conversation that are sorted together.
BLOCK_TURNS = 1000


def _before(rows: DataFrame, total: dict[str, Column]) -> DataFrame:
    """For each conversation and ``block``, totals over its earlier blocks, named as in ``total``."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[value.alias(f"in_{name}") for name, value in total.items()])
    combine = {"position": F.sum, "a": F.bit_xor, "b": F.bit_xor}
    return blocks.select(
        "conv_id", "block", *[F.coalesce(combine[name](f"in_{name}").over(earlier), F.lit(0)).alias(f"before_{name}") for name in total]
    )


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn.

    Turns are in the order of ``turn``, nulls first; equal ones are ordered by
    role and text, and repeated rows are turns of their own.  A null role or
    text is an empty one.  Rows without ``conv_id`` belong to no conversation.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS).cast("long"), F.lit(-(1 << 62))).alias("block"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    numbered = turns.withColumn("row", F.row_number().over(inside))
    offsets = _before(turns, {"position": F.count("*")})
    return numbered.join(offsets, ["conv_id", "block"]).select(
        "conv_id", (F.col("before_position") + F.col("row")).cast("long").alias("position"), "role", "text"
    )


def _openings(turns: DataFrame) -> DataFrame:
    """For every turn: the hashes ``a`` and ``b`` of all turns up to it, and of those before it."""
    own = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(f"own_{name}") for seed, name in enumerate("ab")]
    block = F.floor((F.col("position") - 1) / BLOCK_TURNS).alias("block")
    hashed = turns.select("conv_id", "position", block, F.length("text").cast("long").alias("chars"), *own)
    inside = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.withColumns({f"run_{name}": F.bit_xor(f"own_{name}").over(inside) for name in "ab"})
    offsets = _before(hashed, {name: F.bit_xor(f"own_{name}") for name in "ab"})
    joined = running.join(offsets, ["conv_id", "block"])
    # A hash covers the place of its turn, so the combination of all hashes tells sequences apart.
    upto = {name: F.col(f"before_{name}").bitwiseXOR(F.col(f"run_{name}")) for name in "ab"}
    return joined.select(
        "conv_id",
        F.col("position").alias("depth"),
        "chars",
        *[value.alias(name) for name, value in upto.items()],
        *[value.bitwiseXOR(F.col(f"own_{name}")).alias(f"parent_{name}") for name, value in upto.items()],
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' openings, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and is read as in
    :func:`number_turns`.  ``conversations`` (``conv_id``) names conversations
    without any turn, which end at the root; others may be in it too.

    The first table has a row per node: ``node`` (its id), ``conv_id`` (the
    smallest conversation that starts this way: its first ``depth`` turns are
    the node's), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree) and
    ``saved_tokens``: over the subtree, the characters of each node's last turn
    times the conversations that share it, less one.  The second has ``conv_id``
    and ``node``.  Without conversations both are empty.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    opened = work.keep(_openings(number_turns(turns)), "openings")
    everyone = opened.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    everyone = work.keep(everyone, "conversations")

    place = ["depth", "a", "b"]
    no_turns = [F.lit(0).cast("long").alias(name) for name in place]
    nodes = opened.groupBy(*place).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("chars").alias("chars"),
        F.min("parent_a").alias("parent_a"),
        F.min("parent_b").alias("parent_b"),
    )
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *no_turns, "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"), *[F.lit(None).cast("long").alias(f"parent_{name}") for name in "ab"]
    )
    nodes = work.keep(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")

    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    linked = work.keep(nodes.join(parents, ["depth", "parent_a", "parent_b"], "left"), "linked")
    children = linked.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    linked = linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    linked = work.keep(linked, "counted")

    forest = linked.select(
        "node", "parent",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    totals = subtree_totals(forest, ["n_leaves", "saved_tokens"], work)
    trie = linked.join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )

    last = opened.groupBy("conv_id").agg(F.max(F.struct(*place)).alias("last"))
    ends = everyone.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col(f"last.{name}"), zero).alias(name) for name, zero in zip(place, [F.lit(0)] * 3)]
    )
    return trie, ends.join(nodes.select(*place, "node"), place).select("conv_id", "node")
