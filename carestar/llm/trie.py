"""Prefix tree of conversations: how much of their beginnings conversations share.

Every distinct sequence of first turns is a node. A node is known by a combined hash of its
turns and named by its smallest conversation and its depth.

Totals over whole subtrees come from parallel tree contraction, so that neither a very deep
nor a very wide tree needs many steps. Each round of joins does two things to the tree that is left:

* rake: leaves are finished, and their totals are added to their parents;
* compress: in unary chains, nodes are taken out whose turn numbers are smallest, read
  with their bits reversed, between parent and child. Their values travel on with the child.

Once nothing is left, the rounds are undone in reverse: the total of a node that was taken
out follows from the total of its child (:func:`subtree_totals`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.storage import saved

# Turns of one conversation that are numbered in one task, and ids written to one text.
TURNS_PER_BLOCK = 1024
IDS_PER_CHUNK = 1024
NODE = "struct<conv_id: long, depth: long>"


def numbered_turns(turns: DataFrame, *columns: str) -> DataFrame:
    """``conv_id``, ``place`` (1, 2, ... in order of ``turn``, nulls first) and ``columns`` of every turn.

    Turns with the same number are ordered by ``columns``. A conversation of any length is
    numbered in blocks of turn numbers. Rows without a conv_id are left out.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK).cast("long"), F.lit(-(1 << 62)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), block.alias("block"), "turn", *columns)
    counts = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", *columns)
    placed = rows.withColumn("place", F.row_number().over(within)).join(offsets, ["conv_id", "block"])
    return placed.select("conv_id", (F.col("place") + F.col("offset")).alias("place"), *columns)


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the prefix that ends with it (``a``, ``b``) and the one before (``up_a``, ``up_b``).

    Prefixes are told apart by 128 bits: two exclusive sums of hashes of place, role and text.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    size = F.octet_length(said[1]).cast("long")
    hashed = turns.select("conv_id", "turn", F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *said[::-1]).alias("y"), size.alias("size"))
    a, b = F.xxhash64("place", "x", "y"), F.xxhash64("y", "place", "x")
    rows = numbered_turns(hashed, "x", "y", "size").select("conv_id", F.col("place").alias("depth"), a.alias("own_a"), b.alias("own_b"), "size")
    rows = saved(rows.withColumn("block", F.floor(F.col("depth") / TURNS_PER_BLOCK)), "conversation-turns")
    sums = rows.groupBy("conv_id", "block").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    summed = rows.select("*", *(F.bit_xor(f"own_{c}").over(so_far).alias(c) for c in "ab")).join(offsets, ["conv_id", "block"])
    whole = summed.select("conv_id", "depth", "size", "own_a", "own_b", *(F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in "ab"))
    return whole.select("conv_id", "depth", "size", "a", "b", *(F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"))


def turn_order(node: str) -> Column:
    """A node's depth with its bits reversed: of neighbours in a chain, every other one is smallest."""
    return F.reverse(F.lpad(F.bin(F.col(f"{node}.depth")), 63, "0"))


def with_children(active: DataFrame) -> DataFrame:
    """Adds to every node how many ``children`` are left, and one of them as ``child``."""
    families = active.where("parent is not null").groupBy(F.col("parent").alias("node"))
    return active.join(families.agg(F.count("*").alias("children"), F.min("node").alias("child")), "node", "left").na.fill(0, ["children"])


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node, itself included.

    ``nodes`` has ``node`` and ``parent`` (conversation and depth; null above a root) and the
    long columns ``values``. The tree that is left shrinks with every round, and so do the
    tables that a round reads and writes.
    """
    # What a node passes to its parent besides its own total: values of nodes taken out above it.
    passed = [f"passed_{v}" for v in values]
    active = nodes.select("node", "parent", *values, *(F.lit(0).cast("long").alias(p) for p in passed))
    rounds = []
    while True:
        tree = saved(with_children(active), "tree")
        leaves = tree.where("children = 0")
        sums = [F.sum(F.col(v) + F.col(p)).alias(f"raked_{v}") for v, p in zip(values, passed, strict=True)]
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("gone"), *sums)
        grown = tree.where("children > 0").join(raked, "node", "left").na.fill(0)
        grown = grown.select("node", "parent", "children", "child", "gone", *((F.col(v) + F.col(f"raked_{v}")).alias(v) for v in values), *passed)
        between = (turn_order("node") < turn_order("child")) & (turn_order("node") < turn_order("parent"))
        grown = grown.withColumn("taken", F.coalesce((F.col("children") == 1) & (F.col("gone") == 0) & between, F.lit(False)))
        moved = grown.where("taken").select(
            F.col("child").alias("node"), F.col("node").alias("skipped"), F.col("parent").alias("above"),
            *(F.col(v).alias(f"own_{v}") for v in values), *(F.col(p).alias(f"more_{p}") for p in passed),
        )
        rest = saved(grown.where("not taken").join(moved, "node", "left"), "tree-rest")
        if rest.isEmpty():
            break
        # The total of a node taken out is its own value, its child's total, and what the child passed on before.
        extra = [(F.col(f"own_{v}") + F.col(p)).alias(f"extra_{v}") for v, p in zip(values, passed, strict=True)]
        rounds.append((leaves, rest.where("skipped is not null").select("node", "skipped", *extra)))
        onward = [
            (F.col(p) + F.coalesce(F.col(f"own_{v}") + F.col(f"more_{p}"), F.lit(0))).alias(p) for v, p in zip(values, passed, strict=True)
        ]
        active = rest.select("node", F.coalesce("above", "parent").alias("parent"), *values, *onward)

    finished = [leaves.select("node", *values)]
    for leaves, skipped in reversed(rounds):
        known = reduce(DataFrame.unionByName, finished)
        regained = skipped.join(known, "node").select(F.col("skipped").alias("node"), *((F.col(v) + F.col(f"extra_{v}")).alias(v) for v in values))
        finished += [saved(regained, "tree-regained"), leaves.select("node", *values)]
    return reduce(DataFrame.unionByName, finished)


def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each prefix's texts, which follow each other, joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for *new, ids in batch[["depth", "a", "b", "ids"]].itertuples(index=False, name=None):
            if new == key:
                digest.update(b"," + ids.encode())
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = new, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["depth", "a", "b", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["depth", "a", "b", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree of conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list more
    values of ``conv_id``, such as those without turns. Turns are taken in order of ``turn``,
    nulls first, and equal numbers in a fixed order. A null role or text counts as empty.
    Rows without a conv_id take no part. Without any conversation there is no node.

    Returns ``conv_id`` (the smallest one that begins with the node's turns), ``depth`` (their
    number; 0 at the root), ``parent_conv_id``, ``n_convs`` that begin with them,
    ``n_children``, ``n_leaves`` in the node's subtree, ``saved_tokens`` (bytes of last turns
    that its subtree holds once instead of once per conversation) and ``ends_sha256``, a
    digest of the ids of the conversations that end with the node, in order.

    A node with very many children is one key of the join that names parents; adaptive
    execution splits it.
    """
    lines = saved(prefixes(turns), "conversation-prefixes")
    ids = lines.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = saved(ids.distinct(), "conversations")

    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    inner = lines.groupBy("depth", "a", "b").agg(*members, *(F.min(c).alias(c) for c in ("up_a", "up_b", "size")))
    start = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")]
    root = ids.agg(*members).where("n_convs > 0").select(*start, "conv_id", "n_convs", *(F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")), F.lit(0).cast("long").alias("size"))
    found = saved(inner.unionByName(root), "prefix-nodes")
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    nodes = saved(found.join(above, ["depth", "up_a", "up_b"], "left").withColumn("node", F.struct("conv_id", "depth").cast(NODE)).withColumn("parent", parent.cast(NODE)), "nodes")

    counted = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(counted, "node", "left").na.fill(0, ["n_children"]), "nodes-with-children")
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"])

    last = lines.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*")
    last = last.unionByName(ids.join(last, "conv_id", "left_anti").select("conv_id", *start))
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")
    # At most IDS_PER_CHUNK different ids fall into one chunk.
    listed = last.groupBy("depth", "a", "b", chunk).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    key = ["depth", "a", "b"]
    ends = listed.repartition(*key).sortWithinPartitions(*key, "chunk").mapInPandas(digests, "depth long, a long, b long, ends_sha256 string")
    return (
        nodes.join(totals, "node")
        .join(ends, key, "left")
        .select(
            "conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
