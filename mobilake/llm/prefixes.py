"""The prefix tree of conversations, with totals for every subtree.

A node stands for all conversations that begin with the same turns. Nodes come from one grouping
of all turns by their beginning. The totals come from parallel tree contraction: in each round

* compress: every run of nodes with a single child becomes one node, and
* rake: the leaves go, after adding their totals to their parents,

until only the root's run is left. Long chains vanish in one round and bushes lose a level, so even
very deep trees take few rounds. At the end the contracted runs are opened again: what was raked
is summed up along each run, which gives every node the total of its subtree.

To find runs without following links from node to node, every node is labelled with one of its
conversations: that whose number has the largest hash. The nodes of a label are a stretch of
that conversation, and a way from the root to a leaf changes its label seldom (as often as a
shuffled list sets a new record), so one window over each label compresses nearly all of a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.groups import join_groups
from mobilake.llm.turns import ORDER, order_keys
from mobilake.sources.scratch import Scratch

#: Width of the ranges of conversation ids whose lists are put in order at once.
ID_RANGE = 65_536


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and beginning of it, the empty one included; ``last`` marks the whole conversation."""
    told = turns.select(F.col("conv_id").cast("long").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).where("conv IS NOT NULL")
    rows = told.select("conv", F.lit(1).alias("_told"), *order_keys(), F.octet_length("text").alias("bytes"))
    roots = conversations.select(F.col("conv_id").cast("long").alias("conv"), F.lit(0).alias("_told"))
    rows = rows.unionByName(roots.where("conv IS NOT NULL").distinct(), allowMissingColumns=True)
    order = Window.partitionBy("conv").orderBy("_told", *ORDER)
    placed = rows.withColumn("depth", F.row_number().over(order) - 1)
    # a beginning is named by 128 bits: those of its turns and their places, combined
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    named = placed.select("*", *[F.bit_xor(F.xxhash64(F.lit(k), "depth", "_digest")).over(so_far).alias(f"k{k}") for k in (1, 2)])
    return named.select("conv", "depth", "k1", "k2", F.lag("k1").over(order).alias("p1"), F.lag("k2").over(order).alias("p2"),
                        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"), F.lead("k1").over(order).isNull().alias("last"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id`` and ``parent_label``."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("n_convs").alias("below"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("label").alias("parent_label"))
    linked = join_groups(nodes.where("depth > 0"), parents, ["depth", "p1", "p2"], "below").drop("below")
    return linked.unionByName(nodes.where("depth = 0"), allowMissingColumns=True)


def contract(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """(label, depth, leaves, saved): what each node got from raked leaves of other labels than its own.

    ``nodes`` has label, depth, parent_label, n_children and own; a parent lies one step higher.
    """
    tree = nodes.select("label", "depth", "parent_label", (F.col("depth") - 1).alias("parent_depth"), "n_children",
                        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"), F.col("own").alias("saved"))
    along, added, n = Window.partitionBy("label").orderBy("depth"), [], 0
    while True:
        starts = F.coalesce(F.lag("n_children").over(along) != 1, F.lit(True)).cast("int")
        runs = tree.withColumn("starts", starts).withColumn("run", F.sum("starts").over(along)).groupBy("label", "run").agg(
            F.max("depth").alias("depth"), F.min_by("parent_label", "depth").alias("parent_label"),
            F.min("parent_depth").alias("parent_depth"), F.max_by("n_children", "depth").alias("n_children"),
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        runs = scratch.keep(runs.drop("run"), f"runs{n}")
        aside = F.when(F.col("label") != F.col("parent_label"), 1).otherwise(0)
        raked = runs.where("n_children = 0 AND parent_depth >= 0").groupBy("parent_label", "parent_depth").agg(
            F.count("*").alias("raked"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"),
            F.sum(aside * F.col("leaves")).alias("side_leaves"), F.sum(aside * F.col("saved")).alias("side_saved"))
        raked = scratch.keep(raked.withColumnsRenamed({"parent_label": "label", "parent_depth": "depth"}), f"raked{n}")
        added.append(raked)
        if raked.isEmpty():
            break
        plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
        tree = runs.where("n_children > 0").join(raked, ["label", "depth"], "left").select(
            "label", "depth", "parent_label", "parent_depth", (F.col("n_children") - F.coalesce("raked", F.lit(0))).alias("n_children"),
            plus("leaves", "more_leaves").alias("leaves"), plus("saved", "more_saved").alias("saved"))
        n += 1
    every = added[0]
    for raked in added[1:]:
        every = every.unionAll(raked)
    return every.groupBy("label", "depth").agg(F.sum("side_leaves").alias("leaves"), F.sum("side_saved").alias("saved"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, whose parts arrive in order one after the other."""
    node, digest, schema = None, None, pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for k1, k2, part in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "part"))):
            if (k1, k2) == node:
                digest.update(b"," + part.encode())
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (k1, k2), hashlib.sha256(part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], f.type) for i, f in enumerate(schema)], schema=schema)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], schema=schema)


def _ends(rows: DataFrame, id_range: int) -> DataFrame:
    """(k1, k2, ends_sha256): digest of the ascending ids of the conversations that end at a node.

    Ranges of ids are sorted and joined in parallel; only the finished parts pass through one task per node.
    """
    parts = rows.where("last").groupBy("k1", "k2", F.floor(F.col("conv") / id_range).alias("range")).agg(
        F.concat_ws(",", F.sort_array(F.collect_list("conv")).cast("array<string>")).alias("part"))
    return parts.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "range").select("k1", "k2", "part").mapInArrow(
        _digests, "k1 bigint, k2 bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_range: int = ID_RANGE) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest of the node's conversations), depth (number of turns), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (bytes of the last text that
    a shared cache need not hold again, summed over the subtree) and ends_sha256 (of the ids that end here).

    Turns are ordered by number, nulls first, then by role and text. Null roles and texts count as
    empty. ``conversations`` (conv_id) may name conversations without turns, which end at the root.
    Rows without a conv_id belong to no conversation and are left out; without any, there is no node.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    rows = scratch.keep(_beginnings(turns, turns if conversations is None else conversations), "beginnings")
    nodes = rows.groupBy("depth", "k1", "k2").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max_by("conv", F.xxhash64("conv")).alias("label"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("bytes").alias("bytes"))
    nodes = scratch.keep(_with_parents(scratch.keep(nodes, "nodes")), "linked")
    children = nodes.where("depth > 0").groupBy(F.col("parent_label").alias("label"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["label", "depth"], "left").join(_ends(rows, id_range), ["k1", "k2"], "left").select(
        "label", "depth", "conv_id", "parent_conv_id", "parent_label", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("own"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    nodes = scratch.keep(nodes, "tree")
    below = Window.partitionBy("label").orderBy(F.desc("depth"))
    total = lambda own, more: F.sum(own + F.coalesce(more, F.lit(0))).over(below)
    added = contract(nodes, scratch)
    return nodes.join(added, ["label", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"),
        total(F.when(F.col("n_children") == 0, 1).otherwise(0), F.col("leaves")).alias("n_leaves"),
        total(F.col("own"), F.col("saved")).alias("saved_tokens"), "ends_sha256")
