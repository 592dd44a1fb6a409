"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives each an integer
name; equal blocks, and only those, share one. Neighbouring names are then paired and the
distinct pairs named in the same way, until one name is left per document. Two documents of
the same number of blocks have the same last name exactly if their texts are equal: hashes
only route the data and never decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.llm.groups import join_groups
from mobilake.sources.scratch import Scratch

BLOCK_BYTES = 16384
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def two_hashes(block: Column) -> Column:
    """Where a block is looked up; blocks that share it are told apart by their content."""
    return F.struct(F.xxhash64(block).alias("h1"), F.xxhash64(F.lit(1), block).alias("h2"))


def _named(distinct: DataFrame, *cols: str) -> DataFrame:
    """Integer names in the order of the values within each partition."""
    return distinct.sortWithinPartitions(*cols).withColumn("name", F.monotonically_increasing_id())


def name_texts(docs: DataFrame, id_col: str, text_col: str, scratch: Scratch, block_bytes: int = BLOCK_BYTES,
               route: Callable[[Column], Column] = two_hashes) -> DataFrame:
    """(doc_id, text_sha256, blocks, name, copies): equal (blocks, name) means equal normalised text.

    Rows that agree in id and text become one row with their number in ``copies``.
    """
    text = F.translate(F.coalesce(text_col, F.lit("")), UPPER, LOWER)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("bytes"))
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1),
                      lambda i: F.substring(F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))
    blocks = texts.select("doc_id", "text_sha256", count.alias("blocks"), F.posexplode(cut).alias("at", "block"))
    blocks = blocks.withColumn("route", route(F.col("block")))

    names = _named(blocks.select("route", "block").distinct(), "block")
    # the content is only needed again where two blocks share a route
    alone = scratch.keep(names.groupBy("route").agg(
        F.count("*").alias("n"), F.min("name").alias("name")), "block-names")
    if alone.where("n > 1").isEmpty():
        named = blocks.drop("block").join(alone.drop("n"), "route").drop("route")
    else:
        exact = scratch.keep(names, "blocks")
        named = blocks.join(exact, ["route", "block"]).drop("route", "block")

    level = scratch.keep(named.groupBy("doc_id", "text_sha256", "blocks", "at", "name").agg(
        F.count("*").alias("copies")), "level0", docs.count() + alone.count())
    done, longest, n = level.where("blocks = 1"), level.agg(F.max("blocks")).first()[0] or 1, 0
    level = level.where("blocks > 1")
    while 1 << n < longest:
        half = level.groupBy("doc_id", "text_sha256", "blocks", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            F.max("copies").alias("copies"))
        n += 1
        half = scratch.keep(half, f"pairs{n}")
        pairs = scratch.keep(_named(half.select("left", "right").distinct(), "left", "right"), f"names{n}")
        level = half.join(pairs, ["left", "right"]).drop("left", "right")
        level = level if 1 << n >= longest else scratch.keep(level, f"level{n}")
    return done.unionByName(level).drop("at") if longest > 1 else done.drop("at")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES, route: Callable[[Column], Column] = two_hashes) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the row with the largest doc_id stays; rows that repeat it are all marked kept but
    for ``copies``, which numbers them from 1. Null ids rank lowest.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    named = scratch.keep(name_texts(docs, id_col, text_col, scratch, block_bytes, route), "identities")
    groups = named.groupBy("blocks", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    rows = join_groups(named, scratch.keep(groups, "groups", named.count()), ["blocks", "name"], "group_size").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
