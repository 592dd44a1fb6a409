"""Connected components of a large graph, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.sources.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node near it."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(low.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node that has a smaller one in its component.

    ``edges`` has two columns of node numbers; root is the smallest reachable node. Rounds
    alternate two star contractions until nothing changes, which takes about as many rounds
    as the logarithm of the longest chain. Only a count and a checksum reach the driver.
    """
    a, b = edges.columns
    state = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before, n, rows = None, 0, None
    while True:
        name = f"stars{n}"
        state = scratch.keep(state if n == 0 else _small_star(_large_star(state)), name, rows)
        if n > 1:
            scratch.drop(f"stars{n - 1}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, n, rows = now, n + 1, 2 * now[0]
