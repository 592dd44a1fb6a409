"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a target number of words. Among all rates per document that meet
the targets, entropy balancing picks those that stay closest to one copy each: document i of
source s gets the rate ``min(limit, exp(lambda_s * size_i / mean_s))``. The lambdas
solve the convex dual problem, whose gradient is each source's surplus of words. Newton steps
find them, with bisection wherever a step would leave the bracket; each round is one
aggregation over the sizes of all sources. The rates are then rounded into whole copies.

A rate depends only on a document's source and size. The rounds therefore run over the number
of documents per source and size, and the rounding gives each size its copies in turn and
carries what is left to the next, smaller size. ``n`` different sizes need at least ``n * n / 2``
words, so a source's list of sizes stays small even if the source is most of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobilake.sources.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
LIMIT = 3
#: Ranges of hashes in which the documents of one source and size are counted and ranked.
RANGES = 256
TOLERANCE = 1e-4
ROUNDS = 60
#: A tilt at which every document with words has reached its limit.
FULL = 1e9


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """(source, source_size, target) from (source, source_size), weights repeating in source order.

    The targets share the words of all sources by weight. None exceeds ``limit`` times its
    source's size; what is cut off is shared again among the others by weight. This is the
    same as one common factor per unit of weight, found by ordering the sources by the factor
    at which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    wheel = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(wheel, (F.row_number().over(order) - 1) % len(weights)))
    weighed = weighed.withColumn("full_at", limit * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total, everyone = F.sum("source_size").over(Window.partitionBy()), F.sum("weight").over(Window.partitionBy())
    taken = limit * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = everyone - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    factor = F.when((total - taken) / open_weight < F.col("full_at"), (total - taken) / open_weight)
    found = weighed.withColumn("factor", factor).withColumn("factor", F.max("factor").over(Window.partitionBy()))
    target = F.least(F.col("weight") * F.coalesce("factor", "full_at"), (limit * F.col("source_size")).cast("double"))
    return found.select("source", "source_size", target.alias("target"))


def _rate(limit: int):
    return F.least(F.lit(float(limit)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))


def balance(sizes: DataFrame, goals: DataFrame, limit: int, scratch: Scratch) -> DataFrame:
    """(source, mean, tilt): the dual solution, from (source, size, docs) and the goals."""
    means = sizes.where("size > 0").groupBy(F.col("source").alias("of")).agg(
        (F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    share = F.col("target") / F.col("source_size")
    full = share >= limit * (1 - 1e-12)
    state = goals.join(means, F.equal_null("source", "of")).select(
        "source", "target", "mean", F.when(full, FULL).otherwise(F.log(share)).alias("tilt"),
        F.lit(-FULL).alias("low"), F.lit(FULL).alias("high"), full.alias("met"))
    for n in range(ROUNDS):
        state = scratch.keep(state, f"dual{n}")
        if state.where("not met").isEmpty():
            break
        words, rate = F.col("docs") * F.col("size"), _rate(limit)
        slope = F.when(rate < limit, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = sizes.withColumnRenamed("source", "s").join(state, F.equal_null("source", "s")).groupBy(
            F.col("source").alias("of")).agg(F.sum(words * rate).alias("got"), F.sum(slope).alias("slope"))
        surplus = F.col("got") - F.col("target")
        step = F.col("tilt") - surplus / F.nullif("slope", F.lit(0.0))
        state = state.join(sums, F.equal_null("source", "of")).withColumns({
            "low": F.when(surplus < 0, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(surplus > 0, F.col("tilt")).otherwise(F.col("high")),
            "step": step,
            "met": F.col("met") | (F.abs(surplus) <= TOLERANCE * F.col("target")),
        }).withColumn("tilt", F.when(F.col("met"), F.col("tilt")).when(
            (F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"),
        ).otherwise((F.col("low") + F.col("high")) / 2)).select(*state.columns)
    return state.select("source", "mean", "tilt")


def _round(limit: int):
    def run(rows: pa.Table) -> pa.Table:
        """Whole copies for each size, the largest first; each size makes up for those before it."""
        rows = rows.sort_by([("size", "descending")])
        size, docs, rate = (rows.column(c).to_numpy() for c in ("size", "docs", "rate"))
        copies, owed = np.zeros(len(size), np.int64), 0.0
        for i in range(len(size)):
            owed += size[i] * docs[i] * rate[i]
            copies[i] = min(limit * docs[i], max(0, int(owed / size[i] + 0.5))) if size[i] else 0
            owed -= copies[i] * size[i]
        return pa.table({"source": rows.column("source"), "size": size, "each": copies // docs, "extra": copies % docs})

    return run


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: int = LIMIT, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, copies and taken.

    size counts the words of the text (null: 0), taken is copies times size. No document gets
    more than ``limit`` copies. Null is a source of its own, the last one. Within a source and
    size, the documents with the lowest hashes of their id get one copy more, so reruns agree.
    Documents without words get no copies, and a source without words has target 0.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    measured = scratch.keep(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("lot", F.xxhash64("doc_id")).withColumn("range", F.pmod(F.shiftright("lot", 40), F.lit(RANGES))), "sizes")
    ranges = scratch.keep(measured.groupBy("source", "size", "range").agg(F.count("*").alias("docs")), "ranges", measured.count())
    sizes = scratch.keep(ranges.groupBy("source", "size").agg(F.sum("docs").alias("docs")), "histogram", ranges.count())
    goals = scratch.keep(targets(
        sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, limit), "targets")
    dual = balance(sizes, goals, limit, scratch)
    rated = sizes.join(dual, F.equal_null(sizes["source"], dual["source"])).select(
        sizes["source"], "size", "docs", _rate(limit).alias("rate"))
    copies = rated.groupBy("source").applyInArrow(
        _round(limit), "source string, size bigint, each bigint, extra bigint")

    # a document's rank by hash within its source and size: documents in lower ranges plus rank in its own
    lower = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = ranges.withColumn("before", F.coalesce(F.sum("docs").over(lower), F.lit(0))).join(
        copies.select(F.col("source").alias("s"), F.col("size").alias("z"), "each", "extra"),
        F.equal_null("source", "s") & (F.col("size") == F.col("z")), "left").join(
        goals.withColumnRenamed("source", "g"), F.equal_null("source", "g")).select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("range").alias("r"), "before",
        F.coalesce("each", F.lit(0)).alias("each"), F.coalesce("extra", F.lit(0)).alias("extra"), "source_size", "target")
    own = F.row_number().over(Window.partitionBy("source", "size", "range").orderBy("lot", "doc_id"))
    ranked = measured.withColumn("rank", own).join(
        plan, F.equal_null("source", "s") & (F.col("size") == F.col("z")) & (F.col("range") == F.col("r")))
    number = F.col("each") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return ranked.select("doc_id", "source", "size", "source_size", "target", number.alias("copies"),
                         (number * F.col("size")).alias("taken"))
