"""Dense, repeatable integer keys in landing order.

Landing order is (file, row index inside the file). Positions are computed without a
global sort: rows are counted per file, the per-file counts (one row per file) give each
file's starting offset, and every row adds its own index to its file's offset. The work
stays distributed and the result is the same on every rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.operators.relational import maybe_broadcast
from mobilake.sources import committed

FILE_OFFSETS = "file STRING, before BIGINT, n BIGINT"


def landing_positions(df: DataFrame, start: int = 0, file_col: str = "_file", row_col: str = "_row",
                      out: str = "position") -> DataFrame:
    """Adds ``out`` = ``start`` + 1-based landing position of the row."""
    counts = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        file_col,
        (F.sum("_n").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select(file_col, F.coalesce("_off", F.lit(0)).alias("_off"))
    return (
        df.join(maybe_broadcast(offsets, 512), file_col)
        .withColumn(out, (F.lit(start) + F.col("_off") + F.col(row_col) + 1).cast("long"))
        .drop("_off")
    )


def registered_positions(df: DataFrame, register: str, file_col: str = "_file", row_col: str = "_row",
                         out: str = "position") -> DataFrame:
    """Adds ``out``, a 1-based number that a row keeps whatever lands later, under whatever name.

    The table ``register`` notes once for each file how many rows were numbered before it. Files that it
    lacks follow after all others, in the order of their names.
    """
    spark = df.sparkSession
    known = committed.read_batches(spark, register, FILE_OFFSETS)
    fresh = df.groupBy(F.col(file_col).alias("file")).agg(F.count(F.lit(1)).alias("n")).join(
        maybe_broadcast(known, 512), "file", "left_anti")
    if not fresh.isEmpty():
        start = known.agg(F.max(F.col("before") + F.col("n"))).first()[0] or 0
        earlier = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
        committed.append_batch(fresh.select("file", (F.lit(start) + F.coalesce(earlier, F.lit(0))).alias("before"), "n"),
                               register, FILE_OFFSETS, note="register")
        known = committed.read_batches(spark, register, FILE_OFFSETS)
    offsets = maybe_broadcast(known.select(F.col("file").alias(file_col), "before"), 512)
    return df.join(offsets, file_col).withColumn(out, (F.col("before") + F.col(row_col) + 1).cast("long")).drop("before")
