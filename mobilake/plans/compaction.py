"""Merging the small files that frequent appends leave in a table divided by day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.sources import committed


def files_by_day(spark: SparkSession, table: str) -> DataFrame:
    """(load_date, n_rows, n_files, n_bytes) of the rows that readers see."""
    files = committed.live_files(spark, table).groupBy("load_date", "file").agg(F.count("*").alias("rows"), F.max("size").alias("size"))
    return files.groupBy("load_date").agg(F.sum("rows").alias("n_rows"), F.count("*").alias("n_files"), F.sum("size").alias("n_bytes"))


def compact_days(spark: SparkSession, table: str, ddl: str, target_mb: int = 128) -> DataFrame:
    """Rewrites each day that has more files than its size calls for; returns (day, n_rows, files_before, files_after).

    The merged files replace the small ones in one commit, so readers see every row once at any time, a
    stopped job leaves the table as it was, and a second run finds nothing to do. The old files stay for
    readers that still use them.
    """
    target = target_mb << 20
    before = {r["load_date"]: r for r in files_by_day(spark, table).collect()}  # one row a day
    crowded = {d: max(1, math.floor(0.8 * r["n_bytes"] / target)) for d, r in before.items()
               if r["n_files"] > 1 + r["n_bytes"] // target}
    if crowded:
        days = sorted(crowded)
        parts = spark.createDataFrame(list(crowded.items()), "load_date DATE, parts INT")
        rows = committed.read_days(spark, table, ddl, days).join(F.broadcast(parts), "load_date")
        part = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in ("load_date", "parts")]), "parts")
        version = committed.new_version()
        committed.store_days(rows.withColumn("part", part).repartition(sum(crowded.values()), "load_date", "part"), table, ddl, version, gather=False)
        committed.commit(spark, table, [(d.isoformat(), version) for d in days], "compaction")
    after = files_by_day(spark, table).select("load_date", F.col("n_files").alias("files_after"))
    counts = spark.createDataFrame([(d, r["n_rows"], r["n_files"]) for d, r in before.items()],
                                   "load_date DATE, n_rows BIGINT, files_before BIGINT")
    return counts.join(after, "load_date").select(F.col("load_date").alias("day"), "n_rows", "files_before", "files_after")
