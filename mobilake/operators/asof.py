"""Joining records to the version of a slowly changing lookup that was in force at their time.

Provider lists and station information arrive as periodic snapshots. A record is matched
against the latest snapshot taken at or before it, or the earliest snapshot if it predates
them all. Each snapshot is valid over ``[its time, next snapshot's time)``; intervals are cut
into fixed time buckets so the match is an equi-join on ``(keys, bucket)`` plus a range
filter, which Spark runs as a broadcast hash join when the lookup is small and as a
sort-merge join otherwise. No record is ever compared with every snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.config import BROADCAST_LIMIT_BYTES
from mobilake.operators.relational import maybe_broadcast

DAY_SECONDS = 86400


def version_timeline(versions: DataFrame, version_time: str) -> DataFrame:
    """One row per snapshot time with the time the next snapshot took over.

    The timeline holds one row per snapshot (a poll log, a few thousand rows a year), so
    ordering it in one window is cheap whatever the size of the records joined to it.
    """
    times = versions.select(F.col(version_time).alias("_v_from")).where(F.col("_v_from").isNotNull()).distinct()
    return times.withColumn("_v_to", F.lead("_v_from").over(Window.orderBy("_v_from")))


@dataclass(frozen=True)
class Timeline:
    """The validity intervals of a snapshot series, measured once and shared by its joins.

    ``intervals`` holds ``_v_from``, ``_v_to`` and one row per day bucket an interval spans;
    ``lo``/``hi`` are the first and last snapshot times; ``right_rows`` bounds the number of
    rows a lookup over this series can have after bucketing (used for the broadcast check).
    """

    intervals: DataFrame
    lo: int
    hi: int
    right_rows: int
    bucket_seconds: int


def build_timeline(snapshot_times: DataFrame, version_time: str, versions: DataFrame,
                   bucket_seconds: int = DAY_SECONDS) -> Timeline:
    """Measures a snapshot series with a single Spark action.

    ``snapshot_times`` lists every snapshot time (column ``version_time``); ``versions`` is the
    full lookup table, whose row count times the widest interval's bucket count bounds the
    size of any filtered lookup over the series.
    """
    timeline = version_timeline(snapshot_times, version_time)
    b = F.lit(bucket_seconds)
    spans = timeline.select(
        F.lit(0).alias("_kind"), "_v_from",
        (F.floor((F.coalesce("_v_to", F.col("_v_from") + 1) - 1) / b) - F.floor(F.col("_v_from") / b) + 1).alias("_n"),
    )
    counts = versions.select(F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_v_from"), F.lit(1).alias("_n"))
    m = spans.unionByName(counts).agg(
        F.min(F.when(F.col("_kind") == 0, F.col("_v_from"))).alias("lo"),
        F.max(F.when(F.col("_kind") == 0, F.col("_v_from"))).alias("hi"),
        F.max(F.when(F.col("_kind") == 0, F.col("_n"))).alias("width"),
        F.count(F.when(F.col("_kind") == 1, 1)).alias("rows"),
    ).first()
    # With no snapshot at all every lookup is empty and so is every inner join.
    lo, hi = (0, 0) if m is None or m["lo"] is None else (int(m["lo"]), int(m["hi"]))
    intervals = timeline.select(
        "_v_from", F.coalesce("_v_to", F.lit(hi + 1)).alias("_v_to")
    ).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_v_from") / b), F.floor((F.col("_v_to") - 1) / b)))
    )
    rows = int((m["rows"] or 0) * (m["width"] or 1)) if m is not None else 0
    return Timeline(intervals, lo, hi, rows, bucket_seconds)


def join_in_force(
    records: DataFrame,
    record_time: str,
    versions: DataFrame,
    version_time: str,
    keys: Sequence[str],
    bucket_seconds: int = DAY_SECONDS,
    row_bytes: int = 256,
    snapshot_times: DataFrame | None = None,
    timeline: Timeline | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner-joins each record to the rows of the snapshot in force at ``record_time``.

    ``versions`` columns other than the keys must not clash with ``records`` columns.
    Null keys match nothing; a key listed twice in one snapshot yields two rows. When
    ``versions`` is a filtered part of the snapshots, ``snapshot_times`` (one column named
    ``version_time``) must list every snapshot, so a snapshot whose rows were all filtered
    out still takes effect and matches nothing. A ``timeline`` built once with
    :func:`build_timeline` can be shared by several joins over the same series.
    """
    if timeline is None:
        times = versions.select(version_time) if snapshot_times is None else snapshot_times
        timeline = build_timeline(times, version_time, versions, bucket_seconds)
    b = F.lit(timeline.bucket_seconds)
    intervals = timeline.intervals
    right = versions.join(intervals, versions[version_time] == intervals["_v_from"]).drop(version_time)
    if timeline.right_rows * row_bytes <= limit_bytes:
        right = F.broadcast(right)
    eff = F.least(F.greatest(F.col(record_time), F.lit(timeline.lo)), F.lit(timeline.hi))
    left = records.withColumn("_eff", eff).withColumn("_bucket", F.floor(F.col("_eff") / b))
    joined = left.join(right, [*keys, "_bucket"]).where(
        (F.col("_eff") >= F.col("_v_from")) & (F.col("_eff") < F.col("_v_to"))
    )
    return joined.drop("_eff", "_bucket", "_v_from", "_v_to")


def latest_version(versions: DataFrame, version_time: str) -> DataFrame:
    """All rows of the most recent snapshot."""
    latest = versions.agg(F.max(version_time).alias("_latest"))
    return versions.join(F.broadcast(latest), F.col(version_time) == F.col("_latest")).drop("_latest")


def join_in_force_per_key(
    records: DataFrame,
    record_time: str,
    versions: DataFrame,
    version_time: str,
    keys: Sequence[str],
    bucket_seconds: int = DAY_SECONDS,
    how: str = "inner",
    known_col: str | None = None,
    row_bytes: int = 256,
) -> DataFrame:
    """Joins each record to its own key's latest version at or before ``record_time``.

    Unlike :func:`join_in_force`, versions are tracked per key: a record uses the latest row
    of its key taken at or before it, else that key's earliest row. With ``how="left"``
    records of unknown keys are kept with nulls; ``known_col`` names a flag that is true
    when the record's key has any version. The per-key timelines are windowed by key over
    the (small) version table only; the records are never windowed.
    """
    v = versions.where(F.col(version_time).isNotNull()).withColumnRenamed(version_time, "_v_from")
    by_key = Window.partitionBy(*keys)
    times = v.select(*keys, "_v_from").distinct()
    b = F.lit(bucket_seconds)
    intervals = (
        times.withColumn("_v_to", F.lead("_v_from").over(by_key.orderBy("_v_from")))
        .withColumn("_k_hi", F.max("_v_from").over(by_key))
        .select(*keys, "_v_from", F.coalesce("_v_to", F.col("_k_hi") + 1).alias("_v_to"))
        .withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_v_from") / b), F.floor((F.col("_v_to") - 1) / b))))
    )
    right = v.join(intervals, [*keys, "_v_from"])
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                         *[c for c in right.columns if c not in keys])
    bounds = times.groupBy(*keys).agg(F.min("_v_from").alias("_k_lo"), F.max("_v_from").alias("_k_hi"))
    left = records.join(maybe_broadcast(bounds, 96), list(keys), "left")
    left = left.withColumn("_eff", F.least(F.greatest(F.col(record_time), F.col("_k_lo")), F.col("_k_hi")))
    left = left.withColumn("_l_bucket", F.floor(F.col("_eff") / b))
    if known_col is not None:
        left = left.withColumn(known_col, F.when(F.col("_k_lo").isNotNull(), F.lit(True)))
    cond = F.col("_l_bucket") == F.col("_bucket")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    cond = cond & (F.col("_eff") >= F.col("_v_from")) & (F.col("_eff") < F.col("_v_to"))
    joined = left.join(maybe_broadcast(right, row_bytes), cond, how)
    return joined.drop("_eff", "_l_bucket", "_bucket", "_v_from", "_v_to", "_k_lo", "_k_hi",
                       *[f"_r_{k}" for k in keys])
