"""Hourly availability from streams, each record read once.

The rounded hour of a record is the one-hour window from 30 minutes before to 30 minutes after it. A
record is on time if its event time is at most ``delay`` behind the watermark's source, the latest event
received strictly before it. How late a record is follows from its time of receipt, not from the split
into micro-batches.

Each micro-batch is reduced to sums per window, group and time of receipt. Parts without an on-time
record are dropped; the others are stored as partial sums, and with them the latest event seen so far, so
that the next micro-batch, or the next run, goes on from there. Once the watermark passes the end of a
window no on-time record can change it any more: it is then added up and emitted, once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobilake import schemas
from mobilake.functions.temporal import EPOCH_NTZ, nearest_hour
from mobilake.operators.relational import is_false, is_true
from mobilake.sources import committed


@dataclass(frozen=True)
class HourlyValue:
    """What a stream adds up per rounded hour: ``value`` of the rows that pass ``where``, by ``keys``."""

    keys: str
    name: str
    where: Column
    value: Column

    @property
    def key_names(self) -> list[str]:
        return schemas.column_names(self.keys)

    @property
    def ddl(self) -> str:
        return f"{self.keys}, nearest_hour TIMESTAMP_NTZ, {self.name} BIGINT"


def free_float_counts() -> HourlyValue:
    """Enabled lake vehicle rows per provider, quarter and rounded hour."""
    return HourlyValue("provider_id STRING, qnr INT", "count", is_false("is_disabled"), F.lit(1))


def station_sums() -> HourlyValue:
    """Available vehicles of renting lake station rows per station and rounded hour."""
    return HourlyValue("station_id STRING", "sum", is_true("is_renting"), F.col("number_vehicles_available"))


def _micros(local_ntz: str | Column) -> Column:
    """A zone-less time as a number, the same in every session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(local_ntz) if isinstance(local_ntz, str) else local_ntz)


def _delay_micros(delay: str) -> Column:
    return _micros(F.expr(f"{EPOCH_NTZ} + INTERVAL '{delay}'"))


def received_sums(rows: DataFrame, what: HourlyValue) -> DataFrame:
    """Sums per window, group and time of receipt, with the latest event (``_event``) among their rows."""
    return rows.where(what.where).groupBy(*what.key_names, nearest_hour("last_updated").alias("nearest_hour"), "received_at").agg(
        F.sum(what.value).cast("long").alias(what.name), F.max(_micros("last_updated")).alias("_event"))


def on_time(sums: DataFrame, delay: str, seen: int | None = None) -> DataFrame:
    """The rows of :func:`received_sums` with an on-time record; ``seen`` is the latest event of earlier micro-batches.

    The running maximum is taken within each hour of receipt and carried on from hour to hour,
    so only one row per hour meets in one task.
    """
    received = sums.groupBy("received_at").agg(F.max("_event").alias("_high")).withColumn("_hour", F.date_trunc("hour", "received_at"))
    earlier = lambda window: F.max("_high").over(window.rowsBetween(Window.unboundedPreceding, -1))
    hours = received.groupBy("_hour").agg(F.max("_high").alias("_high")).select("_hour", earlier(Window.orderBy("_hour")).alias("_carried"))
    marks = received.withColumn("_inside", earlier(Window.partitionBy("_hour").orderBy("received_at"))).join(hours, "_hour").select(
        "received_at", F.greatest("_carried", "_inside", F.lit(seen).cast("long")).alias("_mark"))
    recent = F.col("_mark").isNull() | (F.col("_event") >= F.col("_mark") - _delay_micros(delay))
    return sums.join(marks, "received_at").where(recent)


def _totals(parts: DataFrame, what: HourlyValue) -> DataFrame:
    return parts.groupBy(*what.key_names, "nearest_hour").agg(F.sum(what.name).alias(what.name))


def run_windows(spark: SparkSession, rows: DataFrame, what: HourlyValue, out_dir: str, checkpoint: str, delay: str = "2 hours") -> DataFrame:
    """Adds up a stream of lake rows, which carry ``received_at``, until the landed input is consumed.

    Returns every window so far: the emitted ones and, as they stand, those still open. Called again with
    the same folders it goes on with what has landed since. ``<out_dir>/closed`` holds the emitted ones alone.
    """
    parts, closed, received = (os.path.join(out_dir, name) for name in ("parts", "closed", "received"))
    end = _micros("nearest_hour") + 1_800_000_000 + _delay_micros(delay)
    batch_key = lambda number: f"batch-{number:012d}"

    def latest_event(before_key: str | None = None) -> int | None:
        log = committed.commits(spark, parts)
        log = log if before_key is None else log.where(F.col("key") < before_key)
        return log.agg(F.max(F.expr("try_cast(note AS BIGINT)"))).first()[0]

    def write(batch: DataFrame, number: int) -> None:
        key, ddl = batch_key(number), f"{what.ddl}, received_at TIMESTAMP, _event BIGINT"
        version = committed.append_batch(received_sums(batch, what), received, ddl, note="stream", key=key)
        sums, seen = committed.read_batches(spark, received, ddl, [version]), latest_event(key)
        now = max((e for e in (seen, sums.agg(F.max("_event")).first()[0]) if e is not None), default=None)
        committed.append_batch(_totals(on_time(sums, delay, seen), what), parts, what.ddl, note=str(now), key=key)
        passed = (end <= F.lit(now)) & (F.lit(True) if seen is None else end > F.lit(seen))
        stored = committed.read_batches(spark, parts, what.ddl, before_key=batch_key(number + 1))
        committed.append_batch(_totals(stored.where(passed), what), closed, what.ddl, note="stream", key=key)

    rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    still_open = committed.read_batches(spark, parts, what.ddl).where(F.coalesce(end > F.lit(latest_event()).cast("long"), F.lit(True)))
    return committed.read_batches(spark, closed, what.ddl).unionByName(_totals(still_open, what))
