"""Writing jobs: lake appends, daily warehouse loads, backfills and the station upsert.

All writes go through committed tables (:mod:`mobilake.sources.committed`): a rerun of a
day commits a new version that replaces the old one, a stopped job leaves nothing visible,
and a backfill records each finished day so a restart resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import config, schemas
from mobilake.functions.temporal import instant_to_local, nearest_hour
from mobilake.operators.relational import maybe_broadcast
from mobilake.plans.lake import lake_weather, lake_weather_info, station_loc_rows
from mobilake.sources import committed

FACT_TABLE, WEATHER_TABLE, TIME_TABLE = "fact", "weather", "time"
DAILY_TABLES = {FACT_TABLE: schemas.FACT, WEATHER_TABLE: schemas.DIM_WEATHER, TIME_TABLE: schemas.DIM_TIME}
STATION_STATE_COLUMNS = ["station_id", "name", "provider_id", "lat", "lon", "qname", "qnr"]


def write_warehouse_days(
    fact: DataFrame, weather: DataFrame, time: DataFrame, warehouse_dir: str, days: list[dt.date], note: str = ""
) -> None:
    """Stores new versions of ``days`` of the three daily tables; each input carries ``load_date``.

    One entry in the warehouse's log makes all three visible, so readers never see a day's facts
    without its weather and time rows, wherever a load stops.
    """
    version = committed.new_version()
    for (name, ddl), rows in zip(DAILY_TABLES.items(), (fact, weather, time)):
        committed.store_days(rows, os.path.join(warehouse_dir, name), ddl, version)
    committed.commit(fact.sparkSession, warehouse_dir, [(d.isoformat(), version) for d in days], note)


def read_warehouse(spark: SparkSession, warehouse_dir: str, table: str, days: list[dt.date] | None = None) -> DataFrame:
    return committed.read_days(spark, os.path.join(warehouse_dir, table), DAILY_TABLES[table], days, log=warehouse_dir)


# ---- lake rows by load day ----------------------------------------------------------------------

LANDED_AT = ", landed TIMESTAMP_NTZ"
DAY_LAKE = {"vehicles": schemas.LAKE_FREE_FLOAT_LOC + LANDED_AT, "station_status": schemas.LAKE_STATION_STATUS + LANDED_AT}


def write_lake_days(vehicles: DataFrame, status: DataFrame, lake_dir: str, days: list[dt.date]) -> None:
    """Commits lake rows, which carry ``received_at``, as new versions of their days; other days are left alone."""
    for (name, ddl), rows in zip(DAY_LAKE.items(), (vehicles, status)):
        dated = rows.withColumn("landed", instant_to_local("received_at", config.LOCAL_OFFSET_HOURS)).withColumn(
            "load_date", F.to_date(nearest_hour("last_updated")))
        committed.write_days(dated, os.path.join(lake_dir, name), ddl, days)


def read_lake_days(spark: SparkSession, lake_dir: str, days: list[dt.date],
                   load_minutes: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Lake vehicle and status rows of ``days``; with ``load_minutes`` only those that had landed that long after the day."""
    tables = [committed.read_days(spark, os.path.join(lake_dir, name), ddl, days) for name, ddl in DAY_LAKE.items()]
    if load_minutes is not None:
        load_at = F.timestamp_add("MINUTE", F.lit(load_minutes), F.date_add("load_date", 1).cast("timestamp_ntz"))
        tables = [t.where(F.col("landed") < load_at) for t in tables]
    return tables[0].drop("landed", "load_date"), tables[1].drop("landed", "load_date")


WEATHER_LAKE = {"readings": schemas.LAKE_WEATHER, "conditions": schemas.LAKE_WEATHER_INFO}


def write_lake_weather(weather_docs: DataFrame, lake_dir: str) -> None:
    """Stores the landed readings and conditions; a reading keeps the id of its first time, whatever lands later."""
    rows = lake_weather(weather_docs, register=os.path.join(lake_dir, "weather_files")), lake_weather_info(weather_docs)
    for (name, ddl), table in zip(WEATHER_LAKE.items(), rows):
        committed.append_batch(table, os.path.join(lake_dir, name), ddl, note="load", key="current")


def read_lake_weather(spark: SparkSession, lake_dir: str) -> tuple[DataFrame, DataFrame]:
    """Readings and conditions as :func:`write_lake_weather` stored them."""
    readings, conditions = (committed.read_batches(spark, os.path.join(lake_dir, name), ddl) for name, ddl in WEATHER_LAKE.items())
    return readings, conditions


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill(
    spark: SparkSession,
    build: Callable[[dt.date, dt.date], tuple[DataFrame, DataFrame, DataFrame]],
    warehouse_dir: str,
    first_day: dt.date,
    last_day: dt.date,
    backfill_id: str,
    days_per_job: int = 7,
) -> list[dt.date]:
    """Loads ``first_day..last_day`` in chunks, skipping days this backfill already finished.

    ``build(first, last)`` returns the fact, weather and time rows of those days, each with
    ``load_date``. The warehouse's log notes ``backfill_id`` with the days of each chunk; a restart
    with the same id resumes with the first day that the log lacks, and since every chunk commits
    new day versions, a repeated day replaces rather than doubles. Returns the days loaded by this call.
    """
    done = {r.load_date for r in committed.committed_days(spark, warehouse_dir, note=backfill_id).collect()}
    todo = [d for d in day_range(first_day, last_day) if d not in done]
    chunks: list[list[dt.date]] = []
    for d in todo:
        if chunks and (d - chunks[-1][0]).days < days_per_job and (d - chunks[-1][-1]).days == 1:
            chunks[-1].append(d)
        else:
            chunks.append([d])
    for chunk in chunks:
        fact, weather, time = build(chunk[0], chunk[-1])
        write_warehouse_days(fact, weather, time, warehouse_dir, chunk, backfill_id)
    return todo


def append_lake_rows(rows: DataFrame, table: str, ddl: str = schemas.LAKE_FREE_FLOAT_LOC) -> DataFrame:
    """Appends one batch to a lake table, all or nothing, and returns the appended rows."""
    version = committed.append_batch(rows, table, ddl)
    return committed.read_batches(rows.sparkSession, table, ddl, [version])


# ---- station table upsert ---------------------------------------------------------------------

def station_state(station_info: DataFrame, provider_docs: DataFrame, zone_features: DataFrame) -> DataFrame:
    """The station table after merging every snapshot, computed in one pass.

    One row per listed station: its latest passing row (all null with a null ``row_time`` if
    none passed), ``row_time`` (that row's snapshot) and ``seen_time`` (the latest snapshot
    listing the station at all).
    """
    passing = station_loc_rows(station_info, provider_docs, zone_features).distinct()
    seen = station_info.groupBy("station_id").agg(F.max("last_updated").alias("seen_time"))
    return seen.join(_latest_rows(passing.withColumnRenamed("last_updated", "row_time")), "station_id", "left")


def merge_station_snapshot(
    state: DataFrame | None, snapshot: DataFrame, provider_docs: DataFrame, zone_features: DataFrame
) -> DataFrame:
    """Upserts one station information snapshot into the station table state, by station_id.

    Merging the same snapshot twice changes nothing, and merging snapshots one by one equals
    :func:`station_state` over all of them.
    """
    new_state = station_state(snapshot, provider_docs, zone_features)
    if state is None:
        return new_state
    rows = state.drop("seen_time").unionByName(new_state.drop("seen_time"))
    seen = state.select("station_id", "seen_time").unionByName(new_state.select("station_id", "seen_time"))
    seen = seen.groupBy("station_id").agg(F.max("seen_time").alias("seen_time"))
    return seen.join(_latest_rows(rows), "station_id", "left")


STATION_STATE = schemas.LAKE_STATION_LOC + ", row_time BIGINT, seen_time BIGINT"


def merge_new_snapshots(station_info: DataFrame, provider_docs: DataFrame, zone_features: DataFrame,
                        table: str) -> DataFrame:
    """Merges the snapshots not merged before into the state stored in ``table``; returns the new state.

    The times of merged snapshots are recorded after the state is stored, so a run that stops in
    between merges them again, which changes nothing.
    """
    spark = station_info.sparkSession
    times = f"{table}_snapshots"
    known = committed.read_batches(spark, times, "last_updated BIGINT")
    fresh = station_info.join(maybe_broadcast(known, 16), "last_updated", "left_anti")
    stored = committed.read_batches(spark, table, STATION_STATE)
    if fresh.isEmpty():
        return stored
    version = committed.append_batch(merge_station_snapshot(stored, fresh, provider_docs, zone_features), table,
                                     STATION_STATE, note="merge", key="current")
    committed.append_batch(fresh.select("last_updated").distinct(), times, "last_updated BIGINT", note="merge")
    return committed.read_batches(spark, table, STATION_STATE, [version])


def _latest_rows(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("station_id").agg(
        F.max(F.struct("row_time", *[c for c in STATION_STATE_COLUMNS if c != "station_id"])).alias("_b")
    )
    return best.select("station_id", *[F.col(f"_b.{c}").alias(c) for c in STATION_STATE_COLUMNS[1:]],
                       F.col("_b.row_time").alias("row_time"))


def station_table(state: DataFrame, latest_snapshot: int) -> DataFrame:
    """The lake station table from a state: ``removed`` when the latest snapshot lacks the station."""
    return state.where(F.col("row_time").isNotNull()).select(
        *STATION_STATE_COLUMNS,
        F.coalesce(F.col("seen_time") < F.lit(latest_snapshot), F.lit(True)).alias("removed"),
    )
