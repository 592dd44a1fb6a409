"""Keeping loaded warehouse days right while records still land.

A daily run loads the day before it and corrects all earlier days by what landed since the run
before. The facts are counts and sums, so nothing is counted anew: the lake is divided by the run that
takes a record in, each run aggregates its own part to small hourly sums and stores these, and a
day's facts are the total of all stored sums. Whatever the landing order, they end up equal to a
full recount. Every change of a number that was already loaded is logged.

Sums, facts and log of a run replace those of an earlier attempt, and what a run finds before it
comes from earlier runs only, so a run that stopped or is repeated changes nothing twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobilake import config, schemas
from mobilake.functions.temporal import instant_to_local
from mobilake.plans import loads, warehouse
from mobilake.sources import committed

ARRIVALS = {"arrived_vehicles": schemas.LAKE_FREE_FLOAT_LOC, "arrived_station_status": schemas.LAKE_STATION_STATUS}
SUMS_TABLE, CHANGES_TABLE = "hourly_sums", "fact_changes"
GROUP = ["provider_id", "nearest_hour", "qnr"]
HOURLY_SUMS = "source STRING, provider_id STRING, nearest_hour TIMESTAMP_NTZ, qnr INT, n BIGINT"
FACT_CHANGES = "provider_id STRING, nearest_hour TIMESTAMP_NTZ, qnr INT, before BIGINT, after BIGINT"


def taken_in_by(received_at: str, load_minutes: int, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> F.Column:
    """Date of the first run, ``load_minutes`` after a local midnight, before which a record had landed."""
    return F.date_add(F.to_date(F.timestamp_add("MINUTE", F.lit(-load_minutes), instant_to_local(received_at, offset_hours))), 1)


def store_arrivals(vehicles: DataFrame, status: DataFrame, lake_dir: str, load_minutes: int) -> tuple[dt.date, dt.date] | None:
    """Writes lake rows, which carry ``received_at``, by the run that takes them in; returns the first and last run.

    Runs that get rows are replaced, others are left alone.
    """
    spark, tables, version = vehicles.sparkSession, [os.path.join(lake_dir, name) for name in ARRIVALS], committed.new_version()
    for table, ddl, rows in zip(tables, ARRIVALS.values(), (vehicles, status)):
        committed.store_days(rows.withColumn("load_date", taken_in_by("received_at", load_minutes)), table, ddl, version)
    runs = [committed.stored_days(spark, table, version) for table in tables]
    found = [d for d in runs[0].unionAll(runs[1]).agg(F.min("load_date"), F.max("load_date")).first() if d is not None]
    if not found:
        return None
    days = loads.day_range(*found)
    for table in tables:
        committed.commit(spark, table, [(d.isoformat(), version) for d in days], "arrivals")
    return found[0], found[1]


def hourly_sums(vehicles: DataFrame, status: DataFrame, stations: DataFrame) -> DataFrame:
    """What the records of each run (``load_date``) add to the numbers of the fact, per provider, hour and quarter."""
    run = ["load_date"]
    free = warehouse.free_float_hourly_count(vehicles, None, run).withColumnRenamed("count", "n")
    docked = warehouse.station_zone_rollup(warehouse.station_hourly_sum(status, None, run), stations, run).withColumnRenamed("sum", "n")
    return free.withColumn("source", F.lit("free")).unionByName(docked.withColumn("source", F.lit("docked")))


def changes(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Numbers of loaded days that differ from those at the run before; ``stored`` holds the sums of earlier runs."""
    per_run = new.groupBy("load_date", *GROUP).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("change"))
    earlier = stored.groupBy(*GROUP).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("change")).withColumn("load_date", F.lit(None).cast("date"))
    total = F.sum("change").over(Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("load_date")))
    moved = per_run.unionByName(earlier).withColumn("after", total)
    loaded = F.to_date("nearest_hour") < F.date_sub("load_date", 1)
    return moved.where(loaded & (F.col("change") != 0)).withColumn("before", F.col("after") - F.col("change")).drop("change")


def apply_runs(spark: SparkSession, lake_dir: str, warehouse_dir: str, runs: list[dt.date], stations: DataFrame,
               providers: DataFrame, weather: DataFrame) -> DataFrame:
    """Makes the daily runs ``runs``, at once or one by one, and returns the changes they log.

    Reads only the records that these runs take in. ``stations`` is the station lookup, ``providers`` the
    provider dimension, ``weather`` the readings with conditions and the ids stored in the lake. Days whose
    numbers or whose first load these runs bring are stored anew, with their weather and time rows.
    """
    sums, log = os.path.join(warehouse_dir, SUMS_TABLE), os.path.join(warehouse_dir, CHANGES_TABLE)
    vehicles, status = (committed.read_days(spark, os.path.join(lake_dir, name), ddl, runs) for name, ddl in ARRIVALS.items())
    committed.write_days(hourly_sums(vehicles, status, stations), sums, HOURLY_SUMS, runs, "run")
    new = committed.read_days(spark, sums, HOURLY_SUMS, runs)
    touched = [r[0] for r in new.select(F.to_date("nearest_hour")).distinct().collect() if r[0] is not None]
    known = committed.read_days(spark, sums, HOURLY_SUMS).where(F.col("load_date") <= F.lit(runs[-1]))
    earlier = known.where((F.col("load_date") < F.lit(runs[0])) & F.to_date("nearest_hour").isin(touched))
    committed.write_days(changes(new, earlier), log, FACT_CHANGES, runs, "run")
    days = sorted(d for d in {*touched, *(r - dt.timedelta(days=1) for r in runs)} if d < runs[-1])
    store_facts(known, providers, weather, warehouse_dir, days)
    return committed.read_days(spark, log, FACT_CHANGES, runs).select(F.col("load_date").alias("run_date"), *GROUP, "before", "after")


def store_facts(sums: DataFrame, providers: DataFrame, weather: DataFrame, warehouse_dir: str, days: list[dt.date]) -> None:
    """Commits fact, weather and time rows of ``days``, the numbers being the totals of the stored sums."""
    on_days = F.to_date("nearest_hour").isin(days)
    totals = sums.where(on_days).groupBy("source", *GROUP).agg(F.sum("n").alias("n"))
    readings = weather.where(on_days).withColumn("load_date", F.to_date("nearest_hour"))
    free, docked = (totals.where(F.col("source") == s) for s in ("free", "docked"))
    fact = warehouse.fact_rows(free.withColumnRenamed("n", "count"), docked.withColumnRenamed("n", "sum"), providers, readings)
    loads.write_warehouse_days(fact.withColumn("load_date", F.to_date("nearest_hour")), readings,
                               readings.select(*warehouse.calendar_columns("nearest_hour"), "load_date"), warehouse_dir, days, "corrected")
