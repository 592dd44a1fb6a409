"""Records that land late reach the facts, ids stay, and a day's tables change together. All records are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import compare
from landed import epoch, provider, station, vehicle, weather, write_landed
from mobilake import jobs
from mobilake.operators.serial import registered_positions
from mobilake.plans import corrections, loads, warehouse
from mobilake.sources import committed

DAYS = range(15, 19)


@pytest.fixture(scope="module")
def late_records(spark, tmp_path_factory) -> str:
    """Four days of records, some of which land up to three days late."""
    t0, vehicles, pages = epoch(2024, 1, 14), [], []
    for day in DAYS:
        for hour in (0, 7, 12, 22):
            seen = epoch(2024, 1, day, hour, 10)
            for n, late_hours in enumerate((0, 1, 26, 70)):
                vehicles.append(vehicle(seen, f"v{n}", "lumo-escooter", disabled=n == 1 and hour == 7, received=seen + 60 + late_hours * 3600))
            for n, late_hours in enumerate((0, 30)):
                at = dt.datetime.fromtimestamp(seen + 90 + late_hours * 3600, dt.timezone.utc)
                pages.append((len(pages), seen, at, 60, {"stations": [station("bikes:1", "bikes", count=day + n - 16)]}))
    listed = [provider("lumo-escooter", "Lumo", "E-Scooter"), provider("bikes", "Bikes", "Bike"), provider("bikes", "Bikes & Co", "Bike")]
    return write_landed(
        spark, str(tmp_path_factory.mktemp("late")), providers=[(1, t0, {"providers": listed})], vehicles=vehicles, pages=pages,
        stations=[("bikes:1", t0, "A", 47.377, 8.536, "bikes", 20, None)],
        readings=[weather(epoch(2024, 1, d, h)) for d in DAYS for h in (0, 7, 12, 12, 22)])


def _facts(spark, warehouse_dir):
    return compare.spark_rows(loads.read_warehouse(spark, warehouse_dir, loads.FACT_TABLE).drop("load_date"))


def _runs(spark, data_dir, lake_dir, warehouse_dir, runs):
    lk = jobs.Lake(spark, data_dir)
    return corrections.apply_runs(
        spark, lake_dir, warehouse_dir, runs, warehouse.station_lookup(lk.station_loc(), lk.providers()),
        warehouse.dim_provider(lk.providers()), warehouse.weather_of_day(*loads.read_lake_weather(spark, lake_dir), None))


def test_corrected_facts_equal_a_full_recount(spark, late_records, scratch):
    found = compare.spark_rows(jobs.late_fact_corrections(spark, late_records, lake_dir=f"{scratch}/lake", warehouse_dir=f"{scratch}/wh"))
    assert _facts(spark, f"{scratch}/wh") == compare.spark_rows(jobs.fact_availability_all_days(spark, late_records))
    again = jobs.late_fact_corrections(spark, late_records, lake_dir=f"{scratch}/lake", warehouse_dir=f"{scratch}/wh")
    assert compare.spark_rows(again) == found and len(found) > 10
    assert _facts(spark, f"{scratch}/wh") == compare.spark_rows(jobs.fact_availability_all_days(spark, late_records))


def test_runs_one_by_one_read_only_what_landed_since_the_last(spark, late_records, scratch):
    """Each run gets a lake that holds nothing but its own arrivals."""
    whole = f"{scratch}/whole"
    at_once = jobs.late_fact_corrections(spark, late_records, lake_dir=whole, warehouse_dir=f"{scratch}/wh1")
    days = sorted({dt.date.fromisoformat(r["key"]) for t in corrections.ARRIVALS for r in committed.commits(spark, f"{whole}/{t}").collect()})
    runs, changes = loads.day_range(days[0], days[-1] + dt.timedelta(days=1)), None
    for run in runs:
        alone = f"{scratch}/{run}"
        loads.write_lake_weather(jobs.Lake(spark, late_records).landed.weather_docs, alone)
        for name, ddl in corrections.ARRIVALS.items():
            committed.write_days(committed.read_days(spark, f"{whole}/{name}", ddl, [run]), f"{alone}/{name}", ddl, [run])
        logged = compare.spark_rows(_runs(spark, late_records, alone, f"{scratch}/wh2", [run]))
        changes = logged if changes is None else changes + logged
    assert changes == compare.spark_rows(at_once)
    assert _facts(spark, f"{scratch}/wh2") == _facts(spark, f"{scratch}/wh1")


def test_a_load_that_stops_between_tables_changes_none_of_them(spark, late_records, scratch, monkeypatch):
    jobs.load_warehouse_day(spark, late_records, "2024-01-17", warehouse_dir=scratch)
    read = lambda: [compare.spark_rows(loads.read_warehouse(spark, scratch, t)) for t in loads.DAILY_TABLES]
    before, store, calls = read(), committed.store_days, []

    def stopping(*args, **options):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        store(*args, **options)

    day = dt.date(2024, 1, 16)
    none = [loads.read_warehouse(spark, scratch, t).where("false") for t in loads.DAILY_TABLES]
    monkeypatch.setattr(committed, "store_days", stopping)
    with pytest.raises(RuntimeError):
        loads.write_warehouse_days(*none, scratch, [day])
    assert read() == before and all(before)
    loads.write_warehouse_days(*none, scratch, [day])
    assert read() == [{}, {}, {}]


def test_ids_stay_when_files_land_out_of_name_order(spark, scratch):
    rows = lambda files: spark.createDataFrame([(f, n, f"{f}{n}") for f, count in files.items() for n in range(count)],
                                               "_file STRING, _row BIGINT, name STRING")
    ids = lambda files: {r["name"]: r["position"] for r in registered_positions(rows(files), f"{scratch}/register").collect()}
    first = ids({"m": 2, "p": 3})
    assert first == {"m0": 1, "m1": 2, "p0": 3, "p1": 4, "p2": 5}
    later = ids({"a": 1, "m": 2, "n": 1, "p": 3})
    assert later == first | {"a0": 6, "n0": 7}
    assert ids({"n": 1, "z": 1}) == {"n0": 7, "z0": 8}


def test_files_follow_the_size_of_days_not_the_number_of_tasks(spark, scratch):
    rows = spark.range(4000).repartition(16).select(
        F.col("id").alias("a"), F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 5).cast("int")).alias("load_date"))
    committed.write_days(rows, scratch, "a BIGINT", [dt.date(2024, 1, d) for d in range(1, 6)])
    assert committed.live_files(spark, scratch).select("load_date", "file").distinct().count() == 5
    assert committed.read_days(spark, scratch, "a BIGINT").count() == 4000
