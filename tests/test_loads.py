"""Warehouse loads, backfill restarts, lake appends and the station upsert."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import compare
from landed import epoch, provider, station, vehicle, weather, write_landed
from mobilake import jobs, schemas
from mobilake.plans import loads
from mobilake.sources import committed


def _bag(df):
    return compare.spark_rows(df)


def test_day_load_rerun_replaces_the_day(spark, sample, scratch):
    run = jobs.default_run_date(spark, sample)
    expected = _bag(jobs.fact_availability(spark, sample, run).withColumn("load_date", F.lit(run - dt.timedelta(days=1))))
    once = _bag(jobs.load_warehouse_day(spark, sample, run, warehouse_dir=scratch))
    twice = _bag(jobs.load_warehouse_day(spark, sample, run, warehouse_dir=scratch))
    assert once == expected and twice == expected
    day = run - dt.timedelta(days=1)
    weather = _bag(loads.read_warehouse(spark, scratch, loads.WEATHER_TABLE, [day]).drop("load_date"))
    assert weather == _bag(jobs.dim_weather(spark, sample, run))
    time = _bag(loads.read_warehouse(spark, scratch, loads.TIME_TABLE, [day]).drop("load_date"))
    assert time == _bag(jobs.dim_time(spark, sample, run))


def test_reloading_a_day_without_facts_empties_it(spark, scratch):
    t0 = epoch(2024, 1, 14)
    common = dict(
        providers=[(1, t0, {"providers": [provider("lumo-escooter", "Lumo", "E-Scooter")]})],
        vehicles=[vehicle(epoch(2024, 1, 15, 10, 10), "v1", "lumo-escooter")],
    )
    full = write_landed(spark, os.path.join(scratch, "full"), readings=[weather(epoch(2024, 1, 15, 9, 55))], **common)
    gap = write_landed(spark, os.path.join(scratch, "gap"), readings=[weather(epoch(2024, 1, 15, 20, 0))], **common)
    wh = os.path.join(scratch, "wh")
    assert jobs.load_warehouse_day(spark, full, "2024-01-16", warehouse_dir=wh).count() == 1
    assert jobs.load_warehouse_day(spark, gap, "2024-01-16", warehouse_dir=wh).count() == 0
    assert loads.read_warehouse(spark, wh, loads.FACT_TABLE).count() == 0


def test_backfill_resumes_after_a_stop_without_duplicates(spark, sample, scratch):
    lo, _ = jobs._days_in_data(spark, sample)
    first, last = lo + dt.timedelta(days=3), lo + dt.timedelta(days=5)
    calls = []

    def failing(a, b):
        calls.append(a)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return jobs._warehouse_rows(spark, sample, a, b)

    with pytest.raises(RuntimeError):
        loads.backfill(spark, failing, scratch, first, last, "bf", days_per_job=1)
    resumed = loads.backfill(spark, lambda a, b: jobs._warehouse_rows(spark, sample, a, b), scratch, first, last, "bf", 1)
    assert resumed == [first + dt.timedelta(days=1), last]
    again = loads.backfill(spark, lambda a, b: jobs._warehouse_rows(spark, sample, a, b), scratch, first, last, "bf", 1)
    assert again == []
    stored = _bag(loads.read_warehouse(spark, scratch, loads.FACT_TABLE))
    days = loads.day_range(first, last)
    expected = _bag(
        jobs.fact_availability_all_days(spark, sample)
        .withColumn("load_date", F.to_date("nearest_hour"))
        .where(F.col("load_date").isin(days))
    )
    assert stored == expected


def test_append_keeps_earlier_rows_and_adds_exactly_the_batch(spark, scratch):
    rows = spark.createDataFrame(
        # made-up lake rows, with an apostrophe, non-ASCII text and nulls
        [("v'1", "lumo-escooter", 47.3, 8.5, False, None, dt.datetime(2024, 1, 1, 10), "Bärn's", 1),
         (None, "vantra", None, 8.5, True, True, None, "B", None)],
        schemas.struct_type(schemas.LAKE_FREE_FLOAT_LOC),
    )
    table = os.path.join(scratch, "lake")
    first = loads.append_lake_rows(rows, table)
    second = loads.append_lake_rows(rows.limit(1), table)
    assert _bag(first) == _bag(rows) and second.count() == 1
    everything = committed.read_batches(spark, table, schemas.LAKE_FREE_FLOAT_LOC)
    assert everything.count() == 3
    assert _bag(everything) == _bag(rows.unionByName(rows.limit(1)))


def test_station_upsert_is_idempotent_and_equals_one_pass(spark, sf001):
    from mobilake.sources.tables import Landed

    landed = Landed(spark, sf001)
    info = landed.station_info
    times = sorted(r.last_updated for r in info.select("last_updated").distinct().collect())
    state = None
    for t in times + [times[-1]]:
        state = loads.merge_station_snapshot(state, info.where(F.col("last_updated") == t), landed.provider_docs,
                                             landed.zone_features)
        state = spark.createDataFrame(state.collect(), state.schema)
    incremental = loads.station_table(state, times[-1])
    assert _bag(incremental) == _bag(jobs.station_loc_merge(spark, sf001))


def test_provider_and_station_snapshots_join_by_time(spark, scratch):
    t0, t1 = epoch(2024, 1, 14), epoch(2024, 1, 15, 12)
    folder = write_landed(
        spark, scratch,
        providers=[(1, t0, {"providers": [provider("bikes", "Bikes", "Bike")]}),
                   (2, t1, {"providers": [provider("bikes", "Bikes", "Car")]})],
        pages=[(1, epoch(2024, 1, 15, 10), dt.datetime(2024, 1, 15, 10, tzinfo=dt.timezone.utc), 60,
                {"stations": [station("bikes:1", "bikes")]}),
               (2, epoch(2024, 1, 15, 13), dt.datetime(2024, 1, 15, 13, tzinfo=dt.timezone.utc), 60,
                {"stations": [station("bikes:1", "bikes")]})],
        stations=[("bikes:1", t0, "A", 47.377, 8.536, "bikes", 20, None)],
    )
    rows = jobs.lake_station_status(spark, folder).collect()
    assert [r.last_updated for r in rows] == [dt.datetime(2024, 1, 15, 11)]


def test_replayed_micro_batch_replaces_its_first_write(spark, scratch):
    table = os.path.join(scratch, "lake")
    ddl = "vehicle_id STRING, qnr INT"
    first = spark.createDataFrame([("a", 1), ("b", 2)], ddl)
    committed.append_batch(first, table, ddl, key="batch-000000000007")
    # the same micro-batch runs again after a failure, this time with its complete output
    committed.append_batch(first.union(spark.createDataFrame([("c", 3)], ddl)), table, ddl, key="batch-000000000007")
    committed.append_batch(spark.createDataFrame([("d", 4)], ddl), table, ddl, key="batch-000000000008")
    rows = sorted(tuple(r) for r in committed.read_batches(spark, table, ddl).collect())
    assert rows == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    before = committed.read_batches(spark, table, ddl, before_key="batch-000000000008").count()
    assert before == 3


def test_weather_ids_continue_after_the_stored_maximum(spark, sample, scratch):
    first = jobs.lake_weather(spark, sample, lake_dir=scratch)
    n = first.count()
    second = jobs.lake_weather(spark, sample, lake_dir=scratch)
    assert sorted(r.id for r in second.select("id").collect()) == list(range(n + 1, 2 * n + 1))
    stored = committed.read_batches(spark, os.path.join(scratch, "weather"), schemas.LAKE_WEATHER)
    assert stored.select("id").distinct().count() == 2 * n


def test_lake_station_table_reload_replaces_it(spark, sf001, scratch):
    once = _bag(jobs.lake_station_loc(spark, sf001, lake_dir=scratch))
    jobs.lake_station_loc(spark, sf001, lake_dir=scratch)
    stored = committed.read_batches(spark, os.path.join(scratch, "station_loc"), schemas.LAKE_STATION_LOC)
    assert _bag(stored) == once


def test_station_upsert_keeps_stations_whose_snapshots_are_no_longer_landed(spark, sf001, scratch):
    names = ("station_info", "provider_docs", "zone_features")
    tables = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in names}
    times = sorted(r.last_updated for r in tables["station_info"].select("last_updated").distinct().collect())
    half = len(times) // 2
    for i, landed in enumerate((times[half:], times[:half], times[-1:])):  # an older half lands late, then most files go
        folder = os.path.join(scratch, str(i))
        for n, df in tables.items():
            rows = df.where(F.col("last_updated").isin(landed)) if n == "station_info" else df
            rows.coalesce(1).write.parquet(os.path.join(folder, f"{n}.parquet"))
        result = jobs.station_loc_merge(spark, folder, os.path.join(scratch, "lake"))
    assert _bag(result) == _bag(jobs.station_loc_merge(spark, sf001))
