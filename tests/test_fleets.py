"""Different vehicles by period and area, and true local time on the days on which the clocks change."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from landed import epoch, vehicle
from mobilake import jobs, schemas
from mobilake.functions.temporal import day_epoch_range, epoch_to_local, nearest_hour
from mobilake.plans import fleets

ZONE = "Europe/Zurich"


def test_distinct_vehicles_are_within_five_percent(spark, sf001):
    found = {tuple(r)[:4]: r["n_vehicles"] for r in jobs.distinct_vehicle_rollup(spark, sf001).collect()}
    district = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/zone_features.parquet").orderBy("feature_no").select(
        "properties.qnr", "properties.knr").collect()}
    seen, exact = jobs.Lake(spark, sf001).free_float_loc().where("vehicle_id IS NOT NULL"), defaultdict(set)
    for hour, qnr, *who in seen.select(nearest_hour("last_updated"), "qnr", "provider_id", "vehicle_id").distinct().collect():
        day = dt.datetime(hour.year, hour.month, hour.day)
        for period, starts in (("hour", hour), ("day", day), ("week", day - dt.timedelta(days=day.weekday()))):
            for area, number in (("quarter", qnr), ("district", district.get(qnr)), ("city", None)):
                if area == "city" or number is not None:
                    exact[period, starts, area, number].add(tuple(who))
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_sketches_stay_within_five_percent_for_large_fleets(spark):
    """Made-up vehicles, a third of which are seen in a second hour."""
    lake = spark.range(400_000).selectExpr("cast(id % 300000 as string) vehicle_id", "'p' provider_id", "1 qnr",
                                           "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, cast(id div 300000 as int)) last_updated")
    zones = spark.createDataFrame([(0, {"qnr": 1, "knr": None})], "feature_no INT, properties STRUCT<qnr: INT, knr: INT>")
    for r in fleets.distinct_vehicle_rollup(fleets.vehicle_sketches(lake), zones).where("period <> 'hour'").collect():
        assert r["area"] != "district" and abs(r["n_vehicles"] - 300_000) < 15_000


def test_clock_changes(spark):
    """On 31 March 2024 an hour is missing, on 27 October one occurs twice; the fixed offset knows neither."""
    hours = [epoch(2024, 3, 31, 0), epoch(2024, 3, 31, 1), epoch(2024, 10, 27, 0), epoch(2024, 10, 27, 1)]
    df = spark.createDataFrame([(h,) for h in hours], "t BIGINT")
    clock = lambda offset: [r[0].hour for r in df.orderBy("t").select(epoch_to_local("t", offset)).collect()]
    assert clock(ZONE) == [1, 3, 2, 2] and clock(1) == [1, 2, 1, 2]
    length = lambda day, offset: (lambda lo, hi: (hi - lo) / 3600)(*day_epoch_range(day, offset))
    assert [length(dt.date(2024, *d), ZONE) for d in ((3, 31), (10, 27), (10, 28))] == [23, 25, 24]
    assert length(dt.date(2024, 3, 31), 1) == 24


def test_fleet_report_counts_a_repeated_local_hour_twice(spark):
    """Made-up sightings: two vehicles in the first 2 o'clock hour, two in the second, one of them twice."""
    first, second = epoch(2024, 10, 27, 0, 5), epoch(2024, 10, 27, 1, 5)
    rows = [vehicle(first, "a", None), vehicle(first, "b", None), vehicle(second, "a", None), vehicle(second, "c", None),
            vehicle(second, "c", None), vehicle(second, None, None), vehicle(second, "far", None, lat=10.0)]
    found = fleets.provider_fleet_report(spark.createDataFrame(rows, schemas.struct_type(schemas.VEHICLE_STATUS)), ZONE).collect()
    assert [tuple(r) for r in found] == [(None, dt.date(2024, 10, 27), 25, 2, 3, 2, "2024-10-27T02:00+02:00", 2.0)]
