"""Station periods, outages, flows and forecasts on small made-up records; loads from a stored lake."""

from __future__ import annotations

import datetime as dt
import io
import os
from contextlib import redirect_stdout

import compare
from landed import epoch, station, write_landed
from mobilake import jobs, schemas
from mobilake.plans import forecast, histories, loads

T = [dt.datetime(2024, 1, 1, 10, m) for m in (0, 10, 20, 30, 40)]


def test_a_station_that_changes_or_returns_starts_a_new_period(spark, scratch):
    times = [epoch(2024, 1, d) for d in (1, 2, 3, 4)]
    row = lambda t, sid, name: (sid, t, name, 47.376, 8.535, "p", 5, None)
    folder = write_landed(spark, scratch, stations=[
        row(times[0], "a", "A"), row(times[1], "a", "A"), row(times[1], "a", "A"), row(times[2], "a", "B"), row(times[3], "a", "B"),
        row(times[0], "b", "B"), row(times[2], "b", "B")])
    got = sorted((r.station_id, r.name, r.valid_from.day, r.valid_to and r.valid_to.day, r.qnr)
                 for r in jobs.station_history(spark, folder).collect())
    assert got == [("a", "A", 1, 3, 13), ("a", "B", 3, None, 13), ("b", "B", 1, 2, 13), ("b", "B", 3, 4, 13)]


def test_outages_end_with_the_next_poll_that_offers_vehicles(spark):
    row = lambda sid, t, renting, n: (sid, True, renting, True, n, t)
    rows = [row("a", T[0], True, 0), row("a", T[1], False, 4), row("a", T[1], False, 4), row("a", T[2], None, 3),
            row("a", T[3], True, 0), row("a", T[3], True, 2), row("a", T[4], True, -1), row("b", T[0], True, 1)]
    df = spark.createDataFrame(rows, schemas.struct_type(schemas.LAKE_STATION_STATUS))
    got = sorted(tuple(r) for r in histories.station_outages(df).collect())
    assert got == [("a", T[0], T[3], 2), ("a", T[4], None, 1)]


def test_flows_compare_successive_sightings_and_treat_no_quarter_as_a_place(spark):
    row = lambda v, t, qnr, lat=47.4: (v, "p", lat, 8.5, False, False, t, "Q", qnr)
    rows = [row("v", T[0], 1), row("v", T[1], 2), row("v", T[1], 2), row("v", T[1], 9, 47.41), row("v", T[2], None),
            row("v", T[3], None), row("v", T[4], 1), row("w", T[0], 1), row("w", T[4], 2), row(None, T[0], 5), row(None, T[1], 6)]
    df = spark.createDataFrame(rows, schemas.struct_type(schemas.LAKE_FREE_FLOAT_LOC))
    got = {tuple(r)[1:] for r in histories.quarter_flows(df).collect()}
    assert got == {(1, 2, 2, 2), (2, None, 1, 1), (None, 1, 1, 1)}


def test_moves_are_published_where_enough_vehicles_share_them(spark):
    """Made-up quarters 1 and 2 in district 1, 3 in district 2; groups of two vehicles are published."""
    zone = lambda no, qnr, knr: (no, (qnr, knr))
    zones = spark.createDataFrame([zone(0, 1, 9), zone(1, 1, 1), zone(2, 2, 1), zone(3, 3, 2), zone(4, None, 7)],
                                  "feature_no int, properties struct<qnr: int, knr: int>")
    at = lambda v, hour, qnr: (v, "p", 47.4, 8.5, False, False, dt.datetime(2024, 1, 1, hour, 5), "Q", qnr)
    trips = {"a": [(9, 1), (10, 2)], "b": [(9, 1), (10, 2), (12, 3)], "c": [(9, 1), (11, 2)], "d": [(9, 1), (14, 2), (15, 1), (16, 2)],
             "e": [(9, 1), (13, 3)], "f": [(9, None), (10, 1)], "g": [(9, 3), (10, None)], "h": [(9, 3)]}
    df = spark.createDataFrame([at(v, *x) for v, seen in trips.items() for x in seen] * 2, schemas.struct_type(schemas.LAKE_FREE_FLOAT_LOC))
    got = {(r[0], r[1].hour, *r[2:]) for r in histories.open_data_flows(df, zones, k=2).collect()}
    assert got == {(1, 10, 1, 2, 2, 2), (2, 0, 1, 2, 3, 2), (3, 0, 1, 2, 2, 2), (4, 0, None, None, 3, 3)}
    assert {r[0] for r in histories.open_data_flows(df, zones, k=9).collect()} == set()


def test_forecast_is_close_to_the_hourly_means_and_blind_to_the_week_it_predicts(spark):
    start = dt.datetime(2024, 1, 1)
    hours = [start + dt.timedelta(hours=h) for h in range(24 * 21)]
    last = hours[-1].date() - dt.timedelta(days=6)

    def run(scale):
        counts = [(t, q, (q * 10 + t.hour) * (scale if t.date() >= last else 1)) for t in hours for q in (1, 2)]
        readings = [(i, "Clear" if i % 3 else "Rain", t) for i, t in enumerate(hours) if i % 7]
        df = forecast.availability_forecast(spark.createDataFrame(counts, "nearest_hour timestamp_ntz, qnr int, n bigint"),
                                            spark.createDataFrame(readings, "weather_id int, main string, nearest_hour timestamp_ntz"))
        return {(r.qnr, r.nearest_hour): r for r in df.collect()}

    got, other = run(1), run(50)
    assert len(got) == 2 * 24 * 7 and all(abs(r.predicted - r.actual) < 1e-6 for r in got.values())
    assert {k: r.predicted for k, r in got.items()} == {k: r.predicted for k, r in other.items()}


def test_a_day_loaded_from_the_stored_lake_equals_the_day_from_the_feeds(spark, sample, scratch):
    lake_dir = os.path.join(scratch, "lake")
    jobs.fill_day_lake(spark, sample, lake_dir)
    days = jobs.fill_day_lake(spark, sample, lake_dir)  # a second run replaces, never doubles
    run_date = days[len(days) // 2]
    stored = jobs.load_warehouse_day(spark, sample, run_date, os.path.join(scratch, "a"), lake_dir)
    assert stored.count() > 0
    assert compare.spark_rows(stored) == compare.spark_rows(jobs.load_warehouse_day(spark, sample, run_date, os.path.join(scratch, "b")))
    text = io.StringIO()
    with redirect_stdout(text):
        loads.read_lake_days(spark, lake_dir, [run_date])[0].explain("formatted")
    assert "load_date#" in text.getvalue().split("PartitionFilters:")[1].split("\n")[0]
