"""Reports without an exact statement, checked against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from mobilake import jobs
from mobilake.functions.temporal import epoch_to_local
from mobilake.plans import warehouse
from mobilake.sources.tables import Landed


def test_approx_distinct_vehicles_daily_within_five_percent(spark, sf001):
    got = {(r.provider_id, r.day): r.n_vehicles for r in jobs.approx_distinct_vehicles_daily(spark, sf001).collect()}
    exact_df = (
        Landed(spark, sf001).vehicle_status.where(F.col("bike_id").isNotNull())
        .groupBy("provider_id", F.to_date(epoch_to_local("last_updated", 1)).alias("day"))
        .agg(F.countDistinct("bike_id").alias("n"))
    )
    exact = {(r.provider_id, r.day): r.n for r in exact_df.collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_distinct_vehicles_by_zone_within_five_percent(spark, sf001):
    got = {(r.qnr, r.day): r.n_vehicles for r in jobs.approx_distinct_vehicles_by_zone(spark, sf001).collect()}
    lake = jobs.lake_free_float_loc(spark, sf001).where(F.col("vehicle_id").isNotNull())
    exact = {(r.qnr, r.day): r.n for r in lake.groupBy("qnr", F.to_date("last_updated").alias("day"))
             .agg(F.countDistinct("vehicle_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_zone_hour_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.qnr: r for r in jobs.approx_zone_hour_quantiles(spark, sf001).collect()}
    hourly = warehouse.free_float_hourly_count(jobs.Lake(spark, sf001).free_float_loc(), None)
    totals: dict = {}
    for r in hourly.groupBy("qnr", "nearest_hour").agg(F.sum("count").alias("t")).collect():
        totals.setdefault(r.qnr, []).append(r.t)
    assert set(got) == set(totals)
    for qnr, values in totals.items():
        values.sort()
        n = len(values)
        assert got[qnr].n_hours == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[qnr].p50), (0.9, got[qnr].p90)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol + 1


def test_regression_matches_numpy_least_squares(spark, sf001):
    got = {r.vehicle_type: r for r in jobs.availability_weather_regression(spark, sf001).collect()}
    lk = jobs.Lake(spark, sf001)
    fact = jobs.fact_availability_all_days(spark, sf001)
    providers = warehouse.dim_provider(lk.providers())
    temps = warehouse.weather_with_conditions(lk.weather(), lk.weather_info()).select("weather_id", "temperature") \
        .dropDuplicates(["weather_id"])
    samples = (fact.join(providers, "provider_id").join(temps, "weather_id")
               .where(F.col("temperature").isNotNull())
               .groupBy("vehicle_type", "nearest_hour", "weather_id")
               .agg(F.sum("no_of_vehicles").alias("y"), F.first("temperature").alias("x")).collect())
    by_type: dict = {}
    for r in samples:
        by_type.setdefault(r.vehicle_type, []).append((r.x, r.y))
    expected = {t: v for t, v in by_type.items() if len({x for x, _ in v}) >= 2}
    assert set(got) == set(expected)
    for t, pts in expected.items():
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts], dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        pred = intercept + slope * x
        r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[t].n_samples == len(pts)
        assert math.isclose(got[t].slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[t].intercept, intercept, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[t].r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_churn_counts_arrivals_and_departures(spark):
    import datetime as dt

    from mobilake import schemas
    from mobilake.plans import audits

    def row(t, v):
        return (v, "p", 47.4, 8.5, False, False, t, "Q", 1)

    t1, t2, t3 = (dt.datetime(2024, 1, 1, 10, m) for m in (0, 10, 50))
    rows = [row(t1, "a"), row(t1, "b"), row(t1, "b"), row(t2, "b"), row(t2, "c"), row(t3, "c"), row(t3, None)]
    df = spark.createDataFrame(rows, schemas.struct_type(schemas.LAKE_FREE_FLOAT_LOC))
    got = sorted((r.nearest_hour.hour, r.n_snapshots, r.arrivals, r.departures)
                 for r in audits.provider_hourly_churn(df).collect())
    assert got == [(10, 1, 1, 1), (11, 1, 0, 1)]
