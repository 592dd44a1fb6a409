"""Read errors, all-day reports, filters that reach the scan, and occupancy of odd records."""

from __future__ import annotations

import pytest

from mobilake import jobs
from mobilake.plans import audits
from mobilake.sources import committed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_a_missing_path_reads_as_empty(spark, scratch):
    assert committed.commits(spark, f"{scratch}/none").count() == 0
    assert committed.read_batches(spark, f"{scratch}/none", "a INT").count() == 0
    for read in (committed.commits, lambda s, t: committed.read_batches(s, t, "a INT"), lambda s, t: committed.read_days(s, t, "a INT")):
        with pytest.raises(Exception, match="nosuchfs"):
            read(spark, "nosuchfs://somewhere/table")


@pytest.mark.parametrize("job", [jobs.free_float_hourly_count, jobs.station_hourly_sum, jobs.station_zone_rollup])
def test_null_run_date_takes_all_days(spark, sample, job):
    days = lambda df: {r[0].date() for r in df.select("nearest_hour").distinct().collect()}
    latest = jobs.default_run_date(spark, sample)
    assert days(job(spark, sample)) == days(job(spark, sample, latest)) != days(job(spark, sample, None))
    assert len(days(job(spark, sample, None))) > 20


def test_box_and_providers_reach_the_scan(spark, sample):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    pushed = plan(jobs.Lake(spark, sample).free_float_loc())
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(lat," in pushed and "LessThan(lon," in pushed and "In(provider_id," in pushed


def test_occupancy_ignores_incomplete_records(spark):
    rows = [("a", True, 0, 2, 4), ("a", True, 0, None, 4), ("a", True, 0, 3, None), ("a", True, 0, -1, 4), ("a", True, 0, 9, 4), ("a", False, 0, 4, 4)]
    status = spark.createDataFrame(rows, "station_id string, is_renting boolean, last_updated long, num_bikes_available int, station_capacity int")
    found = audits.station_occupancy_by_zone(status, spark.createDataFrame([("a", 7)], "station_id string, qnr int")).collect()
    assert [(r["n_records"], r["n_excluded"], r["vehicles"], r["capacity"], r["occupancy"]) for r in found] == [(1, 4, 2, 4, 0.5)]
