"""Physical plans: no Python UDF, no cartesian product, filters and pruning reach the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from mobilake import jobs
from mobilake.plans import warehouse


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["fact_availability", "assign_zones", "lake_station_status", "fact_star_join",
                                  "zone_daily_availability", "station_status_validation"])
def test_no_python_udf_and_no_cartesian_product(spark, sample, name):
    plan = _plan(getattr(jobs, name)(spark, sample))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_daily_fact_pushes_the_day_range_into_the_vehicle_scan(spark, sample):
    plan = _plan(jobs.fact_availability(spark, sample))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "vehicle_status" in block]
    assert scans
    assert any("PushedFilters" in s and "GreaterThanOrEqual(last_updated" in s for s in scans)
    # only the used columns are read: the long URL column never is
    assert all("rental_uri" not in s.split("ReadSchema")[-1] for s in scans)


def test_vehicle_table_is_not_shuffled_before_aggregation(spark, sample):
    """Between the scan of the vehicle records and their partial counts no row changes its task."""
    buf = io.StringIO()
    with redirect_stdout(buf):
        warehouse.free_float_hourly_count(jobs.Lake(spark, sample).free_float_loc(), None).explain()
    lines = buf.getvalue().split("\n")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "bike_id" not in line and "vehicle_status" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):  # the scan's ancestors
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    counts = next(i for i, line in enumerate(above) if "HashAggregate" in line and "partial_count" in line)
    assert not [line for line in above[:counts] if "Exchange" in line]
    assert "Exchange" in above[counts + 1]


def test_each_point_is_tested_against_its_zones_once(spark, sample):
    """A filter on the zone found must not repeat the test below it."""
    plan = _plan(jobs.Lake(spark, sample).free_float_loc())
    assert plan.count("filter(_cands") == 1
