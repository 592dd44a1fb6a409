"""Streams equal their batch jobs, whatever the micro-batch split, and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from mobilake import jobs
from mobilake.plans import warehouse
from mobilake.sources import committed
from mobilake.sources.tables import Landed, table_path
from mobilake.streaming import hourly, ingest
from mobilake.plans import lake


def _land(data_dir: str, name: str, landing: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Copies a landed table into ``landing`` as several files, in landing order."""
    table = pq.read_table(table_path(data_dir, name))
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(landing, exist_ok=True)
    for i in range(first, parts if last is None else last):
        chunk = table.slice(i * step, step)
        if chunk.num_rows:
            pq.write_table(chunk, os.path.join(landing, f"part-{i:04d}.parquet"))


def test_vehicle_stream_equals_batch_and_restarts_cleanly(spark, sample, scratch):
    landing = os.path.join(scratch, "landing")
    _land(sample, "vehicle_status", landing, parts=6, last=4)
    landed = Landed(spark, sample)
    table, ckpt = os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt")

    def run():
        return ingest.free_float_ingest(spark, landing, landed.provider_docs, landed.zone_features, table, ckpt,
                                        max_files_per_trigger=2)

    run()
    assert run().count() == committed.read_batches(spark, table, "vehicle_id STRING").count()  # nothing new
    _land(sample, "vehicle_status", landing, parts=6, first=4)
    result = run()
    assert compare.spark_rows(result) == compare.spark_rows(jobs.lake_free_float_loc(spark, sample))
    batches = committed.commits(spark, table).select("key").distinct().count()
    assert batches >= 3


def test_weather_ids_stay_consecutive_across_micro_batches(spark, sample, scratch):
    landing = os.path.join(scratch, "landing")
    _land(sample, "weather_docs", landing, parts=5)
    result = ingest.weather_ingest(spark, landing, os.path.join(scratch, "r"), os.path.join(scratch, "c"),
                                   os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    assert compare.spark_rows(result) == compare.spark_rows(jobs.lake_weather(spark, sample))
    conditions = committed.read_batches(spark, os.path.join(scratch, "c"), "weather_id STRING, description STRING, main STRING")
    assert compare.spark_rows(conditions) == compare.spark_rows(jobs.lake_weather_info(spark, sample))


@pytest.mark.parametrize("name, stream, keys", [
    ("vehicle_status", jobs.stream_hourly_availability, ["provider_id", "qnr", "nearest_hour"]),
    ("station_status_docs", jobs.stream_station_hourly_sum, ["station_id", "nearest_hour"])])
def test_windowed_streams_continue_and_emit_each_window_once(spark, sample, scratch, name, stream, keys):
    """Stopped half-way and split into micro-batches, they return what one run over everything returns."""
    folder, kept = os.path.join(scratch, "landed"), os.path.join(scratch, "kept")
    for other in ("provider_docs", "station_info", "zone_features"):
        _land(sample, other, os.path.join(folder, f"{other}.parquet"), parts=1)
    source = pq.read_table(table_path(sample, name)).sort_by("received_at")  # in the order of receipt, as a stream lands
    half, began = source.num_rows // 2, time.time() - 10
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    for part, (start, end) in enumerate([(0, half // 3), (half // 3, half), (half, source.num_rows)]):
        if part == 2:
            first = stream(spark, folder, max_files_per_trigger=1, stream_dir=kept).count()
        path = os.path.join(folder, f"{name}.parquet", f"part-{part}.parquet")
        pq.write_table(source.slice(start, end - start), path)
        os.utime(path, (began + part, began + part))  # streams take files by age, and small ones are written in the same instant
    found = stream(spark, folder, max_files_per_trigger=1, stream_dir=kept)
    assert 0 < first < found.count() == found.select(*keys).distinct().count()
    assert compare.spark_rows(found) == compare.spark_rows(stream(spark, sample))
    assert compare.spark_rows(stream(spark, folder, stream_dir=kept)) == compare.spark_rows(found)  # nothing new
    emitted = committed.read_batches(spark, os.path.join(kept, "table", "closed"), "nearest_hour TIMESTAMP_NTZ")
    assert emitted.count() > 0.9 * found.count()


@pytest.mark.parametrize("vehicles", [True, False])
def test_windowed_streams_return_the_groups_with_an_on_time_row(spark, sample, vehicles):
    """The input arrives as one micro-batch, so lateness can only follow the time of receipt."""
    landed = Landed(spark, sample)
    if vehicles:
        rows = lake.lake_free_float_loc(landed.vehicle_status, landed.provider_docs, landed.zone_features, keep=["received_at"])
        rows = rows.where("not is_disabled").selectExpr("received_at", "last_updated", "provider_id", "qnr", "1 as n")
        got = jobs.stream_hourly_availability(spark, sample).select("provider_id", "qnr", "nearest_hour", "count")
    else:
        rows = lake.lake_station_status(landed.station_status_docs, landed.provider_docs, landed.station_info, keep=["received_at"])
        rows = rows.where("is_renting").selectExpr(
            "received_at", "last_updated", "station_id", "coalesce(number_vehicles_available, 0) as n")
        got = jobs.stream_station_hourly_sum(spark, sample).select("station_id", "nearest_hour", "sum")
    records = sorted((tuple(r) for r in rows.collect()), key=lambda r: r[0])
    every, on_time, high, pending = {}, {}, dt.datetime.min, dt.datetime.min
    for i, (received, event, *key, n) in enumerate(records):
        if i and received > records[i - 1][0]:
            high = pending
        pending = max(pending, event)
        half = event + dt.timedelta(minutes=30)
        key = (*key, half.replace(minute=0, second=0, microsecond=0))
        every.setdefault(key, []).append(n)
        if high == dt.datetime.min or event >= high - dt.timedelta(hours=2):
            on_time.setdefault(key, []).append(n)
    found = {tuple(r)[:-1]: r[-1] or 0 for r in got.collect()}
    assert set(found) == set(on_time)
    for key, value in found.items():
        bounds = sorted([sum(on_time[key]), sum(every[key])])
        assert bounds[0] <= value <= bounds[1]


def test_registered_streams_continue_where_they_stopped(spark, sample, scratch):
    """Files that land between two calls are taken once; weather ids go on after the last one."""
    folder = os.path.join(scratch, "landed")
    for name in ("provider_docs", "station_info", "zone_features"):
        _land(sample, name, os.path.join(folder, f"{name}.parquet"), parts=1)
    streams = [("vehicle_status", jobs.stream_free_float_ingest, jobs.lake_free_float_loc),
               ("station_status_docs", jobs.stream_station_status_ingest, jobs.lake_station_status),
               ("weather_docs", jobs.stream_weather_ingest, jobs.lake_weather)]
    for name, stream, batch in streams:
        kept = os.path.join(scratch, name)
        _land(sample, name, os.path.join(folder, f"{name}.parquet"), parts=4, last=2)
        first = stream(spark, folder, stream_dir=kept).count()
        _land(sample, name, os.path.join(folder, f"{name}.parquet"), parts=4, first=2)
        both = compare.spark_rows(stream(spark, folder, stream_dir=kept))
        assert 0 < first < sum(both.values())
        assert both == compare.spark_rows(batch(spark, sample))
