"""Edge cases of the time and geometry column builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mobilake.config import CITY_BOX
from mobilake.functions import temporal
from mobilake.functions.geo import (
    geometry_to_geojson,
    lv95_to_wgs84,
    parse_geometry,
    part_edges,
    point_in_edges,
    wgs84_to_lv95,
    within_box,
)
from mobilake.plans.warehouse import on_day


def test_epoch_offset(spark):
    row = spark.range(1).select(
        temporal.epoch_to_local(F.lit(1700000000), 1).alias("t"),
        temporal.epoch_to_local(F.lit(1688205600), 1).alias("summer"),
    ).first()
    assert row.t == dt.datetime(2023, 11, 14, 23, 13, 20)
    assert row.summer == dt.datetime(2023, 7, 1, 11, 0)


def test_nearest_hour_rounding(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 29, 59),), (dt.datetime(2024, 1, 1, 10, 30),), (dt.datetime(2024, 1, 1, 23, 30),)],
        "ts timestamp_ntz",
    )
    got = [r.h for r in df.select(temporal.nearest_hour("ts").alias("h")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), dt.datetime(2024, 1, 2, 0)]


def test_nearest_hour_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 10),)], "ts timestamp_ntz")
        assert df.select(temporal.nearest_hour("ts").alias("h")).first().h == dt.datetime(2024, 3, 10, 2)
        assert spark.range(1).select(temporal.epoch_to_local(F.lit(1700000000), 1).alias("t")).first().t == dt.datetime(
            2023, 11, 14, 23, 13, 20
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_day_range_is_half_open_after_rounding(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 14, 23, 30),), (dt.datetime(2024, 1, 15, 23, 30),), (dt.datetime(2024, 1, 14, 23, 29, 59),)],
        "ts timestamp_ntz",
    )
    kept = [r.ts for r in df.where(on_day("ts", dt.date(2024, 1, 15))).collect()]
    assert kept == [dt.datetime(2024, 1, 14, 23, 30)]


def test_epoch_range_matches_rounded_day():
    lo, hi = temporal.day_epoch_range(dt.date(2024, 1, 15), 1)
    def as_local(s: int) -> dt.datetime:
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s + 3600)

    assert as_local(lo) == dt.datetime(2024, 1, 14, 23, 30)
    assert as_local(hi) == dt.datetime(2024, 1, 15, 23, 30)


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1),), (dt.datetime(2024, 12, 30, 5),)], "nearest_hour timestamp_ntz")
    rows = df.select(*temporal.calendar_columns()).collect()
    assert (rows[0].weekday, rows[0].week, rows[0].year) == ("Sunday", 52, 23)
    assert (rows[1].weekday, rows[1].week, rows[1].year, rows[1].hour) == ("Monday", 1, 24, 5)


def test_box_is_strict_and_rejects_missing(spark):
    b = CITY_BOX
    df = spark.createDataFrame(
        [(b.min_lat, 8.5), (47.4, b.max_lon), (None, 8.5), (float("nan"), 8.5), (47.4, 8.5)], "lat double, lon double"
    )
    got = [r.ok for r in df.select(within_box("lat", "lon", b).alias("ok")).collect()]
    assert got == [False, False, False, False, True]


SQUARE_WITH_HOLE = "[[[0,0],[10,0],[10,10],[0,10],[0,0]],[[4,4],[6,4],[6,6],[4,6],[4,4]]]"


def test_point_in_polygon_with_hole(spark):
    pts = [(1.0, 1.0, True), (2.0, 4.0, True), (5.0, 5.0, False), (0.0, 5.0, False), (10.0, 10.0, False),
           (4.0, 5.0, False), (11.0, 5.0, False)]
    df = spark.createDataFrame(pts, "x double, y double, expected boolean").withColumn(
        "poly", parse_geometry(F.lit("Polygon"), F.lit(SQUARE_WITH_HOLE))
    )
    df = df.withColumn("edges", part_edges(F.col("poly")[0]))
    got = df.select("expected", point_in_edges("x", "y", "edges").alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_ring_orientation_does_not_matter(spark):
    clockwise = "[[[0,0],[0,10],[10,10],[10,0],[0,0]]]"
    df = spark.range(1).select(parse_geometry(F.lit("Polygon"), F.lit(clockwise)).alias("poly"))
    df = df.withColumn("edges", part_edges(F.col("poly")[0]))
    assert df.select(point_in_edges("3.0D", "3.0D", "edges").alias("i")).first().i


def test_geojson_round_trip(spark):
    import json

    text = "[[[[1.5,2],[3,4],[5,6.25],[1.5,2]]],[[[7,8],[9,10],[11,12],[7,8]]]]"
    out = spark.range(1).select(geometry_to_geojson(F.lit("MultiPolygon"), F.lit(text)).alias("g")).first().g
    parsed = json.loads(out)
    assert parsed["type"] == "MultiPolygon"
    assert parsed["coordinates"] == json.loads(text)


def test_lv95_round_trip(spark):
    df = spark.createDataFrame([(8.5417, 47.3769), (8.44, 47.31), (8.63, 47.44)], "lon double, lat double")
    e, n = wgs84_to_lv95(F.col("lon"), F.col("lat"))
    back = df.select("lon", "lat", e.alias("e"), n.alias("n"))
    lon2, lat2 = lv95_to_wgs84(F.col("e"), F.col("n"))
    for r in back.select("lon", "lat", "e", "n", lon2.alias("lon2"), lat2.alias("lat2")).collect():
        assert abs(r.lon - r.lon2) < 1e-9 and abs(r.lat - r.lat2) < 1e-9
        assert 2_600_000 < r.e < 2_800_000 and 1_200_000 < r.n < 1_300_000
