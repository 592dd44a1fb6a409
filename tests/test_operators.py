"""Snapshot lookups, zone assignment and landing positions against brute-force versions."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from mobilake.operators.asof import join_in_force, join_in_force_per_key
from mobilake.operators.serial import landing_positions
from mobilake.operators.spatial import assign_zones, build_zone_index, match_all_zones, zone_parts

ZONES_SCHEMA = "feature_no int, qname string, qnr int, kname string, knr int, geometry_type string, coordinates string"


def _zones(spark):
    rows = [
        # a square with a hole; feature 1 overlaps its right half; feature 2 is a two-part
        # MultiPolygon whose second part fills the hole; feature 3 has no name
        (0, "A", 1, "K1", 1, "Polygon", "[[[0,0],[10,0],[10,10],[0,10],[0,0]],[[4,4],[6,4],[6,6],[4,6],[4,4]]]"),
        (1, "B", 2, "K1", 1, "Polygon", "[[[5,0],[15,0],[15,10],[5,10],[5,0]]]"),
        (2, "C", 3, "K2", 2, "MultiPolygon", "[[[[20,0],[30,0],[30,10],[20,0]]],[[[4,4],[6,4],[6,6],[4,6],[4,4]]]]"),
        (3, None, 4, None, None, "Polygon", "[[[40,40],[50,40],[50,50],[40,40]]]"),
    ]
    return spark.createDataFrame(rows, ZONES_SCHEMA)


def test_zone_rules(spark):
    pts = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 7.0, 2.0), (3, 5.0, 5.0), (4, 12.0, 5.0), (5, 0.0, 5.0), (6, 25.0, 2.0),
         (7, None, 1.0), (8, float("nan"), 1.0), (9, 48.0, 42.0), (10, 1.0, 1.0), (11, 60.0, 60.0)],
        "pid int, lon double, lat double",
    )
    got = {r.pid: (r.feature_no, r.qname) for r in assign_zones(pts, zone_parts(_zones(spark))).collect()}
    assert got[1] == (0, "A") and got[10] == (0, "A")
    assert got[2] == (1, "B")  # overlap: the later feature wins
    assert got[3] == (2, "C")  # in the hole of 0, filled by part 2 of feature 2
    assert got[4] == (1, "B")
    assert got[5] == (None, None)  # on an edge
    assert got[6] == (2, "C")
    assert got[7] == (None, None) and got[8] == (None, None)
    assert got[9] == (3, None)  # the winner keeps its null name
    assert got[11] == (None, None)
    assert len(got) == 11


def test_match_all_lists_each_feature_once(spark):
    pts = spark.createDataFrame([(7.0, 2.0), (5.0, 5.0)], "lon double, lat double")
    rows = sorted((r.lon, r.feature_no, r.n_matches) for r in match_all_zones(pts, zone_parts(_zones(spark))).collect())
    assert rows == [(5.0, 2, 1), (7.0, 0, 2), (7.0, 1, 2)]


def _brute_force_zone(x, y, features):
    def inside(rings):
        crossings, on_edge = 0, False
        for ring in rings:
            n = len(ring)
            for i in range(n):
                (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
                c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    on_edge = True
                if ((y1 > y) != (y2 > y)) and ((c > 0) == (y2 > y1)):
                    crossings += 1
        return crossings % 2 == 1 and not on_edge

    best = None
    for fno, parts in features:
        if any(inside(p) for p in parts):
            best = fno if best is None else max(best, fno)
    return best


def test_grid_index_equals_brute_force(spark):
    rnd = random.Random(7)
    features, rows = [], []
    for fno in range(12):
        cx, cy, r = rnd.uniform(0, 0.1), rnd.uniform(0, 0.1), rnd.uniform(0.005, 0.03)
        ring = [[cx - r, cy], [cx, cy - r * 0.7], [cx + r, cy], [cx, cy + r * 0.7], [cx - r, cy]]
        features.append((fno, [[ring]]))
        coords = "[" + ",".join(f"[{a!r},{b!r}]" for a, b in ring) + "]"
        rows.append((fno, f"z{fno}", fno, "k", 1, "Polygon", f"[{coords}]"))
    zones = spark.createDataFrame(rows, ZONES_SCHEMA)
    points = [(i, rnd.uniform(-0.01, 0.11), rnd.uniform(-0.01, 0.11)) for i in range(600)]
    points += [(600 + i, ring[0][0], ring[0][1]) for i, (_, [[ring]]) in enumerate(features)]  # vertices
    pts = spark.createDataFrame(points, "pid int, lon double, lat double")
    got = {r.pid: r.feature_no for r in assign_zones(pts, zone_parts(zones), cell=0.01).collect()}
    expected = {pid: _brute_force_zone(x, y, features) for pid, x, y in points}
    assert got == expected


def test_zones_of_very_different_extent_share_an_index(spark):
    """A made-up country with a jagged border around a town of small quarters; the smallest cells would be 8,000 to a side."""
    rnd, features = random.Random(8), []
    border = [[20 + (20 + rnd.random()) * math.cos(a / 300 * math.tau), 20 + (18 + rnd.random()) * math.sin(a / 300 * math.tau)] for a in range(300)]
    features.append((0, [[border]]))
    for fno in range(1, 40):
        x, y, r = rnd.uniform(20, 20.2), rnd.uniform(20, 20.2), rnd.uniform(0.005, 0.03)
        features.append((fno, [[[[x + r * math.cos(a), y + r * math.sin(a)] for a in range(6)]]]))
    zones = spark.createDataFrame([(f, f"z{f}", f, "k", 1, "Polygon", json.dumps(parts[0])) for f, parts in features], ZONES_SCHEMA)
    near = [[x + rnd.uniform(-0.01, 0.01), y + rnd.uniform(-0.01, 0.01)] for x, y in border]
    places = [*border[:20], *near, *[[rnd.uniform(19.9, 20.3), rnd.uniform(19.9, 20.3)] for _ in range(500)],
              *[[rnd.uniform(-3, 43), rnd.uniform(-3, 43)] for _ in range(200)]]
    points = [(i, x, y) for i, (x, y) in enumerate(places)]
    pts = spark.createDataFrame([*points, (-1, None, 20.0), (-2, float("nan"), 20.0)], "pid int, lon double, lat double")
    index = build_zone_index(zone_parts(zones), limit_bytes=0)
    levels = {r["_level"] for r in index.index.select("_level").distinct().collect()}
    assert index.directory is not None and len(levels) > 1
    assert index.index.agg(F.max(F.size(F.get("_cands", 0)["edges"]))).first()[0] < 150
    got = {r.pid: r.feature_no for r in assign_zones(pts, index=index).collect()}
    assert got == {pid: _brute_force_zone(x, y, features) for pid, x, y in points} | {-1: None, -2: None}


def test_records_join_the_snapshot_in_force(spark):
    versions = spark.createDataFrame(
        [(100, "p", "v100"), (200, "p", "v200"), (200, "p", "v200b"), (300, "q", "v300")],
        "_t long, provider_id string, label string",
    )
    records = spark.createDataFrame(
        [(1, 50, "p"), (2, 100, "p"), (3, 250, "p"), (4, 350, "p"), (5, 350, "q"), (6, 150, None), (7, 90000000, "q")],
        "rid int, last_updated long, provider_id string",
    )
    got = sorted((r.rid, r.label) for r in join_in_force(records, "last_updated", versions, "_t", ["provider_id"], bucket_seconds=60).collect())
    assert got == [(1, "v100"), (2, "v100"), (3, "v200"), (3, "v200b"), (5, "v300"), (7, "v300")]


def test_per_key_lookup_uses_the_keys_own_history(spark):
    versions = spark.createDataFrame([("s1", 100, 10), ("s1", 300, 30), ("s2", 200, 20)], "station_id string, _t long, cap int")
    records = spark.createDataFrame(
        [(1, "s1", 50), (2, "s1", 150), (3, "s1", 400), (4, "s2", 100), (5, "s3", 100)],
        "rid int, station_id string, last_updated long",
    )
    out = join_in_force_per_key(records, "last_updated", versions, "_t", ["station_id"], how="left", known_col="known")
    got = sorted((r.rid, r.cap, r.known) for r in out.collect())
    assert got == [(1, 10, True), (2, 10, True), (3, 30, True), (4, 20, True), (5, None, None)]


def test_landing_positions_are_dense_and_ordered(spark, scratch):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") * 3)
    path = f"{scratch}/landed"
    df.coalesce(1).write.parquet(path)
    landed = spark.read.parquet(path).select("id", F.col("_metadata.file_path").alias("_file"),
                                            F.col("_metadata.row_index").alias("_row"))
    pos = landing_positions(landed, start=41).select("id", "position").collect()
    assert sorted(r.position for r in pos) == list(range(42, 1042))
    assert all(r.position == r.id + 42 for r in pos)
