"""Zone layer jobs: vertex tables and reprojection of quarter polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.config import WGS84
from mobilake.functions.geo import reproject_polygon


def zone_vertices(zones: DataFrame, source_crs: str = WGS84) -> DataFrame:
    """One row per (feature_no, part, ring, vertex) with WGS84 ``lon`` and ``lat``.

    ``zones`` has ``feature_no`` and ``polygon`` (parts -> rings -> vertices -> [x, y]) in
    ``source_crs``; an unsupported reference system raises before any work is done.
    """
    wgs = zones.select("feature_no", reproject_polygon(F.col("polygon"), source_crs).alias("polygon"))
    parts = wgs.select("feature_no", F.posexplode("polygon").alias("part", "rings"))
    rings = parts.select("feature_no", "part", F.posexplode("rings").alias("ring", "vertices"))
    verts = rings.select("feature_no", "part", "ring", F.posexplode("vertices").alias("vertex", "v"))
    return verts.select(
        "feature_no",
        F.col("part").cast("int").alias("part"),
        F.col("ring").cast("int").alias("ring"),
        F.col("vertex").cast("int").alias("vertex"),
        F.col("v")[0].alias("lon"),
        F.col("v")[1].alias("lat"),
    )
