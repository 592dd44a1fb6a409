"""Point-to-zone assignment over quarter polygons.

Zones are indexed once on a lon/lat grid, divided further only where edges crowd: every grid cell that a polygon part's
envelope touches gets that part as a candidate, and each cell holds its candidates as one
array sorted by feature position, latest first. Assigning points is then a single left
equi-join on the point's cell, followed by an exact ray-casting test over that cell's few
candidates; the first candidate that holds the point is the winner (later features win on
overlap). The join never compares a point with every zone, needs no point key and no
shuffle of the points when the index is broadcast, and it keeps one output row per input row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.config import BROADCAST_LIMIT_BYTES, ZONE_CELL_DEGREES
from mobilake.functions.geo import parse_geometry, part_edges, point_in_edges, point_in_edges_sql, ring_envelope


def zone_parts(zones: DataFrame) -> DataFrame:
    """One row per polygon part of each feature, with its envelope and edges.

    Input: ``read_zone_features`` rows (feature_no, qname, qnr, kname, knr, geometry_type,
    coordinates). The envelope is that of the part's outer ring.
    """
    parsed = zones.select(
        "feature_no", "qname", "qnr", "kname", "knr",
        parse_geometry("geometry_type", "coordinates").alias("polygon"),
    )
    parts = parsed.select(
        "feature_no", "qname", "qnr", "kname", "knr",
        F.posexplode(F.col("polygon")).alias("part", "rings"),
    ).where(F.size("rings") > 0)
    min_x, max_x, min_y, max_y = ring_envelope(F.col("rings")[0])
    return parts.select(
        "feature_no",
        F.col("part").cast("int").alias("part"),
        "qname",
        "qnr",
        "kname",
        "knr",
        F.size("rings").cast("int").alias("n_rings"),
        F.aggregate(F.col("rings"), F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("n_vertices"),
        min_x.alias("min_lon"),
        max_x.alias("max_lon"),
        min_y.alias("min_lat"),
        max_y.alias("max_lat"),
        part_edges(F.col("rings")).alias("edges"),
    )


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell))


def _valid_coordinate(lat: Column, lon: Column) -> Column:
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & (F.abs(lat) <= 90) & (F.abs(lon) <= 360)
    )


CELL_MARGIN = 1e-9
NOWHERE = -(1 << 40)  # column of the grid that holds no cell
EDGES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _strip() -> Column:
    """The part's edges that overlap a cell's latitude band and are not wholly west of it."""
    m, size = F.lit(CELL_MARGIN), F.col("_size")
    x0, y0, y1 = F.col("_cx") * size - m, F.col("_cy") * size - m, (F.col("_cy") + 1) * size + m
    return F.filter("edges", lambda e: (F.greatest(e.y1, e.y2) >= y0) & (F.least(e.y1, e.y2) <= y1) & (F.greatest(e.x1, e.x2) >= x0))


def _divided(cells: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Splits crowded cells of the coarsest grid; returns the cells and, per coarse cell, the level its points use.

    A cell is halved in both directions until it holds about ``CELL_EDGES`` edges, ``levels`` times at most.
    """
    inside = lambda e: ((F.greatest(e.x1, e.x2) >= F.col("_cx") * F.col("_size")) & (F.least(e.x1, e.x2) <= (F.col("_cx") + 1) * F.col("_size"))
                        & (F.greatest(e.y1, e.y2) >= F.col("_cy") * F.col("_size")) & (F.least(e.y1, e.y2) <= (F.col("_cy") + 1) * F.col("_size")))
    held = cells.groupBy("_cx", "_cy").agg(F.sum(F.size(F.filter("edges", inside))).alias("n"))
    level = F.ceil(F.log2(F.greatest(F.col("n") / CELL_EDGES, F.lit(1))) / 2)
    directory = held.select("_cx", "_cy", F.least(level, F.lit(levels)).cast("int").alias("_level"))
    parts = F.pow(F.lit(2), "_level").cast("long")
    split = lambda c: F.explode(F.sequence(F.col(c) * F.col("_parts"), (F.col(c) + 1) * F.col("_parts") - 1))
    fine = cells.drop("_level").join(directory, ["_cx", "_cy"]).withColumn("_parts", parts)
    fine = fine.withColumn("_cx", split("_cx")).withColumn("_cy", split("_cy")).withColumn("_size", F.col("_size") / F.col("_parts"))
    return fine.drop("_parts"), directory


def zone_index(parts: DataFrame, cell: float = ZONE_CELL_DEGREES, levels: int = 0) -> tuple[DataFrame, DataFrame | None]:
    """Grid cell (_level, _cx, _cy) -> candidate parts, latest feature first; and the levels, if there are several.

    The cells of level 0 are ``cell`` degrees wide. For each (cell, part) only the edges that can matter to a
    point of the cell are kept: those overlapping the cell's latitude band and not wholly west of it (a
    rightward ray from inside the cell cannot cross any other edge, and no other edge can hold the point).
    A cell that no kept edge reaches is wholly inside or wholly outside the part: outside
    cells drop the candidate, inside cells mark it ``full`` so its points need no ray casting.
    """
    usable = parts.where(F.col("edges").isNotNull() & F.col("min_lon").isNotNull())
    cells = usable.withColumn(
        "_cx", F.explode(F.sequence(_cell(F.col("min_lon"), cell), _cell(F.col("max_lon"), cell)))
    ).withColumn(
        "_cy", F.explode(F.sequence(_cell(F.col("min_lat"), cell), _cell(F.col("max_lat"), cell)))
    ).withColumn("_size", F.lit(cell)).withColumn("_level", F.lit(0))
    cells, directory = _divided(cells.withColumn("edges", _strip()), levels) if levels else (cells, None)
    x1 = (F.col("_cx") + 1) * F.col("_size") + F.lit(CELL_MARGIN)
    cells = cells.withColumn("_strip", _strip()).withColumn(
        "_touch", F.exists("_strip", lambda e: F.least(e.x1, e.x2) <= x1)
    ).withColumn(
        "_centre_in", point_in_edges("((_cx + 0.5) * _size)", "((_cy + 0.5) * _size)", "_strip")
    ).where(F.col("_touch") | F.col("_centre_in"))
    full = ~F.col("_touch") & F.col("_centre_in")
    candidate = F.struct(
        F.col("feature_no").alias("feature_no"),
        F.col("part").alias("part"),
        F.col("qnr").alias("qnr"),
        F.col("qname").alias("qname"),
        full.alias("full"),
        F.col("min_lon").alias("min_lon"),
        F.col("max_lon").alias("max_lon"),
        F.col("min_lat").alias("min_lat"),
        F.col("max_lat").alias("max_lat"),
        F.when(full, F.array().cast(EDGES_TYPE))
        .otherwise(F.col("_strip")).alias("edges"),
    )
    return cells.groupBy("_level", "_cx", "_cy").agg(F.sort_array(F.collect_list(candidate), asc=False).alias("_cands")), directory


#: Cells that the coarsest grid has on a side at most, and edges that a cell should hold.
COARSE_CELLS, CELL_EDGES = 128, 16


@dataclass(frozen=True)
class ZoneIndex:
    """A zone grid index ready for joining, the size of its coarsest cells and, if it has several levels, where each holds.

    ``shuffled`` says that the index is too large to broadcast, so that points are shuffled by their cell.
    """

    index: DataFrame
    cell: float
    directory: DataFrame | None = None
    shuffled: bool = False


def build_zone_index(parts: DataFrame, cell: float = ZONE_CELL_DEGREES, coarse_cells: int = COARSE_CELLS,
                     limit_bytes: int = BROADCAST_LIMIT_BYTES) -> ZoneIndex:
    """Sizes and builds the zone index with a single Spark action over the parts.

    Zones of a town get cells of the requested size. Where the zones' extent spans more than ``coarse_cells`` of
    them, the grid starts with cells twice, four times, ... as wide, and only those crowded with edges are divided,
    down to the requested size: a continent costs as many cells as its borders need. The index is broadcast only if an
    upper bound of its size, every part's edges repeated in every cell its envelope spans, fits ``limit_bytes``;
    otherwise the cell join runs as a sort-merge join, where a hot cell can be split by adaptive skew handling since
    the index holds exactly one row per cell.
    """
    w = F.col("max_lon") - F.col("min_lon")
    h = F.col("max_lat") - F.col("min_lat")
    e = F.size("edges").cast("double")
    m = parts.agg(
        F.min("min_lon").alias("x0"), F.max("max_lon").alias("x1"),
        F.min("min_lat").alias("y0"), F.max("max_lat").alias("y1"),
        F.sum(e * w * h).alias("ewh"), F.sum(e * (w + h)).alias("ew"), F.sum(e).alias("e"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if m is None or m["x0"] is None:
        return ZoneIndex(F.broadcast(zone_index(parts, cell)[0]), cell)
    levels = max(0, math.ceil(math.log2(max(m["x1"] - m["x0"], m["y1"] - m["y0"], cell) / cell / coarse_cells)))
    size = cell * 2**levels
    # edges x (w/size + 2) x (h/size + 2) summed over parts, 32 bytes an edge, 96 a candidate
    edge_cells = m["ewh"] / size**2 + 2 * m["ew"] / size + 4 * m["e"]
    part_cells = m["n"] * ((m["x1"] - m["x0"]) / size + 2) * ((m["y1"] - m["y0"]) / size + 2)
    index, directory = zone_index(parts, size, levels)
    if directory is None:
        fits = 32 * edge_cells + 96 * part_cells <= limit_bytes
        return ZoneIndex(F.broadcast(index) if fits else index, size, shuffled=not fits)
    # the coarsest grid is bounded, so its directory always fits
    return ZoneIndex(index, size, F.broadcast(directory), shuffled=True)


def _holding(x: str, y: str) -> Column:
    """Candidates of ``_cands`` whose part holds the point strictly inside (SQL column names)."""
    inside = point_in_edges_sql(x, y, "c.edges")
    return F.expr(
        f"filter(_cands, c -> c.full OR ({x} >= c.min_lon AND {x} <= c.max_lon AND {y} >= c.min_lat "
        f"AND {y} <= c.max_lat AND {inside}))"
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _candidates(points: DataFrame, lat: str, lon: str, index: ZoneIndex, how: str) -> DataFrame:
    """Joins each point to the candidates of its cell; if they are shuffled, points without coordinates go to all tasks."""
    la, lo = F.col(lat), F.col(lon)
    ok = _valid_coordinate(la, lo)
    own = [_quoted(c) for c, kind in points.dtypes if "map<" not in kind] if index.shuffled else []
    spread = F.pmod(F.xxhash64(*own), F.lit(1 << 16)) if own else F.lit(0)
    tagged = points.withColumn("_cx", F.when(ok, _cell(lo, index.cell)).otherwise(F.lit(NOWHERE))).withColumn(
        "_cy", F.when(ok, _cell(la, index.cell)).otherwise(spread)).withColumn("_level", F.lit(0))
    if index.directory is not None:
        size = F.lit(index.cell) / F.pow(F.lit(2), "_level").cast("long")
        tagged = tagged.drop("_level").join(index.directory, ["_cx", "_cy"], "left").withColumns({
            "_cx": F.when(F.col("_level") > 0, F.floor(lo / size)).otherwise(F.col("_cx")),
            "_cy": F.when(F.col("_level") > 0, F.floor(la / size)).otherwise(F.col("_cy")),
            "_level": F.coalesce("_level", F.lit(0))})
    return tagged.join(index.index, ["_level", "_cx", "_cy"], how)


def assign_zones(
    points: DataFrame,
    parts: DataFrame | None = None,
    lat: str = "lat",
    lon: str = "lon",
    cell: float = ZONE_CELL_DEGREES,
    index: ZoneIndex | None = None,
) -> DataFrame:
    """Adds ``feature_no``, ``qnr`` and ``qname`` of the zone holding each point.

    A point is in a feature if it lies strictly inside one part's outer ring and outside its
    holes; edges and vertices are outside, ring orientation does not matter. Where features
    overlap the highest ``feature_no`` wins, even if its name is null. Unmatched points and
    null or NaN coordinates get nulls. Every input row is kept, repeats included.
    """
    index = index or build_zone_index(parts, cell)
    tagged = _candidates(points, lat, lon, index, "left")
    # a generator of one row: later filters on the zone cannot pass it and repeat the test
    winner = F.explode_outer(F.slice(_holding(_quoted(lon), _quoted(lat)), 1, 1))
    return tagged.select(*[F.col(c) for c in points.columns], winner.alias("_win")).select(
        *[F.col(c) for c in points.columns],
        F.col("_win.feature_no").alias("feature_no"),
        F.col("_win.qnr").alias("qnr"),
        F.col("_win.qname").alias("qname"),
    )


def match_all_zones(
    points: DataFrame,
    parts: DataFrame | None = None,
    lat: str = "lat",
    lon: str = "lon",
    cell: float = ZONE_CELL_DEGREES,
    index: ZoneIndex | None = None,
) -> DataFrame:
    """Every (point row, feature) pair where the feature holds the point, with the match count.

    A feature matched by two of its parts is listed once. Points with no match give no row.
    """
    index = index or build_zone_index(parts, cell)
    tagged = _candidates(points, lat, lon, index, "inner")
    features = F.array_distinct(
        F.transform(_holding(_quoted(lon), _quoted(lat)),
                    lambda c: F.struct(c.feature_no.alias("feature_no"), c.qnr.alias("qnr")))
    )
    return (
        tagged.withColumn("_m", features)
        .withColumn("n_matches", F.size("_m").cast("int"))
        .select(*[F.col(c) for c in points.columns], "n_matches", F.explode("_m").alias("_f"))
        .select(*points.columns, F.col("_f.feature_no").alias("feature_no"), F.col("_f.qnr").alias("qnr"), "n_matches")
    )
