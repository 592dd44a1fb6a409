"""Geometry column builders: GeoJSON parsing, edges, point-in-polygon and reprojection.

Polygons are plain arrays, ``parts -> rings -> vertices -> [lon, lat]``, so everything runs
as built-in Spark expressions (higher-order functions) without a geometry library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobilake.config import LV95, WGS84, BoundingBox

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def box_bounds(lat: Column | str, lon: Column | str, box: BoundingBox) -> Column:
    """Strictly inside the box, as plain comparisons that reach the Parquet scan; for filters, where
    null counts as outside. NaN is larger than any bound."""
    la, lo = _col(lat), _col(lon)
    return (la > box.min_lat) & (la < box.max_lat) & (lo > box.min_lon) & (lo < box.max_lon)


def within_box(lat: Column | str, lon: Column | str, box: BoundingBox) -> Column:
    """Strictly inside the box on all four sides; null or NaN coordinates fail."""
    return F.coalesce(box_bounds(lat, lon, box), F.lit(False))


def parse_geometry(geometry_type: Column | str, coordinates: Column | str) -> Column:
    """GeoJSON ``coordinates`` text to polygon parts, whatever the geometry type.

    A Polygon becomes a single part; a MultiPolygon keeps its parts in order. Other types
    and unreadable text give null.
    """
    t, c = _col(geometry_type), _col(coordinates)
    return (
        F.when(t == "Polygon", F.array(F.from_json(c, POLYGON)))
        .when(t == "MultiPolygon", F.from_json(c, MULTIPOLYGON))
    )


def geometry_to_geojson(geometry_type: Column | str, coordinates: Column | str) -> Column:
    """GeoJSON object text; the coordinates are re-serialised from their parsed numbers."""
    t, c = _col(geometry_type), _col(coordinates)
    return F.when(
        t == "Polygon", F.to_json(F.struct(t.alias("type"), F.from_json(c, POLYGON).alias("coordinates")))
    ).when(
        t == "MultiPolygon",
        F.to_json(F.struct(t.alias("type"), F.from_json(c, MULTIPOLYGON).alias("coordinates"))),
    )


def ring_edges(ring: Column) -> Column:
    """Edges of one ring as ``struct(x1, y1, x2, y2)``; the last vertex is joined to the first."""
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            ring[i][0].alias("x1"),
            ring[i][1].alias("y1"),
            ring[F.pmod(i + 1, n)][0].alias("x2"),
            ring[F.pmod(i + 1, n)][1].alias("y2"),
        ),
    )


def part_edges(rings: Column) -> Column:
    """All edges of a polygon part, outer ring and holes together."""
    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 0), ring_edges))


def ring_envelope(ring: Column) -> tuple[Column, Column, Column, Column]:
    """(min_lon, max_lon, min_lat, max_lat) of a ring."""
    xs = F.transform(ring, lambda v: v[0])
    ys = F.transform(ring, lambda v: v[1])
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


def point_in_edges_sql(x: str, y: str, edges: str) -> str:
    """SQL text of :func:`point_in_edges` over SQL expressions ``x``, ``y`` and ``edges``."""
    cross = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    crossings = f"size(filter({edges}, e -> ((e.y1 > {y}) <> (e.y2 > {y})) AND (({cross} > 0) = (e.y2 > e.y1))))"
    on_boundary = (
        f"exists({edges}, e -> {cross} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) "
        f"AND {y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2))"
    )
    return f"(pmod({crossings}, 2) = 1 AND NOT {on_boundary})"


def point_in_edges(x: str, y: str, edges: str) -> Column:
    """Even-odd ray casting over a part's edges; true only strictly inside.

    For an edge and ``c = (x2-x1)*(y-y1) - (y2-y1)*(x-x1)`` the rightward ray crosses it when
    the edge straddles ``y`` and ``c`` has the edge's direction sign. A point with ``c == 0``
    inside the edge's own box lies on the boundary and is outside. There is no division, so
    horizontal edges need no special case. Holes are excluded because their edges count too.
    Arguments are SQL expressions (column names or arithmetic); the predicate is built as one
    SQL expression, which keeps plan construction cheap.
    """
    return F.expr(point_in_edges_sql(x, y, edges))


# Swiss LV95 (EPSG:2056) <-> WGS84 by the published swisstopo approximate formulas.
# Auxiliary values are in units of 10000 arc-seconds (geographic) and 1000 km (projected).


def _wgs84_to_lv95_aux(lam: Column, phi: Column) -> tuple[Column, Column]:
    """(E, N) in metres from auxiliary longitude and latitude."""
    e = (
        F.lit(2600072.37)
        + F.lit(211455.93) * lam
        - F.lit(10938.51) * lam * phi
        - F.lit(0.36) * lam * phi * phi
        - F.lit(44.54) * lam * lam * lam
    )
    n = (
        F.lit(1200147.07)
        + F.lit(308807.95) * phi
        + F.lit(3745.25) * lam * lam
        + F.lit(76.63) * phi * phi
        - F.lit(194.56) * lam * lam * phi
        + F.lit(119.79) * phi * phi * phi
    )
    return e, n


def wgs84_to_lv95(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Longitude/latitude in degrees to LV95 easting/northing in metres."""
    lam = (lon * 3600 - F.lit(26782.5)) / 10000
    phi = (lat * 3600 - F.lit(169028.66)) / 10000
    return _wgs84_to_lv95_aux(lam, phi)


def lv95_to_wgs84(e: Column, n: Column, refine_steps: int = 3) -> tuple[Column, Column]:
    """LV95 easting/northing in metres to longitude/latitude in degrees.

    Starts from the approximate inverse formulas and refines with a few Newton-like steps
    against the forward formulas, so a forward-then-inverse round trip is exact to far below
    a micro-degree (the plain approximate inverse alone is only good to about a metre).
    """
    y = (e - F.lit(2600000)) / 1000000
    x = (n - F.lit(1200000)) / 1000000
    lam = (
        F.lit(2.6779094)
        + F.lit(4.728982) * y
        + F.lit(0.791484) * y * x
        + F.lit(0.1306) * y * x * x
        - F.lit(0.0436) * y * y * y
    )
    phi = (
        F.lit(16.9023892)
        + F.lit(3.238272) * x
        - F.lit(0.270978) * y * y
        - F.lit(0.002528) * x * x
        - F.lit(0.0447) * y * y * x
        - F.lit(0.0140) * x * x * x
    )
    # lam and phi are in units of 10000": to the forward formulas' auxiliary units.
    start = F.struct(
        ((lam * 10000 - F.lit(26782.5)) / 10000).alias("lam"),
        ((phi * 10000 - F.lit(169028.66)) / 10000).alias("phi"),
    )

    def step(acc: Column, _: Column) -> Column:
        lam_a, phi_a = acc["lam"], acc["phi"]
        e_hat, n_hat = _wgs84_to_lv95_aux(lam_a, phi_a)
        de_dlam = (
            F.lit(211455.93) - F.lit(10938.51) * phi_a - F.lit(0.36) * phi_a * phi_a
            - F.lit(133.62) * lam_a * lam_a
        )
        de_dphi = -F.lit(10938.51) * lam_a - F.lit(0.72) * lam_a * phi_a
        dn_dlam = F.lit(7490.5) * lam_a - F.lit(389.12) * lam_a * phi_a
        dn_dphi = (
            F.lit(308807.95) + F.lit(153.26) * phi_a - F.lit(194.56) * lam_a * lam_a
            + F.lit(359.37) * phi_a * phi_a
        )
        det = de_dlam * dn_dphi - de_dphi * dn_dlam
        re, rn = e - e_hat, n - n_hat
        return F.struct(
            (lam_a + (re * dn_dphi - rn * de_dphi) / det).alias("lam"),
            (phi_a + (rn * de_dlam - re * dn_dlam) / det).alias("phi"),
        )

    solved = F.aggregate(F.sequence(F.lit(1), F.lit(refine_steps)), start, step) if refine_steps else start
    lon = (solved["lam"] * 10000 + F.lit(26782.5)) / 3600
    lat = (solved["phi"] * 10000 + F.lit(169028.66)) / 3600
    return lon, lat


def reproject_polygon(polygon: Column, source_crs: str) -> Column:
    """Converts every vertex of ``parts -> rings -> vertices`` to WGS84 ``[lon, lat]``."""
    if source_crs == WGS84:
        return polygon
    if source_crs != LV95:
        raise ValueError(f"unsupported source reference system: {source_crs}")

    def vertex(v: Column) -> Column:
        lon, lat = lv95_to_wgs84(v[0], v[1])
        return F.array(lon, lat)

    return F.transform(polygon, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))


def project_polygon_to_lv95(polygon: Column) -> Column:
    """Converts every WGS84 vertex to LV95 ``[E, N]`` by the forward approximate formulas."""

    def vertex(v: Column) -> Column:
        e, n = wgs84_to_lv95(v[0], v[1])
        return F.array(e, n)

    return F.transform(polygon, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
