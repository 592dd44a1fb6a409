"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete statement over the landed tables, registered as views under
their own names (``vehicle_status``, ``station_status_docs``, ``station_info``,
``provider_docs``, ``weather_docs``, ``zone_features``). The statements are written
independently of the Spark plans: snapshot lookups use ``ASOF`` joins, the zone test is an
explicit edge table joined to distinct points, and reading ids come from row order. The
tests compare every job with its statement; the warehouse statements use the same default
run date as the jobs (the latest local day of a rounded weather hour).
"""

from __future__ import annotations

FREE_FLOAT = "('lumo-escooter', 'vantra', 'zeppi-scooters')"
RELEVANT = "('E-Scooter', 'Bike', 'E-Bike', 'E-CargoBike')"
STATION_TYPES = "('Bike', 'E-Bike', 'E-CargoBike')"


def box(lat: str, lon: str) -> str:
    """Strictly inside the city box; NaN fails."""
    return (
        f"({lat} > 47.31460345103779 AND {lat} < 47.43742324709611 AND "
        f"{lon} > 8.440539921109622 AND {lon} < 8.634235720318037 AND NOT isnan({lat}) AND NOT isnan({lon}))"
    )


def local(epoch: str, offset_hours: int = 1) -> str:
    """Epoch seconds as UTC wall clock plus the offset."""
    return f"make_timestamp(({epoch} + {offset_hours * 3600})::BIGINT * 1000000)"


def nearest(ts: str) -> str:
    return f"date_trunc('hour', {ts} + INTERVAL 30 MINUTE)"


PROVIDERS_CTE = """
prov_rec AS (
  SELECT d.doc_id AS doc_id, d.last_updated AS doc_time, p.provider_id AS provider_id,
         p.name AS provider_name, p.vehicle_type AS vehicle_type, p.operator AS operator
  FROM provider_docs d, UNNEST(d.data.providers) AS t(p)
),
prov_times AS (SELECT DISTINCT last_updated AS doc_time FROM provider_docs),
prov_latest AS (SELECT * FROM prov_rec WHERE doc_time = (SELECT max(last_updated) FROM provider_docs))
"""


def in_force(name: str, source: str, times: str = "prov_times", time_col: str = "doc_time",
             out: str = "_force") -> str:
    """``source`` rows with the snapshot time in force at their ``last_updated``."""
    return f"""
{name} AS (
  SELECT x.*, COALESCE(pt.{time_col}, (SELECT min({time_col}) FROM {times})) AS {out}
  FROM {source} x ASOF LEFT JOIN {times} pt ON x.last_updated >= pt.{time_col}
)"""


ZONE_CTE = """
zfeat AS (
  SELECT feature_no, properties.qnr AS qnr, properties.qname AS qname, properties.kname AS kname,
         properties.knr AS knr,
         CASE geometry.type
           WHEN 'Polygon' THEN [TRY_CAST(geometry.coordinates AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN TRY_CAST(geometry.coordinates AS DOUBLE[][][][])
         END AS poly
  FROM zone_features
),
zparts0 AS (SELECT feature_no, qnr, poly, UNNEST(range(len(poly))) AS part FROM zfeat WHERE poly IS NOT NULL),
zparts AS (SELECT feature_no, qnr, part, poly[part + 1] AS rings FROM zparts0 WHERE len(poly[part + 1]) > 0),
zenv AS (
  SELECT feature_no, part, qnr, rings,
         list_min(list_transform(rings[1], lambda v: v[1])) AS min_lon,
         list_max(list_transform(rings[1], lambda v: v[1])) AS max_lon,
         list_min(list_transform(rings[1], lambda v: v[2])) AS min_lat,
         list_max(list_transform(rings[1], lambda v: v[2])) AS max_lat
  FROM zparts
),
zrings AS (SELECT feature_no, part, rings, UNNEST(range(len(rings))) AS ri FROM zparts),
zverts AS (
  SELECT feature_no, part, ri, rings[ri + 1] AS ring, UNNEST(range(len(rings[ri + 1]))) AS vi FROM zrings
),
zedges AS (
  SELECT feature_no, part,
         ring[vi + 1][1] AS x1, ring[vi + 1][2] AS y1,
         ring[(vi + 1) % len(ring) + 1][1] AS x2, ring[(vi + 1) % len(ring) + 1][2] AS y2
  FROM zverts
)
"""


def zone_tests(points: str) -> str:
    """CTEs ``zinside`` (lat, lon, feature_no) and ``zwin`` (lat, lon, feature_no) over ``points``."""
    return f"""
zpts AS (
  SELECT DISTINCT lat, lon FROM {points}
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
),
zcand AS (
  SELECT p.lat, p.lon, e.feature_no, e.part FROM zpts p JOIN zenv e
    ON p.lon >= e.min_lon AND p.lon <= e.max_lon AND p.lat >= e.min_lat AND p.lat <= e.max_lat
),
ztests AS (
  SELECT c.lat, c.lon, c.feature_no, c.part,
         sum(CASE WHEN ((g.y1 > c.lat) <> (g.y2 > c.lat))
                   AND ((((g.x2 - g.x1) * (c.lat - g.y1) - (g.y2 - g.y1) * (c.lon - g.x1)) > 0) = (g.y2 > g.y1))
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or(((g.x2 - g.x1) * (c.lat - g.y1) - (g.y2 - g.y1) * (c.lon - g.x1)) = 0
                 AND c.lon >= least(g.x1, g.x2) AND c.lon <= greatest(g.x1, g.x2)
                 AND c.lat >= least(g.y1, g.y2) AND c.lat <= greatest(g.y1, g.y2)) AS on_edge
  FROM zcand c JOIN zedges g ON g.feature_no = c.feature_no AND g.part = c.part
  GROUP BY c.lat, c.lon, c.feature_no, c.part
),
zinside AS (SELECT DISTINCT lat, lon, feature_no FROM ztests WHERE crossings % 2 = 1 AND NOT on_edge),
zwin AS (SELECT lat, lon, max(feature_no) AS feature_no FROM zinside GROUP BY lat, lon)
"""


RUN_DAY_CTE = f"""
rd AS (SELECT max(CAST({nearest(local('dt'))} AS DATE)) - 1 AS day FROM weather_docs)
"""

LAKE_FREE_FLOAT_CTE = f"""
veh AS (SELECT * FROM vehicle_status WHERE provider_id IN {FREE_FLOAT} AND {box('lat', 'lon')}),
{in_force('veh_f', 'veh')},
veh_p AS (
  SELECT v.* FROM veh_f v JOIN prov_rec r ON r.doc_time = v._force AND r.provider_id = v.provider_id
),
{zone_tests('veh_p')},
lff AS (
  SELECT v.bike_id AS vehicle_id, v.provider_id, v.lat, v.lon, v.is_disabled, v.is_reserved,
         {local('v.last_updated')} AS last_updated, z.qname, CAST(z.qnr AS INT) AS qnr
  FROM veh_p v JOIN zwin w ON w.lat = v.lat AND w.lon = v.lon JOIN zfeat z ON z.feature_no = w.feature_no
  WHERE z.qname IS NOT NULL
)
"""

STATION_RECORDS_CTE = """
recs AS (
  SELECT d.doc_id AS doc_id, d.last_updated AS last_updated, s.station_id AS station_id,
         s.provider_id AS provider_id, s.is_installed AS is_installed, s.is_renting AS is_renting,
         s.is_returning AS is_returning, s.num_bikes_available AS num_bikes_available
  FROM station_status_docs d, UNNEST(d.data.stations) AS t(s)
)
"""

LAKE_STATION_STATUS_CTE = f"""
{STATION_RECORDS_CTE},
{in_force('recs_f', 'recs')},
recs_p AS (
  SELECT r.* FROM recs_f r JOIN prov_rec p
    ON p.doc_time = r._force AND p.provider_id = r.provider_id AND p.vehicle_type IN {STATION_TYPES}
),
stn_times AS (SELECT DISTINCT last_updated AS snap_time FROM station_info),
{in_force('recs_s', 'recs_p', 'stn_times', 'snap_time', '_snap')},
lss AS (
  SELECT r.station_id, r.is_installed, r.is_renting, r.is_returning,
         r.num_bikes_available AS number_vehicles_available, {local('r.last_updated')} AS last_updated
  FROM recs_s r JOIN station_info si ON si.last_updated = r._snap AND si.station_id = r.station_id
  WHERE {box('si.lat', 'si.lon')}
)
"""

LAKE_STATION_LOC_CTE = f"""
stn AS (
  SELECT * FROM station_info
  WHERE last_updated = (SELECT max(last_updated) FROM station_info) AND {box('lat', 'lon')}
),
stn_p AS (
  SELECT s.* FROM stn s JOIN prov_latest p ON p.provider_id = s.provider_id AND p.vehicle_type IN {RELEVANT}
),
{zone_tests('stn_p')},
lsl AS (
  SELECT s.station_id, s.name, s.provider_id, s.lat, s.lon, z.qname, CAST(z.qnr AS INT) AS qnr
  FROM stn_p s JOIN zwin w ON w.lat = s.lat AND w.lon = s.lon JOIN zfeat z ON z.feature_no = w.feature_no
  WHERE z.qname IS NOT NULL
)
"""

WEATHER_CTE = f"""
wdocs AS MATERIALIZED (SELECT CAST(row_number() OVER () AS INT) AS id, * FROM weather_docs),
lw AS (
  SELECT id, CAST(main.temp AS VARCHAR) AS temperature, CAST(weather[1].id AS VARCHAR) AS weather_id,
         CAST(coord.lat AS VARCHAR) AS lat, CAST(coord.lon AS VARCHAR) AS lon,
         CAST(main.feels_like AS VARCHAR) AS temp_fees_like, {local('dt')} AS time_request
  FROM wdocs
),
lwi AS (
  SELECT CAST(weather[1].id AS VARCHAR) AS weather_id, weather[1].description AS description,
         weather[1].main AS main
  FROM weather_docs
),
cat AS (SELECT DISTINCT weather_id, description, main FROM lwi),
wwc AS (
  SELECT w.id AS weather_id, {nearest('w.time_request')} AS nearest_hour, c.description, c.main,
         TRY_CAST(w.temperature AS DOUBLE) AS temperature, TRY_CAST(w.temp_fees_like AS DOUBLE) AS temp_feels_like
  FROM lw w LEFT JOIN cat c ON c.weather_id = w.weather_id
)
"""


def _fact_ctes(day_filter: str, weather: str = "wwc") -> str:
    """CTEs through ``fact``; ``day_filter`` is a predicate on a ``nearest_hour`` column."""
    return f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {RUN_DAY_CTE}, {LAKE_FREE_FLOAT_CTE}, {LAKE_STATION_STATUS_CTE},
{LAKE_STATION_LOC_CTE.replace('zpts', 'spts').replace('zcand', 'scand').replace('ztests', 'stests').replace('zinside', 'sinside').replace('zwin', 'swin')},
{WEATHER_CTE},
lprov AS (SELECT provider_id, provider_name AS name, vehicle_type, operator FROM prov_rec),
dprov AS (SELECT DISTINCT provider_id, name, vehicle_type FROM lprov WHERE vehicle_type IN {RELEVANT}),
ffc AS (
  SELECT provider_id, {nearest('last_updated')} AS nearest_hour, qnr, count(*) AS count
  FROM lff WHERE is_disabled = false AND {day_filter.format(h=nearest('last_updated'))}
  GROUP BY ALL
),
shs AS (
  SELECT {nearest('last_updated')} AS nearest_hour, station_id, CAST(sum(number_vehicles_available) AS BIGINT) AS sum
  FROM lss WHERE is_renting = true AND {day_filter.format(h=nearest('last_updated'))}
  GROUP BY ALL
),
slook AS (
  SELECT DISTINCT s.station_id, s.name AS station_name, s.provider_id, p.name AS provider_name, p.vehicle_type, s.qnr
  FROM lsl s LEFT JOIN (SELECT DISTINCT provider_id, name, vehicle_type FROM lprov) p ON p.provider_id = s.provider_id
  WHERE p.vehicle_type IN {RELEVANT}
),
sroll AS (
  SELECT h.nearest_hour, l.provider_id, l.qnr, CAST(COALESCE(sum(h.sum), 0) AS BIGINT) AS sum
  FROM shs h JOIN slook l ON l.station_id = h.station_id
  WHERE h.nearest_hour IS NOT NULL AND l.provider_id IS NOT NULL AND l.qnr IS NOT NULL
  GROUP BY ALL
),
dw AS (SELECT * FROM {weather} WHERE {day_filter.format(h='nearest_hour')}),
fact AS (
  SELECT f.provider_id, f.nearest_hour, CAST(w.weather_id AS INT) AS weather_id, CAST(f.qnr AS INT) AS location_id,
         CAST(f.count AS INT) AS no_of_vehicles
  FROM ffc f LEFT JOIN dprov p ON p.provider_id = f.provider_id JOIN dw w ON w.nearest_hour = f.nearest_hour
  UNION ALL
  SELECT s.provider_id, s.nearest_hour, CAST(w.weather_id AS INT), CAST(s.qnr AS INT), CAST(s.sum AS INT)
  FROM sroll s JOIN dprov p ON p.provider_id = s.provider_id JOIN dw w ON w.nearest_hour = s.nearest_hour
)
"""


ONE_DAY = "CAST({h} AS DATE) = (SELECT day FROM rd)"
ALL_DAYS = "TRUE"

# ---- feed readers ---------------------------------------------------------------------------

READ_VEHICLE_FEED_SQL = f"""
SELECT bike_id, provider_id, lat, lon, is_disabled, is_reserved, {local('last_updated')} AS snapshot_time
FROM vehicle_status
"""

READ_STATION_STATUS_FEED_SQL = f"""
WITH {STATION_RECORDS_CTE}
SELECT doc_id, station_id, provider_id, is_installed, is_renting, is_returning, num_bikes_available,
       {local('last_updated')} AS snapshot_time
FROM recs
"""

READ_STATION_INFO_FEED_SQL = f"""
SELECT station_id, name, lat, lon, provider_id, {local('last_updated')} AS snapshot_time FROM station_info
"""

READ_PROVIDER_FEED_SQL = """
SELECT d.doc_id, d.last_updated, p.provider_id, p.name, p.vehicle_type, p.operator
FROM provider_docs d, UNNEST(d.data.providers) AS t(p)
"""

READ_WEATHER_FEED_SQL = """
SELECT dt, main.temp AS temp, main.feels_like AS feels_like, coord.lat AS lat, coord.lon AS lon,
       weather[1].id AS condition_id
FROM weather_docs
"""

READ_CONDITION_FEED_SQL = """
SELECT dt, weather[1].id AS condition_id, weather[1].description AS description, weather[1].main AS main
FROM weather_docs
"""

READ_ZONE_FEATURES_SQL = """
SELECT feature_no, properties.qname AS qname, properties.qnr AS qnr, properties.kname AS kname,
       properties.knr AS knr, geometry.type AS geometry_type, geometry.coordinates AS coordinates
FROM zone_features
"""

# ---- lake ----------------------------------------------------------------------------------

LAKE_FREE_FLOAT_LOC_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_FREE_FLOAT_CTE}
SELECT * FROM lff
"""

LAKE_STATION_STATUS_SQL = f"""
WITH {PROVIDERS_CTE}, {LAKE_STATION_STATUS_CTE}
SELECT * FROM lss
"""

LAKE_STATION_LOC_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_STATION_LOC_CTE}
SELECT * FROM lsl
"""

LAKE_PROVIDERS_SQL = """
SELECT p.provider_id, p.name, p.vehicle_type, p.operator
FROM provider_docs d, UNNEST(d.data.providers) AS t(p)
"""

LAKE_WEATHER_SQL = f"""
WITH {WEATHER_CTE}
SELECT id, temperature, weather_id, lat, lon, temp_fees_like, time_request FROM lw
"""

LAKE_WEATHER_INFO_SQL = f"""
WITH {WEATHER_CTE}
SELECT weather_id, description, main FROM lwi
"""

WEATHER_SERIAL_IDS_SQL = f"""
WITH {WEATHER_CTE}
SELECT id, time_request FROM lw
"""

LAKE_FREE_FLOAT_LEGACY_SQL = f"""
WITH {PROVIDERS_CTE},
veh AS (SELECT * FROM vehicle_status WHERE provider_id IN {FREE_FLOAT} AND {box('lat', 'lon')}),
{in_force('veh_f', 'veh')}
SELECT v.bike_id AS vehicle_id, v.provider_id, v.lat, v.lon, v.is_disabled, v.is_reserved,
       {local('v.last_updated', 2)} AS last_updated
FROM veh_f v JOIN prov_rec r ON r.doc_time = v._force AND r.provider_id = v.provider_id
"""

LAKE_EBIKE_PILOT_SQL = f"""
WITH {PROVIDERS_CTE},
veh AS (SELECT * FROM vehicle_status WHERE {box('lat', 'lon')}),
{in_force('veh_f', 'veh')}
SELECT v.bike_id AS id, v.lat, v.lon, v.is_disabled, v.is_reserved, v.provider_id,
       {local('v.last_updated', 2)} AS last_updated
FROM veh_f v JOIN prov_rec r
  ON r.doc_time = v._force AND r.provider_id = v.provider_id AND r.vehicle_type = 'E-Bike'
"""

MAP_LAYER_STATIONS_SQL = f"""
WITH {PROVIDERS_CTE}, {STATION_RECORDS_CTE},
stn AS (SELECT * FROM station_info WHERE last_updated = (SELECT max(last_updated) FROM station_info))
SELECT s.lat, s.lon, r.provider_id, p.vehicle_type
FROM recs r
JOIN prov_latest p ON p.provider_id = r.provider_id AND p.vehicle_type IN {RELEVANT}
JOIN stn s ON s.station_id = r.station_id
WHERE {box('s.lat', 's.lon')}
"""

MAP_LAYER_FREE_FLOAT_SQL = f"""
WITH {PROVIDERS_CTE}
SELECT v.lat, v.lon, v.provider_id, p.vehicle_type
FROM vehicle_status v JOIN prov_latest p ON p.provider_id = v.provider_id AND p.vehicle_type IN {RELEVANT}
WHERE {box('v.lat', 'v.lon')}
"""

LAKE_PREVIEW_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_FREE_FLOAT_CTE}
SELECT vehicle_id, provider_id, lat, lon, last_updated, qnr FROM lff
ORDER BY last_updated NULLS FIRST, vehicle_id NULLS FIRST, provider_id NULLS FIRST, lat NULLS FIRST,
         lon NULLS FIRST, qnr NULLS FIRST
LIMIT 5
"""

# ---- zones ---------------------------------------------------------------------------------

ASSIGN_ZONES_SQL = f"""
WITH {ZONE_CTE}, {zone_tests('vehicle_status')}
SELECT v.bike_id, v.provider_id, v.last_updated, v.lat, v.lon, w.feature_no, z.qnr, z.qname
FROM vehicle_status v LEFT JOIN zwin w ON w.lat = v.lat AND w.lon = v.lon
LEFT JOIN zfeat z ON z.feature_no = w.feature_no
"""

ZONE_MATCH_ALL_SQL = f"""
WITH {ZONE_CTE}, pts AS (SELECT DISTINCT station_id, lat, lon FROM station_info), {zone_tests('pts')},
counted AS (SELECT lat, lon, CAST(count(*) AS INT) AS n_matches FROM zinside GROUP BY lat, lon)
SELECT p.station_id, p.lat, p.lon, i.feature_no, z.qnr, c.n_matches
FROM pts p JOIN zinside i ON i.lat = p.lat AND i.lon = p.lon
JOIN counted c ON c.lat = p.lat AND c.lon = p.lon
JOIN zfeat z ON z.feature_no = i.feature_no
"""

ZONE_GEOMETRY_PARTS_SQL = f"""
WITH {ZONE_CTE}
SELECT feature_no, CAST(part AS INT) AS part, qnr, CAST(len(rings) AS INT) AS n_rings,
       CAST(list_sum(list_transform(rings, lambda r: len(r))) AS INT) AS n_vertices,
       min_lon, max_lon, min_lat, max_lat
FROM zenv
"""

ZONE_GEOJSON_TEXT_SQL = """
SELECT feature_no, properties.qnr AS qnr,
       CAST(json_object('type', geometry.type, 'coordinates', json(geometry.coordinates)) AS VARCHAR) AS geojson
FROM zone_features
"""

DIM_LOCATION_SQL = f"""
WITH {ZONE_CTE}
SELECT qname, qnr, kname, knr, poly AS polygon FROM zfeat
"""

# ---- warehouse -----------------------------------------------------------------------------

FREE_FLOAT_HOURLY_COUNT_SQL = _fact_ctes(ONE_DAY) + "SELECT provider_id, nearest_hour, qnr, count FROM ffc"
STATION_HOURLY_SUM_SQL = _fact_ctes(ONE_DAY) + "SELECT nearest_hour, station_id, sum FROM shs"
STATION_LOOKUP_SQL = _fact_ctes(ONE_DAY) + "SELECT * FROM slook"
STATION_ZONE_ROLLUP_SQL = _fact_ctes(ONE_DAY) + "SELECT nearest_hour, provider_id, qnr, sum FROM sroll"
FACT_AVAILABILITY_SQL = _fact_ctes(ONE_DAY) + "SELECT * FROM fact"
FACT_AVAILABILITY_ALL_DAYS_SQL = _fact_ctes(ALL_DAYS) + "SELECT * FROM fact"
FACT_AVAILABILITY_ONE_READING_SQL = (
    _fact_ctes(ONE_DAY, "wone").replace(
        "dw AS (", "wone AS (SELECT nearest_hour, min(weather_id) AS weather_id FROM wwc GROUP BY nearest_hour),\ndw AS ("
    )
    + "SELECT * FROM fact"
)

DIM_PROVIDER_SQL = f"""
SELECT DISTINCT p.provider_id, p.name, p.vehicle_type
FROM provider_docs d, UNNEST(d.data.providers) AS t(p) WHERE p.vehicle_type IN {RELEVANT}
"""

CONDITION_CATALOG_SQL = f"WITH {WEATHER_CTE} SELECT * FROM cat"

WEATHER_WITH_CONDITIONS_SQL = f"""
WITH {WEATHER_CTE}
SELECT weather_id, nearest_hour, description, main, temperature, temp_feels_like FROM wwc
"""

DIM_WEATHER_SQL = f"""
WITH {WEATHER_CTE}, {RUN_DAY_CTE}
SELECT weather_id, description, main, temperature, temp_feels_like FROM wwc
WHERE CAST(nearest_hour AS DATE) = (SELECT day FROM rd)
"""


def calendar(h: str) -> str:
    return (
        f"{h} AS nearest_hour, dayname({h}) AS weekday, CAST(week({h}) AS INT) AS week, "
        f"CAST(hour({h}) AS INT) AS hour, CAST(day({h}) AS INT) AS day, CAST(month({h}) AS INT) AS month, "
        f"CAST(year({h}) % 100 AS INT) AS year"
    )


DIM_TIME_SQL = f"""
WITH {WEATHER_CTE}, {RUN_DAY_CTE}
SELECT {calendar('nearest_hour')} FROM wwc WHERE CAST(nearest_hour AS DATE) = (SELECT day FROM rd)
"""

CALENDAR_ATTRIBUTES_SQL = f"""
WITH {WEATHER_CTE}, hours AS (SELECT DISTINCT {nearest('time_request')} AS h FROM lw)
SELECT {calendar('h')} FROM hours
"""

FACT_STAR_JOIN_SQL = _fact_ctes(ALL_DAYS) + f"""
, loc AS (SELECT qnr, qname, kname FROM zfeat)
SELECT f.provider_id, p.name, p.vehicle_type, f.nearest_hour, dayname(t.nearest_hour) AS weekday,
       CAST(hour(t.nearest_hour) AS INT) AS hour, f.weather_id, w.main, w.temperature, f.location_id,
       l.qname, l.kname, f.no_of_vehicles
FROM fact f JOIN dprov p ON p.provider_id = f.provider_id
JOIN wwc w ON w.weather_id = f.weather_id
JOIN (SELECT nearest_hour FROM wwc) t ON t.nearest_hour = f.nearest_hour
JOIN loc l ON l.qnr = f.location_id
"""

# ---- reports -------------------------------------------------------------------------------

AVAILABILITY_BY_CONDITION_SQL = _fact_ctes(ALL_DAYS) + """
, grp AS (SELECT id AS weather_id, weather[1].main AS main FROM wdocs)
SELECT g.main, count(DISTINCT f.nearest_hour) AS n_hours, CAST(sum(f.no_of_vehicles) AS BIGINT) AS vehicles,
       sum(f.no_of_vehicles) / count(DISTINCT f.nearest_hour) AS avg_per_hour
FROM fact f LEFT JOIN grp g ON g.weather_id = f.weather_id
GROUP BY g.main
"""

AVAILABILITY_BY_WEEKDAY_HOUR_SQL = _fact_ctes(ALL_DAYS) + """
SELECT dayname(nearest_hour) AS weekday, CAST(hour(nearest_hour) AS INT) AS hour,
       CAST(sum(no_of_vehicles) AS BIGINT) AS vehicles, count(DISTINCT CAST(nearest_hour AS DATE)) AS n_days,
       sum(no_of_vehicles) / count(DISTINCT CAST(nearest_hour AS DATE)) AS avg_per_day
FROM fact GROUP BY ALL
"""

ZONE_DAILY_AVAILABILITY_SQL = _fact_ctes(ALL_DAYS) + """
, names AS (SELECT qnr, arg_max(qname, feature_no) AS qname, arg_max(kname, feature_no) AS kname
            FROM zfeat WHERE qnr IS NOT NULL GROUP BY qnr),
daily AS (SELECT location_id, CAST(nearest_hour AS DATE) AS day, CAST(sum(no_of_vehicles) AS BIGINT) AS vehicle_hours,
                 count(DISTINCT provider_id) AS n_providers FROM fact GROUP BY ALL)
SELECT d.location_id, d.day, n.qname, n.kname, d.vehicle_hours, d.n_providers
FROM daily d LEFT JOIN names n ON n.qnr = d.location_id
"""

PROVIDER_DAILY_SHARE_SQL = _fact_ctes(ALL_DAYS) + """
, daily AS (SELECT CAST(nearest_hour AS DATE) AS day, provider_id, CAST(sum(no_of_vehicles) AS BIGINT) AS vehicle_hours
            FROM fact GROUP BY ALL)
SELECT day, provider_id, vehicle_hours,
       CASE WHEN sum(vehicle_hours) OVER (PARTITION BY day) <> 0
            THEN vehicle_hours / sum(vehicle_hours) OVER (PARTITION BY day) END AS share
FROM daily
"""

WEATHER_HOUR_COVERAGE_SQL = f"""
WITH {WEATHER_CTE},
hrs AS (SELECT {nearest('w.time_request')} AS h, d.dt FROM lw w JOIN wdocs d ON d.id = w.id),
per AS (SELECT h, count(*) AS n, count(DISTINCT dt) AS nd FROM hrs GROUP BY h),
series AS (SELECT UNNEST(generate_series((SELECT min(h) FROM per), (SELECT max(h) FROM per), INTERVAL 1 HOUR)) AS h)
SELECT s.h AS nearest_hour, CAST(COALESCE(p.n, 0) AS BIGINT) AS n_readings,
       CAST(COALESCE(p.nd, 0) AS BIGINT) AS n_distinct_dt,
       CASE WHEN COALESCE(p.n, 0) = 0 THEN 'missing' WHEN p.n = 1 THEN 'ok' ELSE 'repeated' END AS status
FROM series s LEFT JOIN per p ON p.h = s.h
"""

PROVIDER_VARIANT_AUDIT_SQL = f"""
WITH {PROVIDERS_CTE},
per AS (
  SELECT provider_id, CAST(count(DISTINCT (provider_name, vehicle_type)) AS INT) AS n_variants,
         list_sort(list_distinct(list(provider_name) FILTER (WHERE provider_name IS NOT NULL))) AS names,
         list_sort(list_distinct(list(vehicle_type) FILTER (WHERE vehicle_type IS NOT NULL))) AS types,
         CAST(count(DISTINCT doc_id) AS INT) AS n_documents
  FROM prov_rec GROUP BY provider_id
)
SELECT * FROM per WHERE n_variants > 1
"""

UNZONED_POINTS_SQL = f"""
WITH {ZONE_CTE}, inbox AS (SELECT provider_id, lat, lon FROM vehicle_status WHERE {box('lat', 'lon')}),
{zone_tests('inbox')}
SELECT i.provider_id, count(*) AS n_in_box, count(*) FILTER (WHERE w.feature_no IS NULL) AS n_no_zone,
       count(*) FILTER (WHERE w.feature_no IS NOT NULL AND z.qname IS NULL) AS n_null_name
FROM inbox i LEFT JOIN zwin w ON w.lat = i.lat AND w.lon = i.lon LEFT JOIN zfeat z ON z.feature_no = w.feature_no
GROUP BY i.provider_id
"""

STATION_STATUS_WITHOUT_LOCATION_SQL = f"""
WITH {STATION_RECORDS_CTE}
SELECT station_id, min(provider_id) AS provider_id, count(*) AS n_records, min(last_updated) AS first_seen,
       max(last_updated) AS last_seen
FROM recs WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_info WHERE station_id IS NOT NULL)
GROUP BY station_id
"""

VEHICLE_FEED_VALIDATION_SQL = f"""
WITH known AS (SELECT DISTINCT p.provider_id FROM provider_docs d, UNNEST(d.data.providers) AS t(p)),
tagged AS (
  SELECT CASE
    WHEN bike_id IS NULL THEN 'null_bike_id'
    WHEN provider_id IS NULL THEN 'null_provider'
    WHEN provider_id NOT IN (SELECT provider_id FROM known WHERE provider_id IS NOT NULL) THEN 'unknown_provider'
    WHEN lat IS NULL OR lon IS NULL THEN 'null_coordinate'
    WHEN isnan(lat) OR isnan(lon) THEN 'nan_coordinate'
    WHEN NOT {box('lat', 'lon')} THEN 'outside_box'
    WHEN is_disabled IS NULL THEN 'null_flag'
    ELSE 'valid' END AS reason
  FROM vehicle_status
)
SELECT reason, count(*) AS n_rows FROM tagged GROUP BY reason
"""

STATION_STATUS_VALIDATION_SQL = f"""
WITH {STATION_RECORDS_CTE},
caps AS (SELECT DISTINCT station_id, last_updated AS t, capacity FROM station_info),
first_cap AS (SELECT station_id, arg_min(capacity, t) AS capacity FROM caps GROUP BY station_id),
with_cap AS (
  SELECT r.*, COALESCE(c.t, NULL) AS cap_t,
         CASE WHEN c.t IS NOT NULL THEN c.capacity ELSE f.capacity END AS cap,
         r.station_id IN (SELECT station_id FROM caps) AS known
  FROM recs r ASOF LEFT JOIN caps c ON c.station_id = r.station_id AND r.last_updated >= c.t
  LEFT JOIN first_cap f ON f.station_id = r.station_id
)
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE
    WHEN station_id IS NULL THEN 'null_station_id'
    WHEN NOT known THEN 'unknown_station'
    WHEN num_bikes_available IS NULL THEN 'null_count'
    WHEN num_bikes_available < 0 THEN 'negative_count'
    WHEN cap IS NOT NULL AND num_bikes_available > cap THEN 'over_capacity'
    WHEN is_renting IS NULL THEN 'null_renting'
    ELSE 'valid' END AS reason
  FROM with_cap
) GROUP BY reason
"""

STALE_VEHICLE_RECORDS_SQL = """
WITH r AS (
  SELECT provider_id, CAST(timezone('UTC', received_at) AS DATE) AS day,
         epoch_us(received_at) / 1000000.0 - last_updated AS lag
  FROM vehicle_status
)
SELECT provider_id, day, count(*) AS n_rows, count(*) FILTER (WHERE lag > 3600) AS n_stale, max(lag) AS max_lag
FROM r GROUP BY ALL
"""

DUPLICATE_VEHICLE_ROWS_SQL = """
SELECT bike_id, provider_id, last_updated, count(*) AS n_rows, count(DISTINCT (lat, lon)) AS n_positions
FROM vehicle_status WHERE bike_id IS NOT NULL
GROUP BY bike_id, provider_id, last_updated HAVING count(*) > 1
"""

LATE_ROWS_AFTER_LOAD_SQL = f"""
WITH r AS (
  SELECT CAST({nearest(local('last_updated'))} AS DATE) AS day,
         timezone('UTC', received_at) + INTERVAL 1 HOUR AS landed
  FROM vehicle_status
)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE landed >= CAST(day + 1 AS TIMESTAMP) + INTERVAL 1 HOUR) AS n_late
FROM r GROUP BY day
"""

LOCAL_HOUR_BUCKETS_SQL = f"""
SELECT last_updated, {local('last_updated')} AS local_time, {nearest(local('last_updated'))} AS nearest_hour,
       CAST({nearest(local('last_updated'))} AS DATE) AS load_day
FROM (SELECT DISTINCT last_updated FROM vehicle_status)
"""

# ---- writing jobs: what the stored tables hold afterwards -------------------------------------

LOAD_WAREHOUSE_DAY_SQL = _fact_ctes(ONE_DAY) + "SELECT *, (SELECT day FROM rd) AS load_date FROM fact"

WAREHOUSE_BACKFILL_SQL = _fact_ctes(ALL_DAYS) + "SELECT *, CAST(nearest_hour AS DATE) AS load_date FROM fact"

APPEND_LAKE_ROWS_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE},
hours AS (SELECT date_trunc('hour', timezone('UTC', received_at)) AS h, count(*) AS n FROM vehicle_status GROUP BY 1),
pick AS (SELECT h FROM hours ORDER BY n DESC, h DESC LIMIT 1),
{LAKE_FREE_FLOAT_CTE.replace(
    "veh AS (SELECT * FROM vehicle_status WHERE",
    "veh AS (SELECT * FROM vehicle_status WHERE date_trunc('hour', timezone('UTC', received_at)) = (SELECT h FROM pick) AND"
)}
SELECT * FROM lff
"""

STATION_LOC_MERGE_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE},
stn_p AS (
  SELECT s.* FROM station_info s JOIN prov_latest p ON p.provider_id = s.provider_id AND p.vehicle_type IN {RELEVANT}
  WHERE {box('s.lat', 's.lon')}
),
{zone_tests('stn_p')},
passing AS (
  SELECT DISTINCT s.station_id, s.last_updated, s.name, s.provider_id, s.lat, s.lon, z.qname, CAST(z.qnr AS INT) AS qnr
  FROM stn_p s JOIN zwin w ON w.lat = s.lat AND w.lon = s.lon JOIN zfeat z ON z.feature_no = w.feature_no
  WHERE z.qname IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id
    ORDER BY last_updated DESC, name DESC, provider_id DESC, lat DESC, lon DESC, qname DESC, qnr DESC) AS rn
  FROM passing
),
latest AS (SELECT DISTINCT station_id FROM station_info WHERE last_updated = (SELECT max(last_updated) FROM station_info))
SELECT r.station_id, r.name, r.provider_id, r.lat, r.lon, r.qname, r.qnr, l.station_id IS NULL AS removed
FROM ranked r LEFT JOIN latest l ON l.station_id = r.station_id
WHERE r.rn = 1
"""

# ---- streams: the lake tables after every landed row was consumed ------------------------------

STREAM_FREE_FLOAT_INGEST_SQL = LAKE_FREE_FLOAT_LOC_SQL
STREAM_STATION_STATUS_INGEST_SQL = LAKE_STATION_STATUS_SQL
STREAM_WEATHER_INGEST_SQL = LAKE_WEATHER_SQL

# ---- added reports ---------------------------------------------------------------------------

STATION_OCCUPANCY_BY_ZONE_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_STATION_STATUS_CTE}, {LAKE_STATION_LOC_CTE},
occ AS (
  SELECT r.station_id, {nearest(local('r.last_updated'))} AS nearest_hour, r.num_bikes_available, si.capacity,
         COALESCE(r.num_bikes_available BETWEEN 0 AND si.capacity, false) AS valid
  FROM recs_s r JOIN station_info si ON si.last_updated = r._snap AND si.station_id = r.station_id
  WHERE {box('si.lat', 'si.lon')} AND r.is_renting = true
),
q AS (SELECT DISTINCT station_id, qnr FROM lsl)
SELECT q.qnr, o.nearest_hour, count(*) FILTER (WHERE o.valid) AS n_records,
       count(*) FILTER (WHERE NOT o.valid) AS n_excluded,
       CAST(sum(o.num_bikes_available) FILTER (WHERE o.valid) AS BIGINT) AS vehicles,
       CAST(sum(o.capacity) FILTER (WHERE o.valid) AS BIGINT) AS capacity,
       CASE WHEN sum(o.capacity) FILTER (WHERE o.valid) > 0
            THEN sum(o.num_bikes_available) FILTER (WHERE o.valid) / sum(o.capacity) FILTER (WHERE o.valid) END AS occupancy
FROM occ o JOIN q ON q.station_id = o.station_id
GROUP BY q.qnr, o.nearest_hour
"""

PROVIDER_HOURLY_CHURN_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_FREE_FLOAT_CTE},
v AS (SELECT DISTINCT provider_id, last_updated, vehicle_id FROM lff WHERE vehicle_id IS NOT NULL),
snaps AS (SELECT DISTINCT provider_id, last_updated FROM v),
pairs AS (
  SELECT provider_id, last_updated AS t,
         lag(last_updated) OVER (PARTITION BY provider_id ORDER BY last_updated) AS prev
  FROM snaps
),
p2 AS (SELECT * FROM pairs WHERE prev IS NOT NULL),
arr AS (
  SELECT p.provider_id, p.t, count(*) AS a
  FROM p2 p JOIN v ON v.provider_id = p.provider_id AND v.last_updated = p.t
  WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.provider_id = p.provider_id AND w.last_updated = p.prev
                    AND w.vehicle_id = v.vehicle_id)
  GROUP BY p.provider_id, p.t
),
dep AS (
  SELECT p.provider_id, p.t, count(*) AS d
  FROM p2 p JOIN v ON v.provider_id = p.provider_id AND v.last_updated = p.prev
  WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.provider_id = p.provider_id AND w.last_updated = p.t
                    AND w.vehicle_id = v.vehicle_id)
  GROUP BY p.provider_id, p.t
)
SELECT p.provider_id, {nearest('p.t')} AS nearest_hour, count(*) AS n_snapshots,
       CAST(COALESCE(sum(a.a), 0) AS BIGINT) AS arrivals, CAST(COALESCE(sum(d.d), 0) AS BIGINT) AS departures
FROM p2 p LEFT JOIN arr a ON a.provider_id = p.provider_id AND a.t = p.t
LEFT JOIN dep d ON d.provider_id = p.provider_id AND d.t = p.t
GROUP BY ALL
"""

WEATHER_HOUR_READING_SQL = f"""
WITH {WEATHER_CTE},
r AS (
  SELECT w.id AS weather_id, d.dt, {nearest('w.time_request')} AS nearest_hour,
         abs(epoch(w.time_request) - epoch({nearest('w.time_request')})) AS dist
  FROM lw w JOIN wdocs d ON d.id = w.id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nearest_hour ORDER BY dist, weather_id) AS rn,
         count(*) OVER (PARTITION BY nearest_hour) AS n_readings
  FROM r
)
SELECT nearest_hour, weather_id, dt, CAST(dist AS BIGINT) AS seconds_from_hour, n_readings
FROM ranked WHERE rn = 1
"""

STATION_HISTORY_SQL = f"""
WITH {ZONE_CTE},
snaps AS (
  SELECT t, row_number() OVER (ORDER BY t) AS n, lead(t) OVER (ORDER BY t) AS next
  FROM (SELECT DISTINCT last_updated AS t FROM station_info)
),
listed AS (
  SELECT DISTINCT i.station_id, i.name, i.provider_id, i.lat, i.lon, s.t, s.n, s.next
  FROM station_info i JOIN snaps s ON s.t = i.last_updated
),
marked AS (
  SELECT a.*, b.station_id IS NULL AS starts
  FROM listed a LEFT JOIN listed b ON b.n = a.n - 1 AND b.station_id = a.station_id AND b.name = a.name
    AND b.provider_id IS NOT DISTINCT FROM a.provider_id AND b.lat = a.lat AND b.lon = a.lon
),
runs AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY station_id ORDER BY n) AS run FROM marked
),
{zone_tests('station_info')}
SELECT r.station_id, any_value(r.name), any_value(r.provider_id), any_value(r.lat), any_value(r.lon),
       any_value(CAST(z.qnr AS INT)) AS qnr, any_value(z.qname) AS qname, {local('min(r.t)')} AS valid_from,
       {local('arg_max_null(r.next, r.n)')} AS valid_to
FROM runs r LEFT JOIN zwin w ON w.lat = r.lat AND w.lon = r.lon LEFT JOIN zfeat z ON z.feature_no = w.feature_no
GROUP BY r.station_id, r.run
"""

STATION_OUTAGES_SQL = f"""
WITH {PROVIDERS_CTE}, {LAKE_STATION_STATUS_CTE},
polls AS (
  SELECT station_id, last_updated AS t, bool_or(is_renting AND number_vehicles_available > 0) AS offers
  FROM lss WHERE is_renting IS NOT NULL AND number_vehicles_available IS NOT NULL GROUP BY ALL
),
runs AS (SELECT *, sum(offers::INT) OVER (PARTITION BY station_id ORDER BY t) AS run FROM polls),
outages AS (SELECT station_id, run, min(t) AS started, count(*) AS n_polls FROM runs WHERE NOT offers GROUP BY ALL)
SELECT o.station_id, o.started, n.t AS ended, o.n_polls
FROM outages o LEFT JOIN runs n ON n.station_id = o.station_id AND n.run = o.run + 1 AND n.offers
"""

QUARTER_FLOWS_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_FREE_FLOAT_CTE},
seen AS (
  SELECT DISTINCT ON (provider_id, vehicle_id, last_updated) provider_id, vehicle_id, last_updated, qnr
  FROM lff WHERE vehicle_id IS NOT NULL ORDER BY provider_id, vehicle_id, last_updated, lat, lon
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY provider_id, vehicle_id ORDER BY last_updated) AS n FROM seen)
SELECT CAST(b.last_updated AS DATE) AS day, a.qnr AS from_qnr, b.qnr AS to_qnr, count(*) AS n_moves,
       count(DISTINCT (b.provider_id, b.vehicle_id)) AS n_vehicles
FROM numbered a JOIN numbered b ON b.provider_id = a.provider_id AND b.vehicle_id = a.vehicle_id AND b.n = a.n + 1
WHERE a.qnr IS DISTINCT FROM b.qnr GROUP BY ALL
"""

OPEN_DATA_FLOWS_SQL = f"""
WITH {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_FREE_FLOAT_CTE},
seen AS (
  SELECT DISTINCT ON (provider_id, vehicle_id, last_updated) provider_id, vehicle_id, last_updated, qnr
  FROM lff WHERE vehicle_id IS NOT NULL ORDER BY provider_id, vehicle_id, last_updated, lat, lon
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY provider_id, vehicle_id ORDER BY last_updated) AS n FROM seen),
districts AS (SELECT properties.qnr AS qnr, arg_max(struct_pack(k := properties.knr), feature_no).k AS knr FROM zone_features GROUP BY ALL),
moves AS MATERIALIZED (
  SELECT (b.provider_id, b.vehicle_id) AS v, date_trunc('hour', b.last_updated) AS h, date_trunc('day', b.last_updated) AS d,
         a.qnr AS fq, b.qnr AS tq, f.knr AS fk, t.knr AS tk
  FROM numbered a JOIN numbered b ON b.provider_id = a.provider_id AND b.vehicle_id = a.vehicle_id AND b.n = a.n + 1
  LEFT JOIN districts f ON f.qnr = a.qnr LEFT JOIN districts t ON t.qnr = b.qnr
  WHERE a.qnr IS DISTINCT FROM b.qnr
),
m1 AS MATERIALIZED (SELECT *, count(DISTINCT v) OVER (PARTITION BY h, fq, tq) AS c1 FROM moves),
m2 AS MATERIALIZED (SELECT *, count(DISTINCT v) OVER (PARTITION BY d, fq, tq) AS c2 FROM m1 WHERE c1 < 5),
m3 AS MATERIALIZED (SELECT *, count(DISTINCT v) OVER (PARTITION BY d, fk, tk) AS c3 FROM m2 WHERE c2 < 5),
m4 AS MATERIALIZED (SELECT *, count(DISTINCT v) OVER (PARTITION BY d) AS c4 FROM m3 WHERE c3 < 5),
published AS (
  SELECT 1 AS level, h AS starts, fq AS from_no, tq AS to_no, v FROM m1 WHERE c1 >= 5
  UNION ALL SELECT 2, d, fq, tq, v FROM m2 WHERE c2 >= 5
  UNION ALL SELECT 3, d, fk, tk, v FROM m3 WHERE c3 >= 5
  UNION ALL SELECT 4, d, NULL, NULL, v FROM m4 WHERE c4 >= 5
)
SELECT level, CAST(starts AS TIMESTAMP) AS starts, from_no, to_no, count(*) AS n_moves, count(DISTINCT v) AS n_vehicles
FROM published GROUP BY level, starts, from_no, to_no
"""

VEHICLES_NEAR_STATIONS_SQL = _fact_ctes(ALL_DAYS) + f""",
places AS (SELECT station_id, min((lat, lon)) AS p FROM lsl GROUP BY ALL),
free AS (
  SELECT DISTINCT provider_id, vehicle_id, lat, lon, {nearest('last_updated')} AS nearest_hour
  FROM lff WHERE is_disabled = false AND vehicle_id IS NOT NULL
),
spots AS (SELECT DISTINCT lat, lon FROM free),
near AS (
  SELECT s.station_id, f.lat, f.lon, 2 * 6371000 * asin(sqrt(
    pow(cos(radians(f.lat)) * cos(radians(f.lon)) - cos(radians(s.p[1])) * cos(radians(s.p[2])), 2)
    + pow(cos(radians(f.lat)) * sin(radians(f.lon)) - cos(radians(s.p[1])) * sin(radians(s.p[2])), 2)
    + pow(sin(radians(f.lat)) - sin(radians(s.p[1])), 2)) / 2) AS m
  FROM places s JOIN spots f ON abs(f.lat - s.p[1]) < 0.005
),
found AS (
  SELECT n.station_id, f.nearest_hour, count(DISTINCT (f.provider_id, f.vehicle_id)) AS n, min(n.m) AS m
  FROM near n JOIN free f ON f.lat = n.lat AND f.lon = n.lon WHERE n.m <= 500 GROUP BY ALL
)
SELECT h.station_id, h.nearest_hour, h.sum AS n_docked, COALESCE(f.n, 0) AS n_free_float, f.m AS nearest_m
FROM shs h JOIN places p ON p.station_id = h.station_id
LEFT JOIN found f ON f.station_id = h.station_id AND f.nearest_hour = h.nearest_hour
"""

PARKING_HOTSPOTS_SQL = f"""
WITH RECURSIVE {PROVIDERS_CTE}, {ZONE_CTE}, {LAKE_FREE_FLOAT_CTE},
placed AS MATERIALIZED (SELECT *, CAST(floor(lat * 1000) AS INT) AS y, CAST(floor(lon * 1000) AS INT) AS x FROM lff),
cells AS MATERIALIZED (SELECT y, x, count(*) AS n FROM placed GROUP BY ALL),
dense AS MATERIALIZED (SELECT y, x FROM cells WHERE n >= 2 * (SELECT avg(n) FROM cells)),
reach AS (
  SELECT y, x, y AS ry, x AS rx FROM dense
  UNION
  SELECT r.y, r.x, d.y, d.x FROM reach r JOIN dense d ON d.y BETWEEN r.ry - 1 AND r.ry + 1 AND d.x BETWEEN r.rx - 1 AND r.rx + 1
),
areas AS (SELECT ry AS y, rx AS x, min((y, x)) AS area FROM reach GROUP BY ALL)
SELECT a.area[1] AS cell_lat, a.area[2] AS cell_lon, count(DISTINCT (a.y, a.x)) AS n_cells, count(*) AS n_rows,
       count(DISTINCT CASE WHEN p.vehicle_id IS NOT NULL THEN (p.provider_id, p.vehicle_id) END) AS n_vehicles,
       avg(p.lat) AS lat, avg(p.lon) AS lon
FROM areas a JOIN placed p ON p.y = a.y AND p.x = a.x GROUP BY a.area
"""

# what had landed, on the local clock, when the load of the record's day ran
_IN_TIME = (f"timezone('UTC', received_at) + INTERVAL 1 HOUR < "
            f"CAST(CAST({nearest(local('last_updated'))} AS DATE) + 1 AS TIMESTAMP) + INTERVAL 1 HOUR")

DAILY_LOADS_REPLAY_SQL = WAREHOUSE_BACKFILL_SQL.replace(
    "FROM vehicle_status WHERE", f"FROM vehicle_status WHERE {_IN_TIME} AND"
).replace("FROM station_status_docs d,", f"FROM (SELECT * FROM station_status_docs WHERE {_IN_TIME}) d,")

_TAKEN_IN = "CAST(timezone('UTC', received_at) AS DATE) + 1"  # runs at 01:00 local time, which is midnight UTC
LATE_FACT_CORRECTIONS_SQL = _fact_ctes(ALL_DAYS).replace(
    "z.qname, CAST(z.qnr AS INT) AS qnr\n  FROM veh_p", f"z.qname, CAST(z.qnr AS INT) AS qnr, {_TAKEN_IN} AS run_date\n  FROM veh_p"
).replace("SELECT d.doc_id AS doc_id, d.last_updated AS last_updated, s.", "SELECT d.doc_id AS doc_id, d.received_at, d.last_updated AS last_updated, s."
).replace("AS last_updated\n  FROM recs_s r", f"AS last_updated, {_TAKEN_IN} AS run_date\n  FROM recs_s r") + f""",
parts AS (
  SELECT run_date, provider_id, {nearest('last_updated')} AS nearest_hour, qnr, 1 AS n FROM lff WHERE is_disabled = false
  UNION ALL
  SELECT s.run_date, l.provider_id, {nearest('s.last_updated')}, l.qnr, s.number_vehicles_available
  FROM lss s JOIN slook l ON l.station_id = s.station_id
  WHERE s.is_renting = true AND l.provider_id IS NOT NULL AND l.qnr IS NOT NULL
),
steps AS (SELECT run_date, provider_id, nearest_hour, qnr, COALESCE(sum(n), 0) AS step FROM parts GROUP BY ALL),
numbers AS (
  SELECT *, sum(step) OVER (PARTITION BY provider_id, nearest_hour, qnr ORDER BY run_date) AS after FROM steps
)
SELECT run_date, provider_id, nearest_hour, qnr, CAST(after - step AS BIGINT) AS before, CAST(after AS BIGINT) AS after
FROM numbers WHERE step <> 0 AND CAST(nearest_hour AS DATE) < run_date - 1
"""

PROVIDER_FLEET_REPORT_SQL = f"""
WITH seen AS (
  SELECT DISTINCT provider_id, last_updated // 3600 AS hour, bike_id,
         CAST(timezone('Europe/Zurich', to_timestamp(last_updated // 3600 * 3600)) AS DATE) AS day
  FROM vehicle_status WHERE bike_id IS NOT NULL AND {box('lat', 'lon')}
),
fleets AS (SELECT provider_id, day, hour, count(*) AS n FROM seen GROUP BY ALL),
totals AS (SELECT provider_id, day, count(DISTINCT bike_id) AS n_vehicles FROM seen GROUP BY ALL),
days AS (
  SELECT provider_id, day, CAST(count(*) AS INT) AS hours_seen, max(n) AS peak_vehicles, sum(n) / count(*) AS mean_vehicles,
         to_timestamp(3600 * arg_max(hour, n * 10000000 - hour)) AS peak
  FROM fleets GROUP BY ALL
)
SELECT d.provider_id, d.day,
       CAST((epoch(timezone('Europe/Zurich', CAST(d.day + 1 AS TIMESTAMP))) - epoch(timezone('Europe/Zurich', CAST(d.day AS TIMESTAMP)))) / 3600 AS INT),
       d.hours_seen, t.n_vehicles, d.peak_vehicles,
       strftime(timezone('Europe/Zurich', d.peak), '%Y-%m-%dT%H:%M') ||
         CASE epoch(timezone('Europe/Zurich', d.peak)) - epoch(d.peak) WHEN 3600 THEN '+01:00' WHEN 7200 THEN '+02:00' END,
       d.mean_vehicles
FROM days d JOIN totals t ON t.provider_id IS NOT DISTINCT FROM d.provider_id AND t.day = d.day
"""
