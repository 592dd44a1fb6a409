"""Declared schemas of the landed feeds and of the lake and warehouse tables.

Sources are read with these schemas and columns are bound by name, so a field added to a
feed never shifts or corrupts a load.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PROVIDER_RECORD = "provider_id STRING, name STRING, vehicle_type STRING, operator STRING"

# Landed feed tables, one row per document or record as the collectors store them.
PROVIDER_DOCS = (
    "doc_id BIGINT, last_updated BIGINT, "
    f"data STRUCT<providers: ARRAY<STRUCT<{PROVIDER_RECORD.replace(' STRING', ': STRING')}>>>"
)
ZONE_FEATURES = (
    "feature_no INT, feature_type STRING, "
    "properties STRUCT<qname: STRING, qnr: INT, kname: STRING, knr: INT, objid: STRING>, "
    "geometry STRUCT<type: STRING, coordinates: STRING>"
)
WEATHER_DOCS = (
    "dt BIGINT, name STRING, coord STRUCT<lat: DOUBLE, lon: DOUBLE>, "
    "main STRUCT<temp: DOUBLE, feels_like: DOUBLE, pressure: INT, humidity: INT>, "
    "weather ARRAY<STRUCT<id: INT, main: STRING, description: STRING, icon: STRING>>, "
    "wind STRUCT<speed: DOUBLE, deg: INT>, visibility INT"
)
STATION_INFO = (
    "station_id STRING, last_updated BIGINT, name STRING, lat DOUBLE, lon DOUBLE, "
    "provider_id STRING, capacity INT, address STRING"
)
STATION_STATUS_DOCS = (
    "doc_id BIGINT, last_updated BIGINT, received_at TIMESTAMP, ttl INT, "
    "data STRUCT<stations: ARRAY<STRUCT<station_id: STRING, is_installed: BOOLEAN, "
    "is_renting: BOOLEAN, is_returning: BOOLEAN, num_bikes_available: INT, provider_id: STRING, "
    "num_docks_available: INT>>>"
)
VEHICLE_STATUS = (
    "last_updated BIGINT, received_at TIMESTAMP, bike_id STRING, provider_id STRING, "
    "lat DOUBLE, lon DOUBLE, is_disabled BOOLEAN, is_reserved BOOLEAN, vehicle_type_id STRING, "
    "current_range_meters INT, rental_uri STRING"
)

LANDED_TABLES = {
    "provider_docs": PROVIDER_DOCS,
    "zone_features": ZONE_FEATURES,
    "weather_docs": WEATHER_DOCS,
    "station_info": STATION_INFO,
    "station_status_docs": STATION_STATUS_DOCS,
    "vehicle_status": VEHICLE_STATUS,
}

# Raw GBFS-style JSON documents, as fetched from the feeds.
VEHICLE_FEED_DOC = (
    "last_updated BIGINT, data STRUCT<bikes: ARRAY<STRUCT<bike_id: STRING, lat: DOUBLE, "
    "lon: DOUBLE, is_disabled: BOOLEAN, is_reserved: BOOLEAN, provider_id: STRING>>>"
)
STATION_INFO_FEED_DOC = (
    "last_updated BIGINT, data STRUCT<stations: ARRAY<STRUCT<station_id: STRING, name: STRING, "
    "lat: DOUBLE, lon: DOUBLE, provider_id: STRING, capacity: INT>>>"
)
ZONE_COLLECTION_DOC = (
    "type STRING, features ARRAY<STRUCT<type: STRING, "
    "properties: STRUCT<qname: STRING, qnr: INT, kname: STRING, knr: INT, objid: STRING>, "
    "geometry: STRUCT<type: STRING, coordinates: STRING>>>"
)

# Lake tables.
LAKE_PROVIDERS = PROVIDER_RECORD
LAKE_STATION_LOC = (
    "station_id STRING, name STRING, provider_id STRING, lat DOUBLE, lon DOUBLE, "
    "qname STRING, qnr INT"
)
LAKE_STATION_STATUS = (
    "station_id STRING, is_installed BOOLEAN, is_renting BOOLEAN, is_returning BOOLEAN, "
    "number_vehicles_available INT, last_updated TIMESTAMP_NTZ"
)
LAKE_FREE_FLOAT_LOC = (
    "vehicle_id STRING, provider_id STRING, lat DOUBLE, lon DOUBLE, is_disabled BOOLEAN, "
    "is_reserved BOOLEAN, last_updated TIMESTAMP_NTZ, qname STRING, qnr INT"
)
# The lake keeps weather numbers as text, and the feels-like column keeps its historical name.
LAKE_WEATHER = (
    "id INT, temperature STRING, weather_id STRING, lat STRING, lon STRING, "
    "temp_fees_like STRING, time_request TIMESTAMP_NTZ"
)
LAKE_WEATHER_INFO = "weather_id STRING, description STRING, main STRING"
LAKE_FREE_FLOAT_LEGACY = (
    "vehicle_id STRING, provider_id STRING, lat DOUBLE, lon DOUBLE, is_disabled BOOLEAN, "
    "is_reserved BOOLEAN, last_updated TIMESTAMP_NTZ"
)
PILOT_FREE_FLOAT = (
    "id STRING, lat DOUBLE, lon DOUBLE, is_disabled BOOLEAN, is_reserved BOOLEAN, "
    "provider_id STRING, last_updated TIMESTAMP_NTZ"
)

# Warehouse tables.
FACT = (
    "provider_id STRING, nearest_hour TIMESTAMP_NTZ, weather_id INT, location_id INT, "
    "no_of_vehicles INT"
)
DIM_WEATHER = (
    "weather_id INT, description STRING, main STRING, temperature DOUBLE, temp_feels_like DOUBLE"
)
DIM_TIME = (
    "nearest_hour TIMESTAMP_NTZ, weekday STRING, week INT, hour INT, day INT, month INT, year INT"
)
DIM_PROVIDER = "provider_id STRING, name STRING, vehicle_type STRING"
DIM_LOCATION = (
    "qname STRING, qnr INT, kname STRING, knr INT, polygon ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"
)


def struct_type(ddl: str) -> StructType:
    """Parses a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL column list, in order."""
    return [f.name for f in struct_type(ddl).fields]
