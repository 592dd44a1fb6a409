"""Feed readers: landed documents to one row per record.

Each reader accepts either the landed table (as the collectors store it) or raw GBFS-style
JSON documents read with :func:`read_json_documents`; both carry the same nested fields.
Generators (``inline``/``explode``) run inside the scan's stage, so a reader never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.functions.temporal import epoch_to_local


def read_json_documents(spark: SparkSession, path: str, ddl: str, multiline: bool = True) -> DataFrame:
    """Reads landed JSON documents with a declared schema.

    Broken documents are kept with their text in ``_corrupt_record`` so that a bad fetch is
    visible rather than silently empty.
    """
    schema = schemas.struct_type(ddl + ", _corrupt_record STRING")
    return (
        spark.read.schema(schema)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )


def vehicle_records_from_documents(docs: DataFrame) -> DataFrame:
    """One row per element of ``data.bikes`` with its document's ``last_updated``."""
    return docs.select("last_updated", F.inline_outer(F.col("data.bikes"))).where(
        F.col("bike_id").isNotNull() | F.col("provider_id").isNotNull() | F.col("lat").isNotNull()
    )


def read_vehicle_feed(vehicles: DataFrame, offset_hours: int = 1) -> DataFrame:
    """Vehicle records with their snapshot time as local wall clock, bound by name."""
    return vehicles.select(
        "bike_id",
        "provider_id",
        "lat",
        "lon",
        "is_disabled",
        "is_reserved",
        epoch_to_local("last_updated", offset_hours).alias("snapshot_time"),
    )


def station_status_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``data.stations`` of every page, with the page's fields.

    An empty or null array gives no rows.
    """
    return pages.select(
        "doc_id", "last_updated", "received_at", F.inline(F.col("data.stations"))
    )


def read_station_status_feed(pages: DataFrame, offset_hours: int = 1) -> DataFrame:
    """Station status records with the page's local time."""
    return station_status_records(pages).select(
        "doc_id",
        "station_id",
        "provider_id",
        "is_installed",
        "is_renting",
        "is_returning",
        "num_bikes_available",
        epoch_to_local("last_updated", offset_hours).alias("snapshot_time"),
    )


def station_info_from_documents(docs: DataFrame) -> DataFrame:
    """Station information documents to one row per station and snapshot."""
    return docs.select("last_updated", F.inline(F.col("data.stations")))


def read_station_info_feed(stations: DataFrame, offset_hours: int = 1) -> DataFrame:
    """Station information snapshots: name, position and provider per station."""
    return stations.select(
        "station_id",
        "name",
        "lat",
        "lon",
        "provider_id",
        epoch_to_local("last_updated", offset_hours).alias("snapshot_time"),
    )


def provider_records(docs: DataFrame) -> DataFrame:
    """One row per listed provider, with the listing document's id and epoch."""
    return docs.select("doc_id", "last_updated", F.inline(F.col("data.providers")))


def read_provider_feed(docs: DataFrame) -> DataFrame:
    return provider_records(docs).select(
        "doc_id", "last_updated", "provider_id", "name", "vehicle_type", "operator"
    )


def read_weather_feed(docs: DataFrame) -> DataFrame:
    """One reading per weather document; an empty condition list gives a null code."""
    return docs.select(
        "dt",
        F.col("main.temp").alias("temp"),
        F.col("main.feels_like").alias("feels_like"),
        F.col("coord.lat").alias("lat"),
        F.col("coord.lon").alias("lon"),
        F.get(F.col("weather"), 0).getField("id").alias("condition_id"),
    )


def read_condition_feed(docs: DataFrame) -> DataFrame:
    """The first (primary) condition of each weather document; all null if there is none."""
    first = F.get(F.col("weather"), 0)
    return docs.select(
        "dt",
        first.getField("id").alias("condition_id"),
        first.getField("description").alias("description"),
        first.getField("main").alias("main"),
    )


def zone_features_from_collection(collection: DataFrame) -> DataFrame:
    """A GeoJSON FeatureCollection document to one row per feature, numbered in file order."""
    return collection.select(F.posexplode(F.col("features")).alias("feature_no", "f")).select(
        F.col("feature_no").cast("int").alias("feature_no"),
        F.col("f.type").alias("feature_type"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def read_zone_features(zones: DataFrame) -> DataFrame:
    """The quarter layer, one row per feature; an absent property is null."""
    return zones.select(
        "feature_no",
        F.col("properties.qname").alias("qname"),
        F.col("properties.qnr").alias("qnr"),
        F.col("properties.kname").alias("kname"),
        F.col("properties.knr").alias("knr"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )
