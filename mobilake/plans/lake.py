"""Lake ingest jobs: landed feeds to the lake tables.

Each function maps landed DataFrames to the rows a lake table receives; writing them is a
separate step (:mod:`mobilake.sources.sinks`). Filters come before joins, lookups are
joined by the snapshot in force at each record's time, and zone tagging is a grid-indexed
broadcast join, so the large vehicle table is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake import config
from mobilake.config import BoundingBox
from mobilake.functions.geo import box_bounds
from mobilake.functions.temporal import epoch_to_local
from mobilake.operators.asof import Timeline, build_timeline, join_in_force, latest_version
from mobilake.operators.relational import is_in, maybe_broadcast
from mobilake.operators.serial import landing_positions, registered_positions
from mobilake.operators.spatial import ZoneIndex, assign_zones, build_zone_index, zone_parts
from mobilake.sources import feeds


def provider_lookup(provider_docs: DataFrame) -> DataFrame:
    """Provider records keyed by the listing document's epoch, named for joining."""
    return feeds.provider_records(provider_docs).select(
        F.col("last_updated").alias("_prov_time"),
        "provider_id",
        F.col("name").alias("provider_name"),
        "vehicle_type",
    )


def latest_providers(provider_docs: DataFrame) -> DataFrame:
    """Records of the most recent provider document (none if that document lists nobody)."""
    latest = provider_docs.agg(F.max("last_updated").alias("_latest"))
    lookup = provider_lookup(provider_docs)
    return lookup.join(F.broadcast(latest), lookup["_prov_time"] == latest["_latest"]).drop("_prov_time", "_latest")


def station_lookup_rows(station_info: DataFrame) -> DataFrame:
    """Station information rows keyed by snapshot epoch, named for joining."""
    return station_info.select(
        F.col("last_updated").alias("_stn_time"),
        "station_id",
        F.col("name").alias("station_name"),
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lon"),
        F.col("capacity").alias("station_capacity"),
    )


class Lookups:
    """The small derived lookups of one set of landed tables, measured once per run.

    Provider and station snapshot timelines and the zone index each cost one small Spark
    action to size; jobs that use them several times (the fact uses the provider timeline for
    vehicles and stations, and the zone index for vehicles and stations) share one instance,
    and so does every micro-batch of a stream.
    """

    def __init__(self, provider_docs: DataFrame, station_info: DataFrame | None, zone_features: DataFrame | None):
        self.provider_docs = provider_docs
        self.station_info = station_info
        self.zone_features = zone_features
        self._providers: Timeline | None = None
        self._stations: Timeline | None = None
        self._zones: ZoneIndex | None = None

    @property
    def provider_timeline(self) -> Timeline:
        if self._providers is None:
            times = self.provider_docs.select(F.col("last_updated").alias("_prov_time"))
            self._providers = build_timeline(times, "_prov_time", provider_lookup(self.provider_docs))
        return self._providers

    @property
    def station_timeline(self) -> Timeline:
        if self._stations is None:
            times = self.station_info.select(F.col("last_updated").alias("_stn_time"))
            self._stations = build_timeline(times, "_stn_time", station_lookup_rows(self.station_info))
        return self._stations

    @property
    def zone_index(self) -> ZoneIndex:
        if self._zones is None:
            self._zones = build_zone_index(zone_parts(feeds.read_zone_features(self.zone_features)))
        return self._zones


def _lookups(lookups: Lookups | None, provider_docs: DataFrame, station_info: DataFrame | None = None,
             zone_features: DataFrame | None = None) -> Lookups:
    return lookups if lookups is not None else Lookups(provider_docs, station_info, zone_features)


def with_providers_in_force(records: DataFrame, time_col: str, provider_docs: DataFrame,
                            types: Sequence[str] | None = None, lookups: Lookups | None = None) -> DataFrame:
    """Inner-joins records to the provider list in force at ``time_col`` (exact ``provider_id``)."""
    lk = _lookups(lookups, provider_docs)
    lookup = provider_lookup(provider_docs)
    if types is not None:
        lookup = lookup.where(is_in("vehicle_type", types))
    return join_in_force(records, time_col, lookup, "_prov_time", ["provider_id"], timeline=lk.provider_timeline)


def with_zones(points: DataFrame, zone_features: DataFrame, lookups: Lookups | None = None) -> DataFrame:
    """Adds the winning quarter (``feature_no``, ``qnr``, ``qname``) to each point row."""
    index = lookups.zone_index if lookups is not None else None
    if index is None:
        index = build_zone_index(zone_parts(feeds.read_zone_features(zone_features)))
    return assign_zones(points, index=index)


def lake_free_float_loc(
    vehicles: DataFrame,
    provider_docs: DataFrame,
    zone_features: DataFrame,
    providers: Sequence[str] = config.FREE_FLOAT_PROVIDERS,
    box: BoundingBox = config.CITY_BOX,
    offset_hours: int = config.LOCAL_OFFSET_HOURS,
    lookups: Lookups | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Allow-listed free-floating vehicles inside the box, tagged with their quarter.

    Rows whose winning quarter is missing or unnamed are dropped; repeated records stay.
    ``keep`` names further columns of the feed to carry.
    """
    lk = _lookups(lookups, provider_docs, None, zone_features)
    kept = vehicles.where(is_in("provider_id", providers) & box_bounds("lat", "lon", box))
    joined = with_providers_in_force(kept, "last_updated", provider_docs, lookups=lk)
    zoned = with_zones(joined, zone_features, lk).where(F.col("qname").isNotNull())
    return zoned.select(
        F.col("bike_id").alias("vehicle_id"),
        "provider_id",
        "lat",
        "lon",
        "is_disabled",
        "is_reserved",
        epoch_to_local("last_updated", offset_hours).alias("last_updated"),
        "qname",
        "qnr",
        *keep,
    )


def lake_free_float_legacy(
    vehicles: DataFrame,
    provider_docs: DataFrame,
    providers: Sequence[str] = config.FREE_FLOAT_PROVIDERS,
    box: BoundingBox = config.CITY_BOX,
    offset_hours: int = config.LEGACY_OFFSET_HOURS,
    lookups: Lookups | None = None,
) -> DataFrame:
    """The superseded vehicle ingest: no quarters, two-hour clock offset."""
    kept = vehicles.where(is_in("provider_id", providers) & box_bounds("lat", "lon", box))
    joined = with_providers_in_force(kept, "last_updated", provider_docs, lookups=lookups)
    return joined.select(
        F.col("bike_id").alias("vehicle_id"),
        "provider_id",
        "lat",
        "lon",
        "is_disabled",
        "is_reserved",
        epoch_to_local("last_updated", offset_hours).alias("last_updated"),
    )


def lake_ebike_pilot(
    vehicles: DataFrame,
    provider_docs: DataFrame,
    vehicle_type: str = config.PILOT_TYPE,
    box: BoundingBox = config.CITY_BOX,
    offset_hours: int = config.LEGACY_OFFSET_HOURS,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Vehicles of one type from any known provider inside the box."""
    kept = vehicles.where(box_bounds("lat", "lon", box))
    joined = with_providers_in_force(kept, "last_updated", provider_docs, types=[vehicle_type], lookups=lookups)
    return joined.select(
        F.col("bike_id").alias("id"),
        "lat",
        "lon",
        "is_disabled",
        "is_reserved",
        "provider_id",
        epoch_to_local("last_updated", offset_hours).alias("last_updated"),
    )


def station_records_enriched(
    pages: DataFrame,
    provider_docs: DataFrame,
    station_info: DataFrame,
    types: Sequence[str],
    box: BoundingBox,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Status records joined to the provider list and station snapshot in force at the page."""
    lk = _lookups(lookups, provider_docs, station_info)
    records = feeds.station_status_records(pages)
    with_prov = with_providers_in_force(records, "last_updated", provider_docs, types=types, lookups=lk)
    stations = station_lookup_rows(station_info).where(box_bounds("station_lat", "station_lon", box))
    return join_in_force(with_prov, "last_updated", stations, "_stn_time", ["station_id"], timeline=lk.station_timeline)


def lake_station_status(
    pages: DataFrame,
    provider_docs: DataFrame,
    station_info: DataFrame,
    types: Sequence[str] = config.STATION_STATUS_TYPES,
    box: BoundingBox = config.CITY_BOX,
    offset_hours: int = config.LOCAL_OFFSET_HOURS,
    lookups: Lookups | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Statuses of docked stations of the given types inside the box; ``keep`` names further page columns to carry."""
    joined = station_records_enriched(pages, provider_docs, station_info, types, box, lookups)
    return joined.select(
        "station_id",
        "is_installed",
        "is_renting",
        "is_returning",
        F.col("num_bikes_available").alias("number_vehicles_available"),
        epoch_to_local("last_updated", offset_hours).alias("last_updated"),
        *keep,
    )


def lake_station_loc(
    station_info: DataFrame,
    provider_docs: DataFrame,
    zone_features: DataFrame,
    types: Sequence[str] = config.RELEVANT_TYPES,
    box: BoundingBox = config.CITY_BOX,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Stations of the latest snapshot of the relevant types inside the box, with their quarter."""
    rows = station_loc_rows(latest_version(station_info, "last_updated"), provider_docs, zone_features, types, box,
                            lookups)
    return rows.drop("last_updated")


def station_loc_rows(
    stations: DataFrame,
    provider_docs: DataFrame,
    zone_features: DataFrame,
    types: Sequence[str] = config.RELEVANT_TYPES,
    box: BoundingBox = config.CITY_BOX,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Station rows passing the station-load rules, judged against the latest provider list."""
    providers = latest_providers(provider_docs).where(is_in("vehicle_type", types))
    kept = stations.where(box_bounds("lat", "lon", box))
    joined = kept.join(maybe_broadcast(providers.select("provider_id"), 64), "provider_id")
    zoned = with_zones(joined, zone_features, lookups).where(F.col("qname").isNotNull())
    return zoned.select(
        "station_id",
        "name",
        "provider_id",
        "lat",
        "lon",
        "qname",
        "qnr",
        *[c for c in ("last_updated",) if c in stations.columns],
    )


def lake_providers(provider_docs: DataFrame) -> DataFrame:
    """Every provider record of every document, unfiltered."""
    return feeds.provider_records(provider_docs).select("provider_id", "name", "vehicle_type", "operator")


def _number_text(c: str) -> F.Column:
    """The shortest decimal text that reads back as the same double; null stays null."""
    return F.col(c).cast("string")


def lake_weather(weather_docs: DataFrame, start: int = 0, offset_hours: int = config.LOCAL_OFFSET_HOURS,
                 register: str | None = None) -> DataFrame:
    """One keyed reading per weather document, numbers kept as text.

    ``id`` continues after ``start`` (the largest stored id) in landing order. With ``register``, a table that
    notes the files numbered so far, every reading keeps its id for good. The input needs the landing
    position columns ``_file`` and ``_row``.
    """
    keyed = (landing_positions(weather_docs, start=start, out="_id") if register is None
             else registered_positions(weather_docs, register, out="_id"))
    return keyed.select(
        F.col("_id").cast("int").alias("id"),
        _number_text("main.temp").alias("temperature"),
        F.get(F.col("weather"), 0).getField("id").cast("string").alias("weather_id"),
        _number_text("coord.lat").alias("lat"),
        _number_text("coord.lon").alias("lon"),
        _number_text("main.feels_like").alias("temp_fees_like"),
        epoch_to_local("dt", offset_hours).alias("time_request"),
    )


def weather_serial_ids(weather_docs: DataFrame, start: int = 0,
                       offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Next integer keys for newly landed readings, continuing after ``start``."""
    return lake_weather(weather_docs, start, offset_hours).select("id", "time_request")


def lake_weather_info(weather_docs: DataFrame) -> DataFrame:
    """The primary condition of each weather document; repeats kept."""
    first = F.get(F.col("weather"), 0)
    return weather_docs.select(
        first.getField("id").cast("string").alias("weather_id"),
        first.getField("description").alias("description"),
        first.getField("main").alias("main"),
    )


def map_layer_stations(
    pages: DataFrame,
    provider_docs: DataFrame,
    station_info: DataFrame,
    types: Sequence[str] = config.RELEVANT_TYPES,
    box: BoundingBox = config.CITY_BOX,
) -> DataFrame:
    """The table behind the station map: station position, status provider and type."""
    records = feeds.station_status_records(pages).select("station_id", "provider_id")
    providers = latest_providers(provider_docs).where(is_in("vehicle_type", types)).select(
        "provider_id", "vehicle_type"
    )
    stations = (
        station_lookup_rows(latest_version(station_info, "last_updated"))
        .where(box_bounds("station_lat", "station_lon", box))
        .select("station_id", "station_lat", "station_lon")
    )
    joined = records.join(maybe_broadcast(providers, 128), "provider_id").join(
        maybe_broadcast(stations, 128), "station_id"
    )
    return joined.select(
        F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon"), "provider_id", "vehicle_type"
    )


def map_layer_free_float(
    vehicles: DataFrame,
    provider_docs: DataFrame,
    types: Sequence[str] = config.RELEVANT_TYPES,
    box: BoundingBox = config.CITY_BOX,
) -> DataFrame:
    """The table behind the vehicle map: position, provider and type; no provider allow-list."""
    providers = latest_providers(provider_docs).where(is_in("vehicle_type", types)).select(
        "provider_id", "vehicle_type"
    )
    kept = vehicles.where(box_bounds("lat", "lon", box)).select("provider_id", "lat", "lon")
    return kept.join(maybe_broadcast(providers, 128), "provider_id").select(
        "lat", "lon", "provider_id", "vehicle_type"
    )
