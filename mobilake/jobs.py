"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

A job reads the landed tables it needs, derives the lake rows it depends on, and returns
its result as a DataFrame (writing jobs also write and return what they stored). The
warehouse jobs take ``run_date``; by default it is the latest local day seen in the weather
feed, so a job loads the last complete day before it, as the daily load does each morning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import config, schemas
from mobilake.functions.temporal import as_date, day_epoch_range, epoch_to_local, minutes_of_day, nearest_hour
from mobilake.functions.geo import geometry_to_geojson
from mobilake.operators.relational import preview
from mobilake.operators.serial import landing_positions
from mobilake.operators.spatial import match_all_zones, zone_parts
from mobilake.plans import audits, corrections, fleets, forecast, histories, lake, loads, nearby, quality, warehouse
from mobilake.sources import committed, feeds
from mobilake.sources.scratch import Scratch
from mobilake.sources.sinks import new_run_dir
from mobilake.sources.tables import Landed
from mobilake.streaming import hourly, ingest


class Lake:
    """Lake rows derived on demand from the landed tables of one folder.

    ``day`` restricts the time-series feeds to the records whose rounded hour can fall on
    that day; the predicate is on the raw epoch columns so it reaches the Parquet scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, day: dt.date | None = None,
                 offset_hours: int = config.LOCAL_OFFSET_HOURS, last_day: dt.date | None = None,
                 shared: "Lake | None" = None):
        self.landed = shared.landed if shared is not None else Landed(spark, data_dir)
        self.lookups = shared.lookups if shared is not None else lake.Lookups(
            self.landed.provider_docs, self.landed.station_info, self.landed.zone_features
        )
        self.day = day
        self.last_day = last_day or day
        self.offset_hours = offset_hours

    def _epoch_filter(self, df: DataFrame, col: str) -> DataFrame:
        if self.day is None:
            return df
        lo, _ = day_epoch_range(self.day, self.offset_hours)
        _, hi = day_epoch_range(self.last_day, self.offset_hours)
        return df.where((F.col(col) >= lo) & (F.col(col) < hi))

    @property
    def vehicles(self) -> DataFrame:
        return self._epoch_filter(self.landed.vehicle_status, "last_updated")

    @property
    def pages(self) -> DataFrame:
        return self._epoch_filter(self.landed.station_status_docs, "last_updated")

    def free_float_loc(self, **options) -> DataFrame:
        return lake.lake_free_float_loc(
            self.vehicles, self.landed.provider_docs, self.landed.zone_features, offset_hours=self.offset_hours,
            lookups=self.lookups, **options,
        )

    def station_status(self, **options) -> DataFrame:
        return lake.lake_station_status(
            self.pages, self.landed.provider_docs, self.landed.station_info, offset_hours=self.offset_hours,
            lookups=self.lookups, **options,
        )

    def station_loc(self) -> DataFrame:
        return lake.lake_station_loc(self.landed.station_info, self.landed.provider_docs, self.landed.zone_features,
                                     lookups=self.lookups)

    def providers(self) -> DataFrame:
        return lake.lake_providers(self.landed.provider_docs)

    def weather(self) -> DataFrame:
        return lake.lake_weather(self.landed.weather_docs, offset_hours=self.offset_hours)

    def weather_info(self) -> DataFrame:
        return lake.lake_weather_info(self.landed.weather_docs)

    def readings(self) -> DataFrame:
        """Readings with id, epoch, local time and primary condition group."""
        keyed = landing_positions(self.landed.weather_docs, out="_id")
        return keyed.select(
            F.col("_id").cast("int").alias("weather_id"),
            "dt",
            epoch_to_local("dt", self.offset_hours).alias("time_request"),
            F.get(F.col("weather"), 0).getField("main").alias("main"),
        )


def default_run_date(spark: SparkSession, data_dir: str, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> dt.date:
    """The latest local day of a rounded weather hour; the run then loads the day before it."""
    weather = Landed(spark, data_dir).table("weather_docs")
    row = weather.agg(F.max(F.to_date(nearest_hour(epoch_to_local("dt", offset_hours)))).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the weather feed is empty: pass run_date")
    return row["d"]


#: Stands for the default run date where null means all days.
LATEST = "latest"


def _day_or_all(spark: SparkSession, data_dir: str, run_date) -> dt.date | None:
    return default_run_date(spark, data_dir) if run_date == LATEST else as_date(run_date)


def _run_date(spark: SparkSession, data_dir: str, run_date) -> dt.date:
    return as_date(run_date) if run_date is not None else default_run_date(spark, data_dir)


def _fact_inputs(spark: SparkSession, data_dir: str, day: dt.date | None) -> tuple:
    lk = Lake(spark, data_dir, day)
    return (lk.free_float_loc(), lk.station_status(), lk.station_loc(), lk.providers(), lk.weather(),
            lk.weather_info())


# ---- feed readers ------------------------------------------------------------------------

def read_vehicle_feed(spark: SparkSession, data_dir: str, offset_hours: int = 1) -> DataFrame:
    """Landed vehicle records with local snapshot time."""
    return feeds.read_vehicle_feed(Landed(spark, data_dir).vehicle_status, offset_hours)


def read_station_status_feed(spark: SparkSession, data_dir: str, offset_hours: int = 1) -> DataFrame:
    """Station status pages exploded to one record per listed station."""
    return feeds.read_station_status_feed(Landed(spark, data_dir).station_status_docs, offset_hours)


def read_station_info_feed(spark: SparkSession, data_dir: str, offset_hours: int = 1) -> DataFrame:
    """Station information snapshots."""
    return feeds.read_station_info_feed(Landed(spark, data_dir).station_info, offset_hours)


def read_provider_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider documents exploded to one row per listed provider."""
    return feeds.read_provider_feed(Landed(spark, data_dir).provider_docs)


def read_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flattened reading per weather document."""
    return feeds.read_weather_feed(Landed(spark, data_dir).table("weather_docs"))


def read_condition_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary condition of each weather document."""
    return feeds.read_condition_feed(Landed(spark, data_dir).table("weather_docs"))


def read_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter layer, one row per feature."""
    return feeds.read_zone_features(Landed(spark, data_dir).zone_features)


# ---- lake ingest -------------------------------------------------------------------------
# Each ingest job writes its rows to the lake table (created on first write, all rows or none)
# and returns the rows it stored. ``lake_dir`` defaults to a fresh folder under the session's
# checkpoint location.

def _lake_table(spark: SparkSession, lake_dir: str | None, table: str) -> str:
    return f"{lake_dir or new_run_dir(spark, 'lake')}/{table}"


def _append(rows: DataFrame, table: str, ddl: str) -> DataFrame:
    version = committed.append_batch(rows, table, ddl, note="append")
    return committed.read_batches(rows.sparkSession, table, ddl, [version])


def _replace(rows: DataFrame, table: str, ddl: str) -> DataFrame:
    """Writes ``rows`` as the whole table in one commit; a rerun replaces the earlier load."""
    version = committed.append_batch(rows, table, ddl, note="load", key="current")
    return committed.read_batches(rows.sparkSession, table, ddl, [version])


def lake_free_float_loc(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                        providers: Sequence[str] = config.FREE_FLOAT_PROVIDERS,
                        offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Vehicles of the listed free-floating providers in the box, tagged with their quarter, appended to the lake."""
    rows = Lake(spark, data_dir, offset_hours=offset_hours).free_float_loc(providers=providers)
    return _append(rows, _lake_table(spark, lake_dir, "free_floating_systems_loc"), schemas.LAKE_FREE_FLOAT_LOC)


def lake_station_status(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                        offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Statuses of bike stations in the box, appended to the lake."""
    rows = Lake(spark, data_dir, offset_hours=offset_hours).station_status()
    return _append(rows, _lake_table(spark, lake_dir, "station_status"), schemas.LAKE_STATION_STATUS)


def lake_station_loc(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Relevant stations of the latest snapshot, tagged with their quarter, written as the lake station table."""
    rows = Lake(spark, data_dir).station_loc()
    return _replace(rows, _lake_table(spark, lake_dir, "station_loc"), schemas.LAKE_STATION_LOC)


def lake_providers(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every provider record of every provider document, appended to the lake."""
    rows = Lake(spark, data_dir).providers()
    return _append(rows, _lake_table(spark, lake_dir, "providers"), schemas.LAKE_PROVIDERS)


def lake_weather(spark: SparkSession, data_dir: str, start: int | None = None, lake_dir: str | None = None,
                 offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """One keyed reading per weather document, appended to the lake.

    Ids continue after the largest id already stored in the lake table (or after ``start``).
    """
    table = _lake_table(spark, lake_dir, "weather")
    if start is None:
        start = committed.read_batches(spark, table, schemas.LAKE_WEATHER).agg(F.max("id")).first()[0] or 0
    rows = lake.lake_weather(Landed(spark, data_dir).weather_docs, start=start, offset_hours=offset_hours)
    return _append(rows, table, schemas.LAKE_WEATHER)


def lake_weather_info(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Primary condition rows of the weather documents, appended to the lake."""
    rows = Lake(spark, data_dir).weather_info()
    return _append(rows, _lake_table(spark, lake_dir, "weather_info"), schemas.LAKE_WEATHER_INFO)


def weather_serial_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Integer keys for the landed readings, continuing after ``start``."""
    return lake.weather_serial_ids(Landed(spark, data_dir).weather_docs, start=start)


def lake_free_float_legacy(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The superseded vehicle ingest without quarters, appended to the legacy table."""
    landed = Landed(spark, data_dir)
    rows = lake.lake_free_float_legacy(landed.vehicle_status, landed.provider_docs)
    return _append(rows, _lake_table(spark, lake_dir, "free_floating_systems"), schemas.LAKE_FREE_FLOAT_LEGACY)


def lake_ebike_pilot(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """E-bikes of any known provider in the box, appended to the pilot table."""
    landed = Landed(spark, data_dir)
    rows = lake.lake_ebike_pilot(landed.vehicle_status, landed.provider_docs)
    return _append(rows, _lake_table(spark, lake_dir, "free_float"), schemas.PILOT_FREE_FLOAT)


def map_layer_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the station map."""
    landed = Landed(spark, data_dir)
    return lake.map_layer_stations(landed.station_status_docs, landed.provider_docs, landed.station_info)


def map_layer_free_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the vehicle map."""
    landed = Landed(spark, data_dir)
    return lake.map_layer_free_float(landed.vehicle_status, landed.provider_docs)


def lake_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First rows of the lake vehicle table in a repeatable order."""
    rows = Lake(spark, data_dir).free_float_loc()
    order = [F.col(c).asc_nulls_first() for c in ("last_updated", "vehicle_id", "provider_id", "lat", "lon", "qnr")]
    return preview(rows, order, n).select("vehicle_id", "provider_id", "lat", "lon", "last_updated", "qnr")


# ---- zones --------------------------------------------------------------------------------

def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle record with the quarter that holds it (later features win)."""
    landed = Landed(spark, data_dir)
    points = landed.vehicle_status.select("bike_id", "provider_id", "last_updated", "lat", "lon")
    return lake.with_zones(points, landed.zone_features)


def zone_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (station position, feature) pair where the feature holds the station."""
    landed = Landed(spark, data_dir)
    points = landed.station_info.select("station_id", "lat", "lon").distinct()
    return match_all_zones(points, zone_parts(feeds.read_zone_features(landed.zone_features)))


def zone_geometry_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon parts of the quarters with their envelopes."""
    parts = zone_parts(feeds.read_zone_features(Landed(spark, data_dir).zone_features))
    return parts.select("feature_no", "part", "qnr", "n_rings", "n_vertices", "min_lon", "max_lon", "min_lat", "max_lat")


def zone_geojson_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's geometry as GeoJSON text."""
    z = feeds.read_zone_features(Landed(spark, data_dir).zone_features)
    return z.select("feature_no", "qnr", geometry_to_geojson("geometry_type", "coordinates").alias("geojson"))


# ---- warehouse ----------------------------------------------------------------------------

def free_float_hourly_count(spark: SparkSession, data_dir: str, run_date=LATEST) -> DataFrame:
    """Enabled vehicle records per provider, rounded hour and quarter of the loaded day; ``run_date=None`` takes all days."""
    d = _day_or_all(spark, data_dir, run_date)
    lk = Lake(spark, data_dir, warehouse.previous_day(d))
    return warehouse.free_float_hourly_count(lk.free_float_loc(), d)


def station_hourly_sum(spark: SparkSession, data_dir: str, run_date=LATEST) -> DataFrame:
    """Available vehicles per station and rounded hour of the loaded day; ``run_date=None`` takes all days."""
    d = _day_or_all(spark, data_dir, run_date)
    lk = Lake(spark, data_dir, warehouse.previous_day(d))
    return warehouse.station_hourly_sum(lk.station_status(), d)


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant stations with quarter and provider type."""
    lk = Lake(spark, data_dir)
    return warehouse.station_lookup(lk.station_loc(), lk.providers())


def station_zone_rollup(spark: SparkSession, data_dir: str, run_date=LATEST) -> DataFrame:
    """Station sums rolled up to provider, hour and quarter; ``run_date=None`` takes all days."""
    d = _day_or_all(spark, data_dir, run_date)
    lk = Lake(spark, data_dir, warehouse.previous_day(d))
    hourly = warehouse.station_hourly_sum(lk.station_status(), d)
    return warehouse.station_zone_rollup(hourly, warehouse.station_lookup(lk.station_loc(), lk.providers()))


def fact_availability(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The availability fact of the loaded day."""
    d = _run_date(spark, data_dir, run_date)
    return warehouse.fact_availability(*_fact_inputs(spark, data_dir, warehouse.previous_day(d)), d)


def fact_availability_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The availability fact over every day at once."""
    return warehouse.fact_availability(*_fact_inputs(spark, data_dir, None), None)


def fact_availability_one_reading(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The fact with at most one weather reading per hour."""
    d = _run_date(spark, data_dir, run_date)
    return warehouse.fact_availability_one_reading(*_fact_inputs(spark, data_dir, warehouse.previous_day(d)), d)


def dim_weather(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Weather dimension of the loaded day."""
    d = _run_date(spark, data_dir, run_date)
    lk = Lake(spark, data_dir)
    return warehouse.dim_weather(lk.weather(), lk.weather_info(), d)


def dim_time(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Time dimension of the loaded day."""
    d = _run_date(spark, data_dir, run_date)
    lk = Lake(spark, data_dir)
    return warehouse.dim_time(lk.weather(), lk.weather_info(), d)


def dim_provider(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Provider dimension, written as the warehouse provider table."""
    rows = warehouse.dim_provider(Lake(spark, data_dir).providers())
    wh = warehouse_dir or new_run_dir(spark, "warehouse")
    return _replace(rows, f"{wh}/provider", schemas.DIM_PROVIDER)


def dim_location(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Location dimension, written as the warehouse location table in one commit."""
    rows = warehouse.dim_location(Landed(spark, data_dir).zone_features)
    wh = warehouse_dir or new_run_dir(spark, "warehouse")
    return _replace(rows, f"{wh}/location", schemas.DIM_LOCATION)


def condition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weather conditions."""
    return warehouse.condition_catalog(Lake(spark, data_dir).weather_info())


def weather_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with condition text and numeric temperatures."""
    lk = Lake(spark, data_dir)
    return warehouse.weather_with_conditions(lk.weather(), lk.weather_info()).drop("time_request")


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every distinct rounded weather hour."""
    return warehouse.calendar_attributes(Lake(spark, data_dir).weather())


def fact_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of every day with the attributes of the four dimensions."""
    lk = Lake(spark, data_dir)
    fact = fact_availability_all_days(spark, data_dir)
    weather = warehouse.weather_of_day(lk.weather(), lk.weather_info(), None)
    return warehouse.fact_star_join(
        fact,
        warehouse.dim_provider(lk.providers()),
        weather,
        weather.select(*warehouse.calendar_columns("nearest_hour")),
        warehouse.dim_location(lk.landed.zone_features),
    )


# ---- reports ------------------------------------------------------------------------------

def availability_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average vehicles per hour under each condition group."""
    return audits.availability_by_condition(fact_availability_all_days(spark, data_dir), Lake(spark, data_dir).readings())


def availability_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per weekday and hour of day."""
    return audits.availability_by_weekday_hour(fact_availability_all_days(spark, data_dir))


def zone_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily vehicle-hours per quarter."""
    return audits.zone_daily_availability(fact_availability_all_days(spark, data_dir), Landed(spark, data_dir).zone_features)


def provider_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's daily share of vehicle-hours."""
    return audits.provider_daily_share(fact_availability_all_days(spark, data_dir))


def weather_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per rounded hour over the weather period."""
    return audits.weather_hour_coverage(spark, Lake(spark, data_dir).readings())


def provider_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers with more than one name or type."""
    return audits.provider_variant_audit(Landed(spark, data_dir).provider_docs)


def unzoned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle records in the box that no named quarter claims."""
    landed = Landed(spark, data_dir)
    return audits.unzoned_points(landed.vehicle_status, landed.zone_features)


def station_status_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-reporting stations unknown to station information."""
    landed = Landed(spark, data_dir)
    return audits.station_status_without_location(landed.station_status_docs, landed.station_info)


def vehicle_feed_validation(spark: SparkSession, data_dir: str, quarantine_table: str | None = None,
                            checked_table: str | None = None) -> DataFrame:
    """Counts of vehicle records per validation outcome; failing records go to a quarantine table.

    ``checked_table``, if named, keeps all records by outcome; its valid part feeds later steps.
    """
    landed = Landed(spark, data_dir)
    tagged = quality.tag_vehicle_records(landed.vehicle_status, landed.provider_docs)
    return quality.check_feed(tagged, schemas.VEHICLE_STATUS, quality.VEHICLE_REASONS,
                              quarantine_table or new_run_dir(spark, "quarantine_vehicle_status"), checked_table)


STATION_RECORD = (
    "doc_id BIGINT, last_updated BIGINT, received_at TIMESTAMP, station_id STRING, is_installed BOOLEAN, "
    "is_renting BOOLEAN, is_returning BOOLEAN, num_bikes_available INT, provider_id STRING, num_docks_available INT"
)


def station_status_validation(spark: SparkSession, data_dir: str, quarantine_table: str | None = None,
                              checked_table: str | None = None) -> DataFrame:
    """Counts of station status records per validation outcome, stored like those of the vehicle feed."""
    landed = Landed(spark, data_dir)
    tagged = quality.tag_station_records(landed.station_status_docs, landed.station_info)
    return quality.check_feed(tagged, STATION_RECORD, quality.STATION_REASONS,
                              quarantine_table or new_run_dir(spark, "quarantine_station_status"), checked_table)


def stale_vehicle_records(spark: SparkSession, data_dir: str, max_lag_seconds: float = 3600) -> DataFrame:
    """Stale vehicle records per provider and landing day."""
    return audits.stale_vehicle_records(Landed(spark, data_dir).vehicle_status, max_lag_seconds)


def duplicate_vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles listed more than once in one snapshot."""
    return audits.duplicate_vehicle_rows(Landed(spark, data_dir).vehicle_status)


def approx_distinct_vehicles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per provider and local day."""
    return audits.approx_distinct_vehicles_daily(Landed(spark, data_dir).vehicle_status)


def approx_distinct_vehicles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per quarter and day."""
    return audits.approx_distinct_vehicles_by_zone(Lake(spark, data_dir).free_float_loc())


def approx_zone_hour_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hourly counts per quarter."""
    hourly = warehouse.free_float_hourly_count(Lake(spark, data_dir).free_float_loc(), None)
    return audits.approx_zone_hour_quantiles(hourly)


def availability_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares response of hourly availability to temperature per vehicle type."""
    lk = Lake(spark, data_dir)
    weather = warehouse.weather_with_conditions(lk.weather(), lk.weather_info())
    return audits.availability_weather_regression(
        fact_availability_all_days(spark, data_dir), warehouse.dim_provider(lk.providers()), weather
    )


def station_occupancy_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy of docking capacity per quarter and rounded hour, over all days."""
    lk = Lake(spark, data_dir)
    enriched = lake.station_records_enriched(lk.pages, lk.landed.provider_docs, lk.landed.station_info,
                                             config.STATION_STATUS_TYPES, config.CITY_BOX, lk.lookups)
    return audits.station_occupancy_by_zone(enriched, lk.station_loc())


def provider_hourly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle arrivals and departures between consecutive snapshots per provider and hour."""
    return audits.provider_hourly_churn(Lake(spark, data_dir).free_float_loc())


def weather_hour_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading closest to each rounded hour, with the hour's reading count."""
    return audits.weather_hour_reading(Lake(spark, data_dir).readings())


def late_rows_after_load(spark: SparkSession, data_dir: str, offset_hours: int = config.LOCAL_OFFSET_HOURS,
                         load_time: str = "01:00") -> DataFrame:
    """Vehicle records per day that landed after the day's load, which runs the next day at ``load_time``."""
    return audits.late_rows_after_load(Landed(spark, data_dir).vehicle_status, offset_hours, minutes_of_day(load_time))


def local_hour_buckets(spark: SparkSession, data_dir: str, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Snapshot epochs with local time, rounded hour and load day."""
    return audits.local_hour_buckets(Landed(spark, data_dir).vehicle_status, offset_hours)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension with validity periods: each station's values and from when to when they held."""
    landed = Landed(spark, data_dir)
    return histories.station_history(landed.station_info, landed.zone_features)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a station had no vehicle to rent."""
    return histories.station_outages(Lake(spark, data_dir).station_status())


def quarter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flows of free-floating vehicles between quarters."""
    return histories.quarter_flows(Lake(spark, data_dir).free_float_loc())


def open_data_flows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Vehicle moves as open data: each in the finest detail that at least ``k`` vehicles share."""
    return histories.open_data_flows(Lake(spark, data_dir).free_float_loc(), Landed(spark, data_dir).zone_features, k)


def distinct_vehicle_rollup(spark: SparkSession, data_dir: str, sketch_table: str | None = None) -> DataFrame:
    """Different vehicles per hour, day and week in each quarter, district and the city, merged from stored hourly sketches."""
    table, rows = sketch_table or new_run_dir(spark, "vehicle_sketches"), fleets.vehicle_sketches(Lake(spark, data_dir).free_float_loc())
    version = committed.append_batch(rows, table, fleets.VEHICLE_SKETCHES, key="current")
    return fleets.distinct_vehicle_rollup(committed.read_batches(spark, table, fleets.VEHICLE_SKETCHES, [version]),
                                          Landed(spark, data_dir).zone_features)


def provider_fleet_report(spark: SparkSession, data_dir: str, time_zone: str = "Europe/Zurich") -> DataFrame:
    """Peak, average and total number of vehicles per provider and true local day."""
    return fleets.provider_fleet_report(Landed(spark, data_dir).vehicle_status, time_zone)


def vehicles_near_stations(spark: SparkSession, data_dir: str, radius_m: float = 500) -> DataFrame:
    """What a person at a station can rent each hour: docked vehicles and free-floating ones within reach."""
    lk = Lake(spark, data_dir)
    sums = warehouse.station_hourly_sum(lk.station_status(), None)
    return nearby.vehicles_near_stations(sums, lk.station_loc(), lk.free_float_loc(), radius_m)


def parking_hotspots(spark: SparkSession, data_dir: str, min_ratio: float = 2) -> DataFrame:
    """Connected areas where free-floating vehicles pile up."""
    return nearby.parking_hotspots(Lake(spark, data_dir).free_float_loc(), min_ratio)


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual vehicles per quarter and hour of the last seven days."""
    lk = Lake(spark, data_dir)
    rollup = warehouse.station_zone_rollup(warehouse.station_hourly_sum(lk.station_status(), None),
                                           warehouse.station_lookup(lk.station_loc(), lk.providers()))
    counts = forecast.quarter_hours(warehouse.free_float_hourly_count(lk.free_float_loc(), None), rollup)
    counts = Scratch(spark, "availability_forecast").keep(counts, "counts")
    readings = lk.readings().select("weather_id", "main", nearest_hour("time_request").alias("nearest_hour"))
    return forecast.availability_forecast(counts, readings)


# ---- writing jobs -------------------------------------------------------------------------

def _days_in_data(spark: SparkSession, data_dir: str, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> tuple:
    """First and last day of any rounded hour in the vehicle, station and weather feeds."""
    landed = Landed(spark, data_dir)
    epochs = (
        landed.vehicle_status.select(F.col("last_updated").alias("e"))
        .unionByName(landed.station_status_docs.select(F.col("last_updated").alias("e")))
        .unionByName(landed.table("weather_docs").select(F.col("dt").alias("e")))
    )
    day = F.to_date(nearest_hour(epoch_to_local("e", offset_hours)))
    row = epochs.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    return row["lo"], row["hi"]


def _warehouse_rows(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date,
                    shared: Lake | None = None, lake_dir: str | None = None, load_minutes: int | None = None) -> tuple:
    """Fact, weather and time rows of the days ``first..last``, each with ``load_date``.

    ``shared`` reuses the landed reads and measured lookups of another run over the same folder.
    With ``lake_dir`` vehicle, station and weather rows come from the stored lake; ``load_minutes`` then
    leaves out what landed later than that many minutes into the next day.
    """
    lk = Lake(spark, data_dir, first, last_day=last, shared=shared)
    in_range = F.col("load_date").between(F.lit(first), F.lit(last))
    if lake_dir is None:
        vehicles, status, readings, conditions = lk.free_float_loc(), lk.station_status(), lk.weather(), lk.weather_info()
    else:
        vehicles, status = loads.read_lake_days(spark, lake_dir, loads.day_range(first, last), load_minutes)
        readings, conditions = loads.read_lake_weather(spark, lake_dir)
    fact = warehouse.fact_availability(vehicles, status, lk.station_loc(), lk.providers(), readings, conditions, None)
    fact = fact.withColumn("load_date", F.to_date("nearest_hour")).where(in_range)
    weather = warehouse.weather_of_day(readings, conditions, None).withColumn(
        "load_date", F.to_date("nearest_hour")
    ).where(in_range)
    time = weather.select(*warehouse.calendar_columns("nearest_hour"), "load_date")
    return fact, weather, time


def fill_day_lake(spark: SparkSession, data_dir: str, lake_dir: str) -> list[dt.date]:
    """Writes the lake vehicle and status rows, with their landing time, divided by load day; returns the days.

    The weather readings are stored with ids that they keep for good. A rerun replaces every day it writes.
    """
    first, last = _days_in_data(spark, data_dir)
    days = loads.day_range(first, last) if first is not None else []
    lk = Lake(spark, data_dir)
    loads.write_lake_days(lk.free_float_loc(keep=["received_at"]), lk.station_status(keep=["received_at"]), lake_dir, days)
    loads.write_lake_weather(lk.landed.weather_docs, lake_dir)
    return days


def daily_loads_replay(spark: SparkSession, data_dir: str, load_time: str = "01:00", lake_dir: str | None = None,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Fills the lake, then loads every warehouse day from it as the daily loads would have done.

    The load of a day runs the next day at ``load_time`` and sees only rows that had landed by
    then. Every row knows its own day, so all days are made in one pass. Returns the stored facts.
    """
    stored, wh = lake_dir or new_run_dir(spark, "day_lake"), warehouse_dir or new_run_dir(spark, "warehouse")
    days = fill_day_lake(spark, data_dir, stored)
    if days:
        rows = _warehouse_rows(spark, data_dir, days[0], days[-1], lake_dir=stored, load_minutes=minutes_of_day(load_time))
        loads.write_warehouse_days(*rows, wh, days)
    return loads.read_warehouse(spark, wh, loads.FACT_TABLE)


def late_fact_corrections(spark: SparkSession, data_dir: str, load_time: str = "01:00", lake_dir: str | None = None,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Makes every daily run that the landed records call for and returns the changes to days already loaded.

    A run takes place each day at ``load_time``. It loads the day before and corrects earlier days by what
    landed since the last run, from these records alone. Runs go on until everything has landed.
    """
    stored, wh = lake_dir or new_run_dir(spark, "arrivals_lake"), warehouse_dir or new_run_dir(spark, "warehouse")
    lk, (first, last) = Lake(spark, data_dir), _days_in_data(spark, data_dir)
    runs = corrections.store_arrivals(lk.free_float_loc(keep=["received_at"]), lk.station_status(keep=["received_at"]), stored,
                                      minutes_of_day(load_time))
    loads.write_lake_weather(lk.landed.weather_docs, stored)
    if runs is None:
        return spark.createDataFrame([], "run_date DATE, " + corrections.FACT_CHANGES)
    next_day = dt.timedelta(days=1)
    return corrections.apply_runs(
        spark, stored, wh, loads.day_range(min(runs[0], first + next_day), max(runs[1], last + next_day)),
        warehouse.station_lookup(lk.station_loc(), lk.providers()), warehouse.dim_provider(lk.providers()),
        warehouse.weather_of_day(*loads.read_lake_weather(spark, stored), None))


def load_warehouse_day(spark: SparkSession, data_dir: str, run_date=None, warehouse_dir: str | None = None,
                       lake_dir: str | None = None) -> DataFrame:
    """Loads the day before ``run_date`` into the warehouse; a rerun replaces that day.

    Returns the fact rows stored for the day. Without ``warehouse_dir`` the tables are kept
    in a fresh folder under the session's checkpoint location. With ``lake_dir``, a lake that
    :func:`fill_day_lake` wrote, vehicle and station rows come from that day's part of the lake
    and the readings' ids from its weather table, instead of the feeds.
    """
    day = warehouse.previous_day(_run_date(spark, data_dir, run_date))
    wh = warehouse_dir or new_run_dir(spark, "warehouse")
    fact, weather, time = _warehouse_rows(spark, data_dir, day, day, lake_dir=lake_dir)
    loads.write_warehouse_days(fact, weather, time, wh, [day])
    return loads.read_warehouse(spark, wh, loads.FACT_TABLE, [day])


def warehouse_backfill(spark: SparkSession, data_dir: str, first_day=None, last_day=None,
                       warehouse_dir: str | None = None, backfill_id: str = "backfill",
                       days_per_job: int = 7) -> DataFrame:
    """Loads every day of a range; restartable, and a rerun never doubles a day.

    Returns the fact rows stored for the range.
    """
    lo, hi = _days_in_data(spark, data_dir)
    first = as_date(first_day) or lo
    last = as_date(last_day) or hi
    wh = warehouse_dir or new_run_dir(spark, "warehouse")
    shared = Lake(spark, data_dir)
    loads.backfill(spark, lambda a, b: _warehouse_rows(spark, data_dir, a, b, shared), wh, first, last, backfill_id,
                   days_per_job)
    return loads.read_warehouse(spark, wh, loads.FACT_TABLE, loads.day_range(first, last))


def append_lake_rows(spark: SparkSession, data_dir: str, hour=None, lake_table: str | None = None) -> DataFrame:
    """Appends the vehicle ingest of one landing hour to the lake table, all or nothing.

    ``hour`` is a UTC landing hour (default: the hour in which most records landed, the
    latest of equals). Returns the rows appended by this run.
    """
    landed = Landed(spark, data_dir)
    hour_us = F.unix_micros("received_at") - F.pmod(F.unix_micros("received_at"), F.lit(3_600_000_000))
    if hour is None:
        per_hour = landed.vehicle_status.groupBy(hour_us.alias("h")).agg(F.count(F.lit(1)).alias("n"))
        start = per_hour.agg(F.max_by("h", F.struct("n", "h")).alias("h")).first()["h"]
    else:
        h = hour if isinstance(hour, dt.datetime) else dt.datetime.fromisoformat(str(hour))
        start = int(h.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    landed_at = F.col("received_at")  # plain bounds reach the Parquet scan
    vehicles = landed.vehicle_status.where(
        (landed_at >= F.timestamp_micros(F.lit(start))) & (landed_at < F.timestamp_micros(F.lit(start + 3_600_000_000))))
    rows = lake.lake_free_float_loc(vehicles, landed.provider_docs, landed.zone_features)
    table = lake_table or new_run_dir(spark, "lake_free_floating_systems_loc")
    return loads.append_lake_rows(rows, table)


STATION_TABLE = schemas.LAKE_STATION_LOC + ", removed BOOLEAN"


def station_loc_merge(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The lake station table after upserting the landed station information snapshots by station_id.

    Snapshots that an earlier run over ``lake_dir`` merged are left out; their stations stay as
    stored, also when the snapshots are no longer landed. Rows are judged against the provider
    list and quarters of the run that merges them.
    """
    landed = Landed(spark, data_dir)
    merged = loads.merge_new_snapshots(landed.station_info, landed.provider_docs, landed.zone_features,
                                       _lake_table(spark, lake_dir, "station_state"))
    latest = merged.agg(F.max("seen_time")).first()[0]
    rows = loads.station_table(merged, latest if latest is not None else 0)
    return _replace(rows, _lake_table(spark, lake_dir, "station_loc_current"), STATION_TABLE)


# ---- streams ------------------------------------------------------------------------------

# A stream keeps its table and its progress under ``stream_dir``. Called again with
# the same folder it continues with what has landed since; by default each call starts anew.

def _stream_dirs(spark: SparkSession, name: str, stream_dir: str | None = None) -> tuple[str, str]:
    run = stream_dir or new_run_dir(spark, name)
    return f"{run}/table", f"{run}/checkpoint"


def stream_free_float_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                             stream_dir: str | None = None) -> DataFrame:
    """Streams the landed vehicle records into the lake vehicle table until all are consumed."""
    landed = Landed(spark, data_dir)
    table, ckpt = _stream_dirs(spark, "stream_free_float", stream_dir)
    return ingest.free_float_ingest(spark, ingest.landed_source(data_dir, "vehicle_status"), landed.provider_docs,
                                    landed.zone_features, table, ckpt, max_files_per_trigger)


def stream_station_status_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                                 stream_dir: str | None = None) -> DataFrame:
    """Streams the landed station status pages into the lake status table."""
    landed = Landed(spark, data_dir)
    table, ckpt = _stream_dirs(spark, "stream_station_status", stream_dir)
    return ingest.station_status_ingest(spark, ingest.landed_source(data_dir, "station_status_docs"),
                                        landed.provider_docs, landed.station_info, table, ckpt, max_files_per_trigger)


def stream_weather_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          stream_dir: str | None = None) -> DataFrame:
    """Streams the landed weather documents into keyed readings and condition rows; ids continue across calls."""
    table, ckpt = _stream_dirs(spark, "stream_weather", stream_dir)
    return ingest.weather_ingest(spark, ingest.landed_source(data_dir, "weather_docs"), table, f"{table}_conditions",
                                 ckpt, max_files_per_trigger)


def stream_hourly_availability(spark: SparkSession, data_dir: str, delay: str = "2 hours", max_files_per_trigger: int | None = None,
                               stream_dir: str | None = None) -> DataFrame:
    """Hourly free-float counts per provider and quarter, finalised as the watermark passes."""
    landed = Landed(spark, data_dir)
    stream = ingest.landed_stream(spark, ingest.landed_source(data_dir, "vehicle_status"), schemas.VEHICLE_STATUS, max_files_per_trigger)
    rows = lake.lake_free_float_loc(stream, landed.provider_docs, landed.zone_features, keep=["received_at"])
    found = hourly.run_windows(spark, rows, hourly.free_float_counts(), *_stream_dirs(spark, "stream_hourly_availability", stream_dir), delay)
    return found.select("provider_id", "nearest_hour", "qnr", "count")


def stream_station_hourly_sum(spark: SparkSession, data_dir: str, delay: str = "2 hours", max_files_per_trigger: int | None = None,
                              stream_dir: str | None = None) -> DataFrame:
    """Hourly station sums over renting stations, finalised as the watermark passes."""
    landed = Landed(spark, data_dir)
    stream = ingest.landed_stream(spark, ingest.landed_source(data_dir, "station_status_docs"), schemas.STATION_STATUS_DOCS,
                                  max_files_per_trigger)
    rows = lake.lake_station_status(stream, landed.provider_docs, landed.station_info, keep=["received_at"])
    found = hourly.run_windows(spark, rows, hourly.station_sums(), *_stream_dirs(spark, "stream_station_hourly_sum", stream_dir), delay)
    return found.select("nearest_hour", "station_id", "sum")
