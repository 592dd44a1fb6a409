"""Warehouse jobs: the availability star schema.

The fact counts vehicles per provider, rounded hour and quarter, from two branches:
free-floating vehicle records (counted) and docked-station statuses (summed, then rolled up
from stations to quarters). Both branches are tagged with the weather reading of their hour
by an equi-join on the rounded hour. Large inputs are aggregated before any join, so only
the small hourly aggregates move through the joins and the union.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake import config
from mobilake.functions.temporal import as_date, bucket_date, calendar_columns, day_local_range, nearest_hour
from mobilake.functions.geo import parse_geometry
from mobilake.operators.relational import distinct_conditions, distinct_providers, is_false, is_in, is_true
from mobilake.sources import feeds


def previous_day(run_date: dt.date | str | None) -> dt.date | None:
    """The day a run loads: the day before ``run_date``; ``None`` stays ``None`` (all days)."""
    d = as_date(run_date)
    return None if d is None else d - dt.timedelta(days=1)


def on_day(ts_col: str, day: dt.date | None) -> F.Column:
    """Rows whose rounded hour falls on ``day``, written as a half-open range on the raw time."""
    if day is None:
        return F.lit(True)
    lo, hi = day_local_range(day)
    # zone-less literals: a Python datetime literal would be read in the session time zone
    lo_ntz = F.expr(f"TIMESTAMP_NTZ'{lo:%Y-%m-%d %H:%M:%S}'")
    hi_ntz = F.expr(f"TIMESTAMP_NTZ'{hi:%Y-%m-%d %H:%M:%S}'")
    return (F.col(ts_col) >= lo_ntz) & (F.col(ts_col) < hi_ntz)


def free_float_hourly_count(lake_free_float: DataFrame, run_date: dt.date | str | None = None,
                            also: Sequence[str] = ()) -> DataFrame:
    """Enabled vehicle records per (provider, rounded hour, quarter) of the loaded day; ``also`` divides them further."""
    day = previous_day(run_date)
    rows = lake_free_float.where(on_day("last_updated", day) & is_false("is_disabled"))
    return (
        rows.select("provider_id", nearest_hour("last_updated").alias("nearest_hour"), "qnr", *also)
        .groupBy("provider_id", "nearest_hour", "qnr", *also)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def station_hourly_sum(lake_status: DataFrame, run_date: dt.date | str | None = None,
                       also: Sequence[str] = ()) -> DataFrame:
    """Available vehicles summed per (rounded hour, station) over renting stations; ``also`` divides them further."""
    day = previous_day(run_date)
    rows = lake_status.where(on_day("last_updated", day) & is_true("is_renting"))
    return (
        rows.select(nearest_hour("last_updated").alias("nearest_hour"), "station_id", "number_vehicles_available", *also)
        .groupBy("nearest_hour", "station_id", *also)
        .agg(F.sum("number_vehicles_available").cast("long").alias("sum"))
    )


def station_lookup(lake_station_loc: DataFrame, lake_providers: DataFrame,
                   types=config.RELEVANT_TYPES) -> DataFrame:
    """Relevant stations with quarter and provider type, deduplicated.

    The left join to distinct provider variants followed by the type filter keeps only
    stations of known providers of the relevant types; a provider with two variants gives
    each station two rows.
    """
    providers = distinct_providers(lake_providers).select(
        "provider_id", F.col("name").alias("provider_name"), "vehicle_type"
    )
    joined = lake_station_loc.select(
        "station_id", F.col("name").alias("station_name"), "provider_id", "qnr"
    ).join(providers, "provider_id", "left")
    return (
        joined.where(is_in("vehicle_type", types))
        .select("station_id", "station_name", "provider_id", "provider_name", "vehicle_type", "qnr")
        .distinct()
    )


def station_zone_rollup(hourly: DataFrame, lookup: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Station sums rolled up to (rounded hour, provider, quarter); an all-null group sums to 0."""
    joined = hourly.join(lookup.select("station_id", "provider_id", "qnr"), "station_id")
    keys = ["nearest_hour", "provider_id", "qnr"]
    return (
        joined.dropna(subset=keys)
        .groupBy(*keys, *also)
        .agg(F.coalesce(F.sum("sum"), F.lit(0)).cast("long").alias("sum"))
    )


def dim_provider(lake_providers: DataFrame, types=config.RELEVANT_TYPES) -> DataFrame:
    """Distinct provider variants of the relevant vehicle types."""
    return distinct_providers(lake_providers, types)


def condition_catalog(lake_weather_info: DataFrame) -> DataFrame:
    """Distinct condition code, description and group; case and spaces count."""
    return distinct_conditions(lake_weather_info)


def weather_with_conditions(lake_weather: DataFrame, lake_weather_info: DataFrame) -> DataFrame:
    """Every reading with its rounded hour, condition text and numeric temperatures.

    A code with two description variants gives two rows; an unknown or null code one row
    with null text.
    """
    catalog = condition_catalog(lake_weather_info).withColumnRenamed("weather_id", "_code")
    joined = lake_weather.join(catalog, lake_weather["weather_id"] == catalog["_code"], "left")
    return joined.select(
        F.col("id").alias("weather_id"),
        nearest_hour("time_request").alias("nearest_hour"),
        "description",
        "main",
        F.expr("try_cast(temperature AS DOUBLE)").alias("temperature"),
        F.expr("try_cast(temp_fees_like AS DOUBLE)").alias("temp_feels_like"),
        "time_request",
    )


def weather_of_day(lake_weather: DataFrame, lake_weather_info: DataFrame,
                   run_date: dt.date | str | None) -> DataFrame:
    """:func:`weather_with_conditions` rows of the loaded day (all days for ``None``)."""
    day = previous_day(run_date)
    return weather_with_conditions(lake_weather.where(on_day("time_request", day)), lake_weather_info)


def dim_weather(lake_weather: DataFrame, lake_weather_info: DataFrame,
                run_date: dt.date | str | None) -> DataFrame:
    """Weather dimension of the loaded day."""
    return weather_of_day(lake_weather, lake_weather_info, run_date).select(
        "weather_id", "description", "main", "temperature", "temp_feels_like"
    )


def dim_time(lake_weather: DataFrame, lake_weather_info: DataFrame,
             run_date: dt.date | str | None) -> DataFrame:
    """Calendar attributes of each dim_weather row's rounded hour, one row per row."""
    return weather_of_day(lake_weather, lake_weather_info, run_date).select(*calendar_columns("nearest_hour"))


def calendar_attributes(lake_weather: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct rounded weather hour."""
    hours = lake_weather.select(nearest_hour("time_request").alias("nearest_hour")).distinct()
    return hours.select(*calendar_columns("nearest_hour"))


def dim_location(zone_features: DataFrame) -> DataFrame:
    """Every quarter feature with district and polygon coordinates (identity reprojection)."""
    z = feeds.read_zone_features(zone_features)
    return z.select(
        "qname", "qnr", "kname", "knr", parse_geometry("geometry_type", "coordinates").alias("polygon")
    )


def fact_rows(free_float: DataFrame, stations: DataFrame, providers: DataFrame, weather: DataFrame) -> DataFrame:
    """The fact from hourly counts of free vehicles, hourly sums of stations, the provider dimension and the weather."""
    readings = weather.select("nearest_hour", "weather_id")
    ids = providers.select("provider_id")
    ff = free_float.join(ids, "provider_id", "left").join(readings, "nearest_hour").select(
        "provider_id", "nearest_hour", "weather_id", F.col("qnr").alias("location_id"),
        F.col("count").alias("no_of_vehicles"),
    )
    st = stations.join(ids, "provider_id").join(readings, "nearest_hour").select(
        "provider_id", "nearest_hour", "weather_id", F.col("qnr").alias("location_id"),
        F.col("sum").alias("no_of_vehicles"),
    )
    return ff.unionByName(st).select(
        "provider_id",
        "nearest_hour",
        F.col("weather_id").cast("int").alias("weather_id"),
        F.col("location_id").cast("int").alias("location_id"),
        F.col("no_of_vehicles").cast("int").alias("no_of_vehicles"),
    )


def fact_availability(
    lake_free_float: DataFrame,
    lake_status: DataFrame,
    lake_station_loc: DataFrame,
    lake_providers: DataFrame,
    lake_weather: DataFrame,
    lake_weather_info: DataFrame,
    run_date: dt.date | str | None,
) -> DataFrame:
    """Vehicles per provider, rounded hour and quarter of the loaded day, with the weather key.

    ``run_date=None`` loads every day at once. Repeated readings in an hour repeat its facts,
    an hour without a reading has none, and provider variants multiply rows.
    """
    providers = dim_provider(lake_providers)
    ff = free_float_hourly_count(lake_free_float, run_date)
    st = station_zone_rollup(station_hourly_sum(lake_status, run_date), station_lookup(lake_station_loc, lake_providers))
    weather = weather_of_day(lake_weather, lake_weather_info, run_date)
    return fact_rows(ff, st, providers, weather)


def one_reading_per_hour(weather: DataFrame) -> DataFrame:
    """The reading with the smallest id of each rounded hour, once."""
    return weather.groupBy("nearest_hour").agg(F.min("weather_id").alias("weather_id"))


def fact_availability_one_reading(
    lake_free_float: DataFrame,
    lake_status: DataFrame,
    lake_station_loc: DataFrame,
    lake_providers: DataFrame,
    lake_weather: DataFrame,
    lake_weather_info: DataFrame,
    run_date: dt.date | str | None,
) -> DataFrame:
    """The fact with at most one reading per hour, so repeated readings no longer multiply facts."""
    providers = dim_provider(lake_providers)
    ff = free_float_hourly_count(lake_free_float, run_date)
    st = station_zone_rollup(station_hourly_sum(lake_status, run_date), station_lookup(lake_station_loc, lake_providers))
    weather = one_reading_per_hour(weather_of_day(lake_weather, lake_weather_info, run_date))
    return fact_rows(ff, st, providers, weather)


def fact_star_join(fact: DataFrame, providers: DataFrame, weather: DataFrame, time: DataFrame,
                   location: DataFrame) -> DataFrame:
    """Fact rows with provider, time, weather and quarter attributes; repeats multiply."""
    return (
        fact.join(providers.select("provider_id", "name", "vehicle_type"), "provider_id")
        .join(weather.select("weather_id", "main", "temperature"), "weather_id")
        .join(time.select("nearest_hour", "weekday", "hour"), "nearest_hour")
        .join(location.select(F.col("qnr").alias("location_id"), "qname", "kname"), "location_id")
        .select(
            "provider_id", "name", "vehicle_type", "nearest_hour", "weekday", "hour", "weather_id", "main",
            "temperature", "location_id", "qname", "kname", "no_of_vehicles",
        )
    )
