"""Reports over the lake and the fact: availability summaries, coverage and data audits.

All of them are aggregations with map-side partial aggregation; none collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobilake import config
from mobilake.config import BoundingBox
from mobilake.functions.geo import box_bounds
from mobilake.functions.temporal import epoch_to_local, instant_to_local, nearest_hour, weekday_name
from mobilake.operators.relational import is_true, maybe_broadcast
from mobilake.operators.spatial import assign_zones, zone_parts
from mobilake.sources import feeds


def availability_by_condition(fact: DataFrame, reading_groups: DataFrame) -> DataFrame:
    """Average vehicles per hour under each primary condition group.

    ``reading_groups`` maps each reading id (``weather_id``) to the ``main`` group of its
    document's first condition.
    """
    groups = reading_groups.select("weather_id", F.col("main").alias("_main"))
    joined = fact.join(groups, "weather_id", "left")
    return joined.groupBy(F.col("_main").alias("main")).agg(
        F.countDistinct("nearest_hour").alias("n_hours"),
        F.sum("no_of_vehicles").cast("long").alias("vehicles"),
    ).withColumn("avg_per_hour", F.col("vehicles") / F.col("n_hours"))


def availability_by_weekday_hour(fact: DataFrame) -> DataFrame:
    """Vehicles per weekday and hour of day, and their average per distinct date."""
    rows = fact.select(
        weekday_name("nearest_hour").alias("weekday"),
        F.hour("nearest_hour").cast("int").alias("hour"),
        F.to_date("nearest_hour").alias("_date"),
        "no_of_vehicles",
    )
    return rows.groupBy("weekday", "hour").agg(
        F.sum("no_of_vehicles").cast("long").alias("vehicles"),
        F.countDistinct("_date").alias("n_days"),
    ).withColumn("avg_per_day", F.col("vehicles") / F.col("n_days"))


def zone_names(zones: DataFrame) -> DataFrame:
    """qnr -> (qname, kname) of the feature with that qnr and the highest position."""
    z = feeds.read_zone_features(zones).where(F.col("qnr").isNotNull())
    best = z.groupBy("qnr").agg(F.max_by(F.struct("qname", "kname"), "feature_no").alias("_z"))
    return best.select("qnr", F.col("_z.qname").alias("qname"), F.col("_z.kname").alias("kname"))


def zone_daily_availability(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily vehicle-hours and provider count per quarter, with quarter and district names."""
    daily = fact.groupBy("location_id", F.to_date("nearest_hour").alias("day")).agg(
        F.sum("no_of_vehicles").cast("long").alias("vehicle_hours"),
        F.countDistinct("provider_id").alias("n_providers"),
    )
    names = maybe_broadcast(zone_names(zones).withColumnRenamed("qnr", "location_id"), 256)
    return daily.join(names, "location_id", "left").select(
        "location_id", "day", "qname", "kname", "vehicle_hours", "n_providers"
    )


def provider_daily_share(fact: DataFrame) -> DataFrame:
    """Each provider's share of the day's vehicle-hours; shares of a day add to 1."""
    daily = fact.groupBy(F.to_date("nearest_hour").alias("day"), "provider_id").agg(
        F.sum("no_of_vehicles").cast("long").alias("vehicle_hours")
    )
    total = F.sum("vehicle_hours").over(Window.partitionBy("day"))
    return daily.withColumn(
        "share", F.when(total != 0, F.col("vehicle_hours") / total)
    )


def weather_hour_coverage(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """Readings per rounded hour over the whole weather period, gaps included.

    ``readings`` carries ``time_request`` and ``dt`` of each reading. The hour series is a
    distributed ``range`` between the first and last rounded hour.
    """
    hours = readings.select("dt", nearest_hour("time_request").alias("nearest_hour"))
    idx = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', nearest_hour)")
    per_hour = hours.groupBy(idx.alias("_h")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.countDistinct("dt").alias("n_distinct_dt")
    )
    bounds = per_hour.agg(F.min("_h").alias("lo"), F.max("_h").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        series = spark.range(0).withColumnRenamed("id", "_h")
    else:
        series = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).withColumnRenamed("id", "_h")
    out = series.join(per_hour, "_h", "left").select(
        F.timestamp_add("HOUR", F.col("_h"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("nearest_hour"),
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("n_distinct_dt", F.lit(0)).cast("long").alias("n_distinct_dt"),
    )
    return out.withColumn(
        "status",
        F.when(F.col("n_readings") == 0, "missing").when(F.col("n_readings") == 1, "ok").otherwise("repeated"),
    )


def provider_variant_audit(provider_docs: DataFrame) -> DataFrame:
    """Providers listed under more than one (name, vehicle type) pair."""
    records = feeds.provider_records(provider_docs)
    per_id = records.groupBy("provider_id").agg(
        F.countDistinct(F.struct("name", "vehicle_type")).cast("int").alias("n_variants"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("vehicle_type")).alias("types"),
        F.countDistinct("doc_id").cast("int").alias("n_documents"),
    )
    return per_id.where(F.col("n_variants") > 1)


def unzoned_points(vehicles: DataFrame, zones: DataFrame, box: BoundingBox = config.CITY_BOX) -> DataFrame:
    """Per provider: records inside the box, those no quarter holds, those whose quarter is unnamed."""
    inside = vehicles.where(box_bounds("lat", "lon", box)).select("provider_id", "lat", "lon")
    zoned = assign_zones(inside, zone_parts(feeds.read_zone_features(zones)))
    return zoned.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_in_box"),
        F.count(F.when(F.col("feature_no").isNull(), 1)).alias("n_no_zone"),
        F.count(F.when(F.col("feature_no").isNotNull() & F.col("qname").isNull(), 1)).alias("n_null_name"),
    )


def station_status_without_location(pages: DataFrame, station_info: DataFrame) -> DataFrame:
    """Stations reporting status that no station information snapshot knows."""
    records = feeds.station_status_records(pages).where(F.col("station_id").isNotNull())
    known = station_info.select("station_id").distinct()
    unknown = records.join(known, "station_id", "left_anti")
    return unknown.groupBy("station_id").agg(
        F.min("provider_id").alias("provider_id"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
    ).select("station_id", "provider_id", "n_records", "first_seen", "last_seen")


def stale_vehicle_records(vehicles: DataFrame, max_lag_seconds: float = 3600) -> DataFrame:
    """Share of records per provider and UTC landing day whose snapshot lags its landing."""
    lag = F.unix_micros("received_at") / F.lit(1_000_000.0) - F.col("last_updated")
    rows = vehicles.select(
        "provider_id", F.to_date(instant_to_local("received_at", 0)).alias("day"), lag.alias("_lag")
    )
    return rows.groupBy("provider_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_lag") > F.lit(max_lag_seconds), 1)).alias("n_stale"),
        F.max("_lag").alias("max_lag"),
    )


def duplicate_vehicle_rows(vehicles: DataFrame) -> DataFrame:
    """Vehicles listed more than once in one snapshot, with the number of distinct positions.

    Two plain aggregations: rows per (vehicle, snapshot, position), combined map-side, then
    positions and rows per (vehicle, snapshot). Null coordinates group as one value.
    """
    keyed = vehicles.where(F.col("bike_id").isNotNull())
    keys = ["bike_id", "provider_id", "last_updated"]
    per_position = keyed.groupBy(*keys, "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_position.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
    )
    return groups.where(F.col("n_rows") > 1)


def approx_distinct_vehicles_daily(vehicles: DataFrame, offset_hours: int = config.LOCAL_OFFSET_HOURS,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per provider and local day."""
    rows = vehicles.where(F.col("bike_id").isNotNull()).select(
        "provider_id", F.to_date(epoch_to_local("last_updated", offset_hours)).alias("day"), "bike_id"
    )
    return rows.groupBy("provider_id", "day").agg(F.approx_count_distinct("bike_id", rsd).alias("n_vehicles"))


def approx_distinct_vehicles_by_zone(lake_free_float: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per quarter and day."""
    rows = lake_free_float.where(F.col("vehicle_id").isNotNull()).select(
        "qnr", F.to_date("last_updated").alias("day"), "vehicle_id"
    )
    return rows.groupBy("qnr", "day").agg(F.approx_count_distinct("vehicle_id", rsd).alias("n_vehicles"))


def approx_zone_hour_quantiles(hourly_counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each quarter's hourly vehicle totals."""
    totals = hourly_counts.groupBy("qnr", "nearest_hour").agg(F.sum("count").alias("_total"))
    q = F.percentile_approx("_total", [0.5, 0.9], accuracy)
    return totals.groupBy("qnr").agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q")).select(
        "qnr", "n_hours", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def availability_weather_regression(fact: DataFrame, providers: DataFrame, weather: DataFrame) -> DataFrame:
    """Least-squares fit of hourly availability per vehicle type on temperature.

    ``weather`` rows are readings with ``weather_id`` and ``temperature`` (one per reading).
    """
    temps = weather.select("weather_id", "temperature").dropDuplicates(["weather_id"])
    samples = (
        fact.join(providers.select("provider_id", "vehicle_type"), "provider_id")
        .join(temps, "weather_id")
        .where(F.col("temperature").isNotNull() & F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type", "nearest_hour", "weather_id")
        .agg(F.sum("no_of_vehicles").cast("double").alias("y"), F.first("temperature").alias("x"))
    )
    fit = samples.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.countDistinct("x").alias("_nx"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"),
    )
    return fit.where(F.col("_nx") >= 2).drop("_nx")


def late_rows_after_load(vehicles: DataFrame, offset_hours: int = config.LOCAL_OFFSET_HOURS,
                         load_minutes: int = 60) -> DataFrame:
    """Per load day, records that landed after that day's warehouse load ran."""
    hour = nearest_hour(epoch_to_local("last_updated", offset_hours))
    rows = vehicles.select(
        F.to_date(hour).alias("day"), instant_to_local("received_at", offset_hours).alias("_landed")
    )
    load_at = F.timestamp_add("MINUTE", F.lit(load_minutes), F.date_add("day", 1).cast("timestamp_ntz"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_landed") >= load_at, 1)).alias("n_late"),
    )


def local_hour_buckets(vehicles: DataFrame, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Each distinct snapshot epoch with its local time, rounded hour and load day."""
    epochs = vehicles.select("last_updated").distinct()
    local = epoch_to_local("last_updated", offset_hours)
    return epochs.select(
        "last_updated", local.alias("local_time"), nearest_hour(local).alias("nearest_hour")
    ).withColumn("load_day", F.to_date("nearest_hour"))


def station_occupancy_by_zone(enriched_status: DataFrame, station_quarters: DataFrame) -> DataFrame:
    """Share of docking capacity holding vehicles, per quarter and rounded hour, over all days.

    ``enriched_status`` are renting-or-not status records joined to the station snapshot in
    force (with ``station_capacity``); ``station_quarters`` maps ``station_id`` to ``qnr``.
    Only renting stations count. Records without both values, or with a count below zero or above
    the capacity, say nothing about occupancy; ``n_excluded`` counts them.
    """
    rows = enriched_status.where(is_true("is_renting")).select(
        "station_id",
        nearest_hour(epoch_to_local("last_updated", config.LOCAL_OFFSET_HOURS)).alias("nearest_hour"),
        "num_bikes_available",
        "station_capacity",
    )
    quarters = maybe_broadcast(station_quarters.select("station_id", "qnr").distinct(), 64)
    valid = F.coalesce(F.col("num_bikes_available").between(0, F.col("station_capacity")), F.lit(False))
    per = rows.join(quarters, "station_id").groupBy("qnr", "nearest_hour").agg(
        F.count_if(valid).alias("n_records"),
        F.count_if(~valid).alias("n_excluded"),
        F.sum(F.when(valid, F.col("num_bikes_available"))).cast("long").alias("vehicles"),
        F.sum(F.when(valid, F.col("station_capacity"))).cast("long").alias("capacity"),
    )
    return per.withColumn(
        "occupancy", F.when(F.col("capacity") > 0, F.col("vehicles") / F.col("capacity"))
    )


def provider_hourly_churn(lake_free_float: DataFrame) -> DataFrame:
    """Vehicles arriving in and leaving each provider's feed between consecutive snapshots.

    Snapshots are the distinct ``last_updated`` values of a provider's lake rows. A vehicle
    arrives at a snapshot if it is listed there but not in the provider's previous snapshot,
    and departs at a snapshot if it was listed in the previous one but not there. Both are
    counted per provider and rounded hour of the later snapshot; a provider's first snapshot
    has no previous one and gives no row. Snapshots are numbered per provider; a vehicle's
    neighbouring numbers then show where it came and went, so the vehicle rows are shuffled once,
    by (provider, vehicle), which no provider can dominate.
    """
    v = lake_free_float.where(F.col("vehicle_id").isNotNull()).select("provider_id", "last_updated", "vehicle_id")
    provider = Window.partitionBy("provider_id")
    order = provider.orderBy("last_updated")
    snaps = v.select("provider_id", "last_updated").distinct().select(
        "provider_id", "last_updated", F.row_number().over(order).alias("_n"), F.count(F.lit(1)).over(provider).alias("_last"))
    vehicle = Window.partitionBy("provider_id", "vehicle_id").orderBy("_n")
    seen = v.join(maybe_broadcast(snaps, 64), ["provider_id", "last_updated"]).select(
        "provider_id", "_n", "_last", F.lag("_n", 1, -1).over(vehicle).alias("_before"),
        F.lead("_n").over(vehicle).alias("_after"))
    came = (F.col("_n") > 1) & (F.col("_before") < F.col("_n") - 1)
    left = (F.col("_n") < F.col("_last")) & (F.col("_after").isNull() | (F.col("_after") > F.col("_n") + 1))
    move = lambda n, a, d: F.struct(n.alias("_n"), F.lit(a).alias("_a"), F.lit(d).alias("_d"))
    moves = seen.select("provider_id", F.inline(F.array_compact(F.array(
        F.when(came, move(F.col("_n"), 1, 0)), F.when(left, move(F.col("_n") + 1, 0, 1)))))
    ).groupBy("provider_id", "_n").agg(F.sum("_a").alias("_a"), F.sum("_d").alias("_d"))
    per_snapshot = snaps.where("_n > 1").join(moves, ["provider_id", "_n"], "left").select(
        "provider_id", nearest_hour("last_updated").alias("nearest_hour"),
        F.coalesce("_a", F.lit(0)).alias("_a"), F.coalesce("_d", F.lit(0)).alias("_d"),
    )
    return per_snapshot.groupBy("provider_id", "nearest_hour").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.sum("_a").cast("long").alias("arrivals"),
        F.sum("_d").cast("long").alias("departures"),
    )


def weather_hour_reading(readings: DataFrame) -> DataFrame:
    """The reading closest to each rounded hour, and how many readings that hour has.

    ``readings`` carries ``weather_id``, ``dt`` and ``time_request``. The chosen reading has
    the smallest distance between its local time and the hour (the smaller id on a tie);
    ``n_readings`` above one marks the hours whose facts the warehouse would repeat.
    """
    hour = nearest_hour("time_request")
    dist = F.abs(F.expr("timestampdiff(SECOND, nearest_hour, time_request)"))
    rows = readings.select("weather_id", "dt", "time_request", hour.alias("nearest_hour")).withColumn("_dist", dist)
    per = rows.groupBy("nearest_hour").agg(
        F.min_by(F.struct("weather_id", "dt", "_dist"), F.struct("_dist", "weather_id")).alias("_c"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return per.select(
        "nearest_hour",
        F.col("_c.weather_id").alias("weather_id"),
        F.col("_c.dt").alias("dt"),
        F.col("_c._dist").cast("long").alias("seconds_from_hour"),
        "n_readings",
    )
