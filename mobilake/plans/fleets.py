"""How many different vehicles there are: for any period and area, and per provider for the permit office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake import config
from mobilake.config import BoundingBox
from mobilake.functions.geo import box_bounds
from mobilake.functions.temporal import epoch_to_local, nearest_hour, seconds_between, with_utc_offset
from mobilake.operators.relational import maybe_broadcast

#: Size of the sketches, as a power of two: a typical error of 0.8%, so that 5% are never reached.
SKETCH_SIZE = 14
VEHICLE_SKETCHES = "nearest_hour TIMESTAMP_NTZ, qnr INT, vehicles BINARY, load_date DATE"


def vehicle_sketches(lake_free_float: DataFrame) -> DataFrame:
    """One sketch of the vehicles seen per rounded hour and quarter; ``load_date`` is the hour's day."""
    hour = nearest_hour("last_updated")
    vehicle = F.concat("provider_id", F.lit("\0"), "vehicle_id")
    return lake_free_float.where(vehicle.isNotNull()).select(hour.alias("nearest_hour"), "qnr", vehicle.alias("vehicle")).groupBy(
        "nearest_hour", "qnr").agg(F.hll_sketch_agg("vehicle", SKETCH_SIZE).alias("vehicles")).withColumn(
        "load_date", F.to_date("nearest_hour"))


def distinct_vehicle_rollup(sketches: DataFrame, zone_features: DataFrame) -> DataFrame:
    """Different vehicles per hour, day and week in each quarter, district and the city, from hourly sketches alone.

    A vehicle seen in several hours or quarters counts once. Sketches without a quarter count for the
    city, those of a quarter without a district for quarter and city.
    """
    districts = zone_features.groupBy(F.col("properties.qnr").alias("qnr")).agg(F.max_by("properties.knr", "feature_no").alias("knr"))
    placed = sketches.join(maybe_broadcast(districts, 32), "qnr", "left")
    day = F.to_date("nearest_hour")
    periods = {"hour": F.col("nearest_hour"), "day": day, "week": F.date_sub(day, F.weekday(day))}
    areas = {"quarter": F.col("qnr"), "district": F.col("knr"), "city": F.lit(None)}
    pair = lambda key, name, value, kind: F.struct(F.lit(key).alias(name[0]), value.cast(kind).alias(name[1]))
    each = placed.select(
        "vehicles", F.explode(F.array(*[pair(k, ("period", "starts"), v, "timestamp_ntz") for k, v in periods.items()])).alias("p"),
        F.array(*[pair(k, ("area", "area_no"), v, "int") for k, v in areas.items()]).alias("areas"))
    each = each.select("vehicles", "p.*", F.explode("areas").alias("a")).select("vehicles", "period", "starts", "a.*")
    return each.where("area = 'city' OR area_no IS NOT NULL").groupBy("period", "starts", "area", "area_no").agg(
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("n_vehicles"))


def provider_fleet_report(vehicles: DataFrame, time_zone: str, box: BoundingBox = config.CITY_BOX) -> DataFrame:
    """Peak, average and total number of vehicles per provider and true local day.

    A fleet is the number of different vehicles seen in the box during a full UTC hour. A day may have 23
    or 25 hours; a local hour that occurs twice is two hours. Repeated records change nothing.
    """
    hour = F.floor(F.col("last_updated") / 3600) * 3600
    day = F.to_date(epoch_to_local("hour", time_zone))
    seen = vehicles.where(F.col("bike_id").isNotNull() & box_bounds("lat", "lon", box)).select(
        "provider_id", hour.cast("long").alias("hour"), "bike_id").distinct().withColumn("day", day)
    fleets = seen.groupBy("provider_id", "day", "hour").agg(F.count("*").alias("n"))
    totals = seen.select("provider_id", "day", "bike_id").distinct().groupBy("provider_id", "day").agg(F.count("*").alias("total"))
    days = fleets.unionByName(totals, allowMissingColumns=True).groupBy("provider_id", "day").agg(
        F.count("hour").cast("int").alias("hours_seen"), F.max("total").alias("n_vehicles"), F.max("n").alias("peak_vehicles"),
        F.max_by(F.col("hour"), F.when(F.col("hour").isNotNull(), F.struct("n", -F.col("hour")))).alias("peak_hour"), F.sum("n").alias("sum"))
    midnight = lambda d: F.convert_timezone(F.lit(time_zone), F.lit("UTC"), d.cast("timestamp_ntz"))
    length = seconds_between(midnight(F.col("day")), midnight(F.date_add("day", 1))) / 3600
    return days.select(
        "provider_id", "day", F.round(length).cast("int").alias("hours_in_day"), "hours_seen", "n_vehicles", "peak_vehicles",
        with_utc_offset(epoch_to_local("peak_hour"), time_zone).alias("peak_at"), (F.col("sum") / F.col("hours_seen")).alias("mean_vehicles"))
