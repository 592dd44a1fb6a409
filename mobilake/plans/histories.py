"""Reports over successive observations: station periods, outages and vehicle moves.

Snapshots repeat the same fact every few minutes. Each report first reduces them to one
observation per station or vehicle and time, then compares neighbours in time within one
station or vehicle, so repeated records and landing order change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake import config
from mobilake.functions.temporal import epoch_to_local
from mobilake.operators.relational import maybe_broadcast
from mobilake.operators.spatial import assign_zones, zone_parts
from mobilake.sources import feeds
from mobilake.sources.scratch import Scratch

STATE = ["station_id", "name", "provider_id", "lat", "lon"]


def station_history(station_info: DataFrame, zone_features: DataFrame,
                    offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """One row per unbroken period in which every snapshot lists a station with the same values.

    ``valid_from`` is the period's first snapshot, ``valid_to`` the first snapshot after it (null
    while the period lasts), so a fact's time picks the station as it then was. A station that
    is missing from a snapshot and returns starts a new period.
    """
    times = station_info.select("last_updated").distinct()  # one row per snapshot
    order = Window.orderBy("last_updated")
    snapshots = times.select("last_updated", F.row_number().over(order).alias("_n"),
                             F.lead("last_updated").over(order).alias("_next"))
    listed = station_info.select(*STATE, "last_updated").distinct().join(maybe_broadcast(snapshots, 32), "last_updated")
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*STATE).orderBy("_n"))
    periods = listed.withColumn("_run", run).groupBy(*STATE, "_run").agg(
        F.min("last_updated").alias("_from"), F.max_by("_next", "_n").alias("_to"))
    return assign_zones(periods, zone_parts(feeds.read_zone_features(zone_features))).select(
        *STATE, "qnr", "qname",
        epoch_to_local("_from", offset_hours).alias("valid_from"),
        epoch_to_local("_to", offset_hours).alias("valid_to"),
    )


def station_outages(lake_status: DataFrame) -> DataFrame:
    """Every period in which a station offered no vehicle, with its start, end and number of polls.

    A poll offers vehicles if any of its records is renting with a count above zero; records
    without both values say nothing. ``ended`` is the next poll with vehicles, null if none follows.
    """
    offers = F.col("is_renting") & (F.col("number_vehicles_available") > 0)
    polls = lake_status.where("is_renting IS NOT NULL AND number_vehicles_available IS NOT NULL").groupBy(
        "station_id", "last_updated").agg(F.max(offers).alias("_offers"))
    from_last = Window.partitionBy("station_id").orderBy(F.desc("last_updated"))
    ended = F.min(F.when(F.col("_offers"), F.col("last_updated"))).over(from_last)
    return polls.withColumn("ended", ended).where(~F.col("_offers")).groupBy("station_id", "ended").agg(
        F.min("last_updated").alias("started"), F.count(F.lit(1)).alias("n_polls"),
    ).select("station_id", "started", "ended", "n_polls")


VEHICLE = ["provider_id", "vehicle_id"]


def quarter_moves(lake_free_float: DataFrame) -> DataFrame:
    """Moves of vehicles between quarters: vehicle, time of arrival, from_qnr and to_qnr.

    A vehicle listed at several positions at one time counts at the smallest latitude, then longitude.
    """
    seen = lake_free_float.where(F.col("vehicle_id").isNotNull()).groupBy(*VEHICLE, "last_updated").agg(
        F.min(F.struct("lat", "lon", "qnr")).alias("_at"))
    before = F.lag(F.struct("_at.qnr")).over(Window.partitionBy(*VEHICLE).orderBy("last_updated"))
    return seen.select(*VEHICLE, "last_updated", before.alias("_before"), F.col("_at.qnr").alias("to_qnr")).where(
        F.col("_before").isNotNull() & ~F.equal_null("_before.qnr", "to_qnr")).select(
        *VEHICLE, "last_updated", F.col("_before.qnr").alias("from_qnr"), "to_qnr")


def quarter_flows(lake_free_float: DataFrame) -> DataFrame:
    """Moves of vehicles between quarters per day of arrival, from where each vehicle is seen next."""
    flow = ["day", "from_qnr", "to_qnr"]
    per_vehicle = quarter_moves(lake_free_float).withColumn("day", F.to_date("last_updated")).groupBy(*VEHICLE, *flow).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_vehicle.groupBy(*flow).agg(F.sum("_n").alias("n_moves"), F.count(F.lit(1)).alias("n_vehicles"))


def open_data_flows(lake_free_float: DataFrame, zone_features: DataFrame, k: int = 5) -> DataFrame:
    """Vehicle moves for publication, each in the finest detail that at least ``k`` vehicles share.

    Level 1 tells hour and quarters, 2 day and quarters, 3 day and districts, 4 the day alone.
    Moves of groups with fewer vehicles go on to the next level; what is left after the last is
    not published. Each level's moves are written once, and only few per group go on.
    """
    districts = zone_features.groupBy("properties.qnr").agg(F.max_by("properties.knr", "feature_no").alias("knr"))
    moves = quarter_moves(lake_free_float)
    for end in ("from", "to"):
        known = districts.select(F.col("qnr").alias(f"{end}_qnr"), F.col("knr").alias(f"{end}_knr"))
        moves = moves.join(maybe_broadcast(known, 32), f"{end}_qnr", "left")
    ends = ["from_qnr", "to_qnr", "from_knr", "to_knr"]
    left = moves.select(*VEHICLE, F.date_trunc("hour", "last_updated").cast("timestamp_ntz").alias("starts"), *ends, F.lit(1).alias("n"))
    scratch, published = Scratch(zone_features.sparkSession, "open_data_flows"), []
    for level, kept in enumerate((ends, ends, ends[2:], []), 1):
        if level == 2:
            left = left.withColumn("starts", F.to_date("starts").cast("timestamp_ntz"))
        group = ["starts", *kept]
        per_vehicle = left.groupBy(*VEHICLE, *group).agg(F.sum("n").alias("n"))
        counted = scratch.keep(per_vehicle.withColumn("vehicles", F.count(F.lit(1)).over(Window.partitionBy(*group))), f"level{level}")
        numbers = [F.col(c) for c in kept[:2]] or [F.lit(None).cast("int")] * 2
        published.append(counted.where(F.col("vehicles") >= k).groupBy(*group).agg(
            F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_vehicles")).select(
            F.lit(level).alias("level"), "starts", numbers[0].alias("from_no"), numbers[1].alias("to_no"), "n_moves", "n_vehicles"))
        left = counted.where(F.col("vehicles") < k)
    return reduce(DataFrame.unionAll, published)
