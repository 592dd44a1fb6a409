"""Feed validation: tag each landed record with the first rule it fails.

Valid rows pass on unchanged; failing rows keep their values plus a ``reason`` so they can
be written to a quarantine table and inspected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mobilake import config
from mobilake.config import BoundingBox
from mobilake.functions.geo import within_box
from mobilake.operators.asof import join_in_force_per_key
from mobilake.operators.relational import maybe_broadcast
from mobilake.sources import committed, feeds

VALID = "valid"
VEHICLE_REASONS = ("null_bike_id", "null_provider", "unknown_provider", "null_coordinate", "nan_coordinate", "outside_box", "null_flag")
STATION_REASONS = ("null_station_id", "unknown_station", "null_count", "negative_count", "over_capacity", "null_renting")


def tag_vehicle_records(vehicles: DataFrame, provider_docs: DataFrame,
                        box: BoundingBox = config.CITY_BOX) -> DataFrame:
    """Adds ``reason``: the first failing rule, or ``valid``.

    Rules in order: null_bike_id, null_provider, unknown_provider (listed in no provider
    document, exact text), null_coordinate, nan_coordinate, outside_box, null_flag.
    """
    known = feeds.provider_records(provider_docs).select("provider_id").distinct().withColumn("_known", F.lit(True))
    joined = vehicles.join(maybe_broadcast(known, 64), "provider_id", "left")
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(F.col("bike_id").isNull(), "null_bike_id")
        .when(F.col("provider_id").isNull(), "null_provider")
        .when(F.col("_known").isNull(), "unknown_provider")
        .when(lat.isNull() | lon.isNull(), "null_coordinate")
        .when(F.isnan(lat) | F.isnan(lon), "nan_coordinate")
        .when(~within_box(lat, lon, box), "outside_box")
        .when(F.col("is_disabled").isNull(), "null_flag")
        .otherwise(VALID)
    )
    return joined.withColumn("reason", reason).select(*vehicles.columns, "reason")


def tag_station_records(pages: DataFrame, station_info: DataFrame) -> DataFrame:
    """Exploded status records with ``reason``: the first failing rule, or ``valid``.

    Rules in order: null_station_id, unknown_station, null_count, negative_count,
    over_capacity (above the capacity of that station's latest information row at or before
    the page, else its earliest row; skipped when the capacity is null), null_renting.
    """
    records = feeds.station_status_records(pages)
    rows = station_info.select(
        "station_id", F.col("last_updated").alias("_cap_time"), F.col("capacity").alias("_capacity")
    ).dropDuplicates(["station_id", "_cap_time"])
    with_cap = join_in_force_per_key(
        records, "last_updated", rows, "_cap_time", ["station_id"], how="left", known_col="_cap_known"
    )
    count = F.col("num_bikes_available")
    reason = (
        F.when(F.col("station_id").isNull(), "null_station_id")
        .when(F.col("_cap_known").isNull(), "unknown_station")
        .when(count.isNull(), "null_count")
        .when(count < 0, "negative_count")
        .when(F.col("_capacity").isNotNull() & (count > F.col("_capacity")), "over_capacity")
        .when(F.col("is_renting").isNull(), "null_renting")
        .otherwise(VALID)
    )
    return with_cap.withColumn("reason", reason).drop("_capacity", "_cap_known")


def valid_rows(tagged: DataFrame) -> DataFrame:
    """The rows that passed every rule, without the reason column."""
    return tagged.where(F.col("reason") == VALID).drop("reason")


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason") != VALID)


def check_feed(tagged: DataFrame, ddl: str, reasons: Sequence[str], quarantine_table: str,
               checked_table: str | None = None) -> DataFrame:
    """Stores the failing records and returns the number of records per outcome; the feed is read once.

    ``reasons`` lists the outcomes beside valid. With ``checked_table`` every record is stored there, too, divided
    by reason, so that :func:`valid_rows` of it passes the valid ones on; otherwise valid records are only counted.
    """
    spark, ddl = tagged.sparkSession, ddl + ", reason STRING"
    counts = Observation()
    tagged = tagged.observe(counts, *[F.count_if(F.col("reason") == r).alias(r) for r in (*reasons, VALID)])
    if checked_table is None:
        committed.append_batch(quarantined_rows(tagged), quarantine_table, ddl, note="quarantine")
    else:
        version = committed.append_batch(tagged, checked_table, ddl, note="check", divided_by=["reason"])
        committed.append_batch(quarantined_rows(committed.read_batches(spark, checked_table, ddl, [version])), quarantine_table, ddl,
                               note="quarantine")
    return spark.createDataFrame([(r, n) for r, n in counts.get.items() if n], "reason STRING, n_rows BIGINT")
