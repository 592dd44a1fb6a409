"""Forecast of available vehicles per quarter and hour from calendar and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hours' worth of average vehicles that pull a calendar and weather factor towards one.
PRIOR_HOURS = 48


def quarter_hours(free_float_counts: DataFrame, station_rollup: DataFrame) -> DataFrame:
    """Vehicles per rounded hour and quarter, free-floating and docked; the null quarter stays for its hours."""
    both = free_float_counts.select("nearest_hour", "qnr", F.col("count").alias("n")).unionByName(
        station_rollup.select("nearest_hour", "qnr", F.col("sum").alias("n")))
    return both.groupBy("nearest_hour", "qnr").agg(F.sum("n").alias("n"))


def availability_forecast(counts: DataFrame, readings: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecasts the last ``test_days`` dates of :func:`quarter_hours` from all earlier hours.

    The forecast is the quarter's mean at that hour of day, times a factor for working day or
    weekend and the hour's condition group: how far such training hours lay above or below the
    means, all quarters together, drawn towards one where there are few. ``readings`` gives each
    hour's condition group; hours without a reading form a group, and a group that training
    never saw has factor one. Of the test hours only date and weather are used.
    """
    first_test = F.date_sub(F.max(F.to_date("nearest_hour")).over(Window.partitionBy()), test_days - 1)
    weather = readings.groupBy("nearest_hour").agg(F.min_by("main", "weather_id").alias("_main"))
    hours = counts.select("nearest_hour").distinct().join(weather, "nearest_hour", "left").select(
        "nearest_hour", "_main", F.hour("nearest_hour").alias("_hour"), (F.weekday("nearest_hour") >= 5).alias("_weekend"),
        (F.to_date("nearest_hour") >= first_test).alias("_test"))
    known = counts.where("qnr IS NOT NULL").join(hours, "nearest_hour")
    trained = known.where("NOT _test")

    # mean per quarter and hour of day; hours in which a quarter has no row count as zero
    training_hours = hours.where("NOT _test").groupBy("_hour").agg(F.count(F.lit(1)).alias("_hours"))
    quarters = trained.groupBy("qnr").agg(F.sum("n").alias("_all")).withColumn("_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    at_hour = trained.groupBy("qnr", "_hour").agg(F.sum("n").alias("_n"))
    every = F.sum("_hours").over(Window.partitionBy("qnr"))
    means = quarters.join(at_hour, ["qnr", "_hour"], "left").join(training_hours, "_hour", "left").select(
        "qnr", "_hour", F.when(F.col("_hours") > 0, F.coalesce("_n", F.lit(0)) / F.col("_hours"))
        .otherwise(F.col("_all") / every).alias("_mean"))

    kind = ["_weekend", "_main"]
    expected = means.groupBy("_hour").agg(F.sum("_mean").alias("_expected"))
    seen = trained.groupBy("nearest_hour").agg(F.sum("n").alias("_seen"))
    past = hours.where("NOT _test").join(expected, "_hour").join(seen, "nearest_hour", "left")
    prior = PRIOR_HOURS * F.avg("_mean_hour")
    factors = past.withColumn("_mean_hour", F.avg("_expected").over(Window.partitionBy())).groupBy(*kind).agg(
        ((F.sum(F.coalesce("_seen", F.lit(0))) + prior) / (F.sum("_expected") + prior)).alias("_factor")
    ).select(F.col("_weekend").alias("_w"), F.col("_main").alias("_m"), "_factor")

    ahead = hours.where("_test").join(
        factors, F.equal_null("_weekend", "_w") & F.equal_null("_main", "_m"), "left").join(means, "_hour")
    actual = counts.select("nearest_hour", "qnr", "n")
    return ahead.join(actual, ["nearest_hour", "qnr"], "left").select(
        "qnr", "nearest_hour", F.coalesce("n", F.lit(0)).alias("actual"),
        (F.col("_mean") * F.coalesce(F.nanvl("_factor", F.lit(1.0)), F.lit(1.0))).alias("predicted"))
