"""Continuous ingest: landed feed files to lake tables as they arrive.

Each stream reads a landing folder with a declared schema, runs the same batch pipeline as
the hourly jobs on every micro-batch (``foreachBatch``), and appends the result to a
committed lake table keyed by micro-batch id. A replayed micro-batch therefore replaces its
earlier write, and together with the stream checkpoint a stop-and-restart neither loses nor
repeats rows. ``trigger(availableNow=True)`` consumes what has landed and stops.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import config, schemas
from mobilake.plans import lake
from mobilake.sources import committed


#: Landed bytes a micro-batch takes unless it is bounded by files, so that a failure repeats no more than that.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3


def landed_stream(spark: SparkSession, source: str, ddl: str, max_files_per_trigger: int | None = None,
                  with_position: bool = False) -> DataFrame:
    """A stream of the Parquet files landing at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.struct_type(ddl))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    df = reader.parquet(source)
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return df


def landed_source(data_dir: str, name: str) -> str:
    """Stream source for a landed table of a data folder, whether it is one file or a folder."""
    return os.path.join(data_dir, f"{name}.parq[u]et")


def run_to_lake(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], table: str, ddl: str,
                checkpoint: str) -> None:
    """Appends ``transform(micro-batch)`` to a committed lake table until the landed input is consumed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        committed.append_batch(transform(batch), table, ddl, note="stream", key=f"batch-{batch_id:012d}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def free_float_ingest(spark: SparkSession, source: str, provider_docs: DataFrame, zone_features: DataFrame,
                      table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams landed vehicle records into the lake vehicle table; returns the table's rows."""
    stream = landed_stream(spark, source, schemas.VEHICLE_STATUS, max_files_per_trigger)
    lookups = lake.Lookups(provider_docs, None, zone_features)
    run_to_lake(stream, lambda b: lake.lake_free_float_loc(b, provider_docs, zone_features, lookups=lookups), table,
                schemas.LAKE_FREE_FLOAT_LOC, checkpoint)
    return committed.read_batches(spark, table, schemas.LAKE_FREE_FLOAT_LOC)


def station_status_ingest(spark: SparkSession, source: str, provider_docs: DataFrame, station_info: DataFrame,
                          table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams landed station status pages into the lake status table; returns the table's rows."""
    stream = landed_stream(spark, source, schemas.STATION_STATUS_DOCS, max_files_per_trigger)
    lookups = lake.Lookups(provider_docs, station_info, None)
    run_to_lake(stream, lambda b: lake.lake_station_status(b, provider_docs, station_info, lookups=lookups), table,
                schemas.LAKE_STATION_STATUS, checkpoint)
    return committed.read_batches(spark, table, schemas.LAKE_STATION_STATUS)


def weather_ingest(spark: SparkSession, source: str, readings_table: str, conditions_table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   offset_hours: int = config.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Streams landed weather documents into keyed readings and condition rows.

    Reading ids continue after the largest id of the earlier micro-batches, so they stay
    consecutive across micro-batches and restarts; a replayed micro-batch gets the same ids.
    Returns the readings table's rows.
    """
    stream = landed_stream(spark, source, schemas.WEATHER_DOCS, max_files_per_trigger, with_position=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"batch-{batch_id:012d}"
        # each commit notes the last id given so far, so no micro-batch reads the stored readings
        last_id = F.expr("try_cast(note AS BIGINT)")
        start = committed.commits(spark, readings_table).where(F.col("key") < key).agg(F.max(last_id)).first()[0] or 0
        committed.append_batch(lake.lake_weather(batch, start=start, offset_hours=offset_hours), readings_table,
                               schemas.LAKE_WEATHER, note=str(start + batch.count()), key=key)
        committed.append_batch(lake.lake_weather_info(batch), conditions_table, schemas.LAKE_WEATHER_INFO,
                               note="stream", key=key)

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return committed.read_batches(spark, readings_table, schemas.LAKE_WEATHER)
