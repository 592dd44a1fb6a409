"""Parquet tables whose writes become visible only when committed.

Each write lands in its own new folder (``<table>/[load_date=D/]version=V``) and is then
recorded in an append-only commit log (``<table>/_commits``). Readers see, per key, only what
its latest commit names: a load that stops half-way is never visible, a rerun of a day
replaces it by committing a newer version, and nothing is ever deleted or overwritten in
place. On object stores this gives the atomic, idempotent day loads and appends that a
plain overwrite cannot.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators.relational import maybe_broadcast

COMMITS = "_commits"
COMMIT_DDL = "key STRING, version STRING, seq BIGINT, note STRING"


def new_version() -> str:
    return uuid.uuid4().hex


def _conform(df: DataFrame, ddl: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.struct_type(ddl).fields])


def read_if_there(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet files under ``path``; no rows if the path does not exist. Any other error fails the read."""
    schema = schemas.struct_type(ddl)
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit(spark: SparkSession, table: str, entries: list[tuple[str, str]], note: str = "") -> None:
    """Records (key, version) pairs as the current versions of their keys."""
    seq = time.time_ns() // 1000
    rows = [(k, v, seq, note) for k, v in entries]
    spark.createDataFrame(rows, schemas.struct_type(COMMIT_DDL)).coalesce(1).write.mode("append").parquet(
        os.path.join(table, COMMITS)
    )


def commits(spark: SparkSession, table: str) -> DataFrame:
    """The commit log; empty when nothing was committed yet."""
    return read_if_there(spark, os.path.join(table, COMMITS), COMMIT_DDL)


def current_versions(spark: SparkSession, table: str) -> DataFrame:
    """The versions that each key's latest commit names, usually one."""
    log = commits(spark, table)
    latest = log.groupBy("key").agg(F.max("seq").alias("seq"))
    return log.join(maybe_broadcast(latest, 128), ["key", "seq"], "left_semi").select("key", "version")


# ---- append-only tables: every committed batch is visible -----------------------------------

def append_batch(df: DataFrame, table: str, ddl: str, note: str = "", key: str | None = None,
                 divided_by: Sequence[str] = ()) -> str:
    """Appends ``df`` as one batch; it becomes visible only once fully written. Returns its version.

    ``key`` names the batch (default: its own version). Writing a batch again under the
    same key, as a replayed stream micro-batch does, replaces the earlier write. Filters on the
    columns of ``divided_by`` later read only the parts they need.
    """
    version = new_version()
    _conform(df, ddl).write.mode("errorifexists").partitionBy(*divided_by).parquet(os.path.join(table, f"version={version}"))
    commit(df.sparkSession, table, [(key or version, version)], note)
    return version


def read_batches(spark: SparkSession, table: str, ddl: str, versions: list[str] | None = None,
                 before_key: str | None = None) -> DataFrame:
    """Rows of every committed batch, of the given versions, or of the keys before ``before_key``."""
    data = _read_layout(spark, table, ddl + ", version STRING")
    live = current_versions(spark, table)
    if before_key is not None:
        live = live.where(F.col("key") < before_key)
    live = live.select("version")
    if versions is not None:
        data, live = (t.where(F.col("version").isin(versions)) for t in (data, live))
    return data.join(maybe_broadcast(live, 128), "version", "left_semi").select(*schemas.column_names(ddl))


# ---- day-partitioned tables: the latest committed version of each day is visible ---------------

def store_days(df: DataFrame, table: str, ddl: str, version: str, gather: bool = True) -> None:
    """Writes rows carrying ``load_date`` under ``version``, which no reader sees before it is committed.

    Rows are gathered by day first, so the number of files follows the size of the days, not tasks times
    days. Without ``gather`` each task writes the rows it has.
    """
    rows = _conform(df, ddl + ", load_date DATE").withColumn("version", F.lit(version))
    rows = rows.hint("rebalance", F.col("load_date")) if gather else rows
    rows.write.mode("append").partitionBy("load_date", "version").parquet(table)


def stored_days(spark: SparkSession, table: str, version: str) -> DataFrame:
    """(load_date) of the days that have rows under ``version``, committed or not."""
    return _read_layout(spark, table, "load_date DATE, version STRING").where(F.col("version") == version).select("load_date").distinct()


def write_days(df: DataFrame, table: str, ddl: str, days: list[dt.date], note: str = "") -> str:
    """Writes rows carrying ``load_date`` as a new version of each of ``days`` and commits them.

    Days of ``days`` without rows are committed too, so they read back empty.
    """
    version = new_version()
    store_days(df, table, ddl, version)
    commit(df.sparkSession, table, [(d.isoformat(), version) for d in days], note)
    return version


def read_days(spark: SparkSession, table: str, ddl: str, days: list[dt.date] | None = None, log: str | None = None) -> DataFrame:
    """Rows of the current version of each day; a day filter prunes partitions.

    ``log`` is the folder of a commit log that several tables share, by default the table's own.
    """
    data = _read_layout(spark, table, ddl + ", load_date DATE, version STRING")
    if days is not None:
        data = data.where(F.col("load_date").isin(days))
    return _live(data, log or table, days).select(*schemas.column_names(ddl), "load_date")


def live_files(spark: SparkSession, table: str) -> DataFrame:
    """(load_date, file, size) for each row that readers see, without reading any row."""
    data = _read_layout(spark, table, "load_date DATE, version STRING")
    return _live(data.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")), table).drop("version")


def _live(data: DataFrame, log: str, days: list[dt.date] | None = None) -> DataFrame:
    live = current_versions(data.sparkSession, log).select(F.col("key").cast("date").alias("load_date"), "version")
    if days is not None:
        live = live.where(F.col("load_date").isin(days))
    return data.join(maybe_broadcast(live, 128), ["load_date", "version"], "left_semi")


def committed_days(spark: SparkSession, table: str, note: str | None = None) -> DataFrame:
    """Days with a commit (optionally only those committed with ``note``)."""
    c = commits(spark, table)
    if note is not None:
        c = c.where(F.col("note") == note)
    return c.select(F.col("key").cast("date").alias("load_date")).distinct()


def _read_layout(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    return read_if_there(spark, table, ddl)
