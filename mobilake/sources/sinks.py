"""Sink helpers: where jobs keep their tables, schema binding, and JDBC targets.

Lake and warehouse tables are written through :mod:`mobilake.sources.committed`, which makes
appends and day loads atomic and idempotent without deleting anything. Columns are always
bound by name against the declared table schema.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location, for tables a job keeps.

    The location is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for tables the jobs write")
    return os.path.join(root, "mobilake", *parts)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job."""
    return work_dir(spark, name, uuid.uuid4().hex)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Selects the table's columns by name and casts them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.struct_type(ddl).fields])


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table read with its declared schema, bound by name."""
    return spark.read.schema(schemas.struct_type(ddl)).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, ddl: str, properties: dict | None = None,
               batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Appends rows to a relational table in batches, one connection per write task."""
    rows = conform(df, ddl)
    if num_partitions is not None:
        rows = rows.coalesce(num_partitions)
    options = dict(properties or {})
    options.setdefault("batchsize", str(batch_size))
    options.setdefault("isolationLevel", "READ_COMMITTED")
    rows.write.mode("append").jdbc(url, table, properties=options)


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Reads a query result from a relational database, split into parallel range reads.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries so a
    large lake table is extracted in parallel rather than through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS extract")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
