"""Reading the landed feed tables.

Each landed table sits under a data folder as ``<name>.parquet`` (a file or a folder of
files). Reads declare the schema and select columns by name, so Catalyst prunes every
column a job does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Reads one landed table with its declared schema.

    With ``with_position`` the row's landing position is added as ``_file`` and ``_row``
    (the Parquet file and the row index inside it), which give a stable landing order.
    """
    ddl = schemas.LANDED_TABLES[name]
    df = spark.read.schema(schemas.struct_type(ddl)).parquet(table_path(data_dir, name))
    cols = [F.col(c) for c in schemas.column_names(ddl)]
    if with_position:
        cols += [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    return df.select(*cols)


class Landed:
    """The landed tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._read: dict[tuple[str, bool], DataFrame] = {}

    def table(self, name: str, with_position: bool = False) -> DataFrame:
        key = (name, with_position)
        if key not in self._read:
            self._read[key] = read_landed(self.spark, self.data_dir, name, with_position)
        return self._read[key]

    @property
    def vehicle_status(self) -> DataFrame:
        return self.table("vehicle_status")

    @property
    def station_status_docs(self) -> DataFrame:
        return self.table("station_status_docs")

    @property
    def station_info(self) -> DataFrame:
        return self.table("station_info")

    @property
    def provider_docs(self) -> DataFrame:
        return self.table("provider_docs")

    @property
    def weather_docs(self) -> DataFrame:
        return self.table("weather_docs", with_position=True)

    @property
    def zone_features(self) -> DataFrame:
        return self.table("zone_features")
