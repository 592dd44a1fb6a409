"""Intermediate tables of one job, kept in the folder that the whole cluster shares.

A written table cuts the lineage: if an executor is lost, later steps read the table again
instead of repeating the work behind it, and every reader sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobilake.sources.sinks import new_run_dir

#: Rows of a few numbers or short strings that are worth a file of their own.
ROWS_A_FILE = 250_000


class Scratch:
    """Tables written during one call of an operator, in a folder of their own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
        """Writes ``df`` and returns it read back.

        ``rows`` is about how many narrow rows there are at most, if known. Small tables then don't
        spread over a file for each shuffle partition, yet keep two tasks a core busy.
        """
        path = f"{self.root}/{len(self._written)}-{name}"
        if rows is not None:
            df = df.coalesce(max(2 * self.spark.sparkContext.defaultParallelism, rows // ROWS_A_FILE))
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Deletes a table that this object wrote and that nothing will read again."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written[name])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
