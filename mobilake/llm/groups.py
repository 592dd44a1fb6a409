"""Joining rows to their groups when a few groups hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group that holds more than this part of all rows is broadcast; there can be no more such groups than that.
HOT_PARTS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of rows to ``groups``, one row per key, with ``size`` no less than the group's number of rows.

    The rows of a large group stay where they are; only those of small groups are shuffled. ``groups``
    should be a written table, as it is read several times.
    """
    limit = (groups.agg(F.sum(size)).first()[0] or 0) // HOT_PARTS
    hot = groups.where(F.col(size) > limit).withColumn("_hot", F.lit(True))
    near = rows.join(F.broadcast(hot), keys, "left")
    rest = near.where("_hot IS NULL").select(*rows.columns).join(groups.where(F.col(size) <= limit), keys)
    return near.where("_hot").drop("_hot").unionByName(rest)
