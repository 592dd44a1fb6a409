"""Session settings for running the jobs on a cluster.

The jobs never change session settings themselves; these are the values a deployment
starts from. Adaptive execution re-plans at run time: it coalesces small shuffle
partitions, splits skewed join partitions and turns sort-merge joins into broadcast joins
when a side proves small.
"""

from __future__ import annotations

import math

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of landed Parquet read per job on ``cores`` cores."""
    initial = max(2 * cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES * 2),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
