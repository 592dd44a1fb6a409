"""Intermediate tables."""

from __future__ import annotations

from mobilake.sources.scratch import Scratch


def test_a_small_table_is_not_spread_over_a_file_for_each_partition(spark):
    tasks = 2 * spark.sparkContext.defaultParallelism
    numbers = spark.range(1000).repartition(3 * tasks)
    kept = Scratch(spark, "few-files").keep(numbers, "numbers", rows=1000)
    assert sorted(r.id for r in kept.collect()) == list(range(1000))
    assert len(kept.inputFiles()) <= tasks
