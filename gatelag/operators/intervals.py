"""Sessionize nearby intervals into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def sessionize_intervals(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> GroupedData:
    """Group each key's intervals by ``run_no``, starting a new run after any gap larger than ``max_gap``.

    ``start`` and ``end`` are integers, and intervals may overlap. Each key is sorted in a single task, so
    aggregate events into time buckets (days, hours) first; the bucket count does not grow with event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = df.withColumn("opens_run", start - prev_max_end > max_gap)
    return flagged_df.withColumn(
        "run_no", F.count_if("opens_run").over(window)
    ).groupBy(*keys, "run_no")
