"""Sinks: views and day-partitioned exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.sources.releases import publish_table


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy model as a temporary view."""
    df.createOrReplaceTempView(name)
    return df


def write_partitioned(df: DataFrame, path: str, day: str,
                      cluster_by: Sequence[str] = (), unique_by: Sequence[str] = (),
                      fmt: str = "parquet") -> DataFrame:
    """Write a fact with one folder per ``day`` (NULL days in their own folder).

    Rows are range-partitioned on (hash of the day, day, clustering columns,
    unique columns): a busy day is cut into several balanced tasks instead of
    one, and because the unique columns end the range key even one customer
    holding a third of a day's rows can be split.  The hash deals neighbouring
    days over all tasks.  Mistyped dates give thousands of days with a row or
    two each, and a file for each takes far longer than its rows.  Each task sorts its rows by day and the
    clustering columns, so readers that filter on them skip row groups.  The
    table is replaced in full.
    """
    range_key = [day, *cluster_by, *unique_by]
    ordered = (df.repartitionByRange(F.xxhash64(day), *[F.col(c).asc_nulls_last() for c in range_key])
                 .sortWithinPartitions(day, *cluster_by))
    return publish_table(ordered, path, fmt, partition_by=[day])
