"""DataFrame operators shared by the models: dedup, lookups and ranked picks.

Each operator is a lazy transform.  Joins never carry a broadcast hint for
tables that grow with the data; adaptive execution measures the real size at
run time and switches to a broadcast only when it is small, falling back to a
sort-merge join (with skewed partitions split) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose (already trimmed) key is NULL or empty."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != F.lit("")))


def _tie_order(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in df.columns if c not in skip]


def keep_top(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``, then the lowest remaining columns.

    Rows still tied after ``order`` go to the row whose remaining columns, in
    column order, are lowest (binary string order, NULL last), so the winner
    never depends on input order or partitioning.  Spark plans this as a
    window with a group limit of one, which keeps only a single candidate per
    key and task before the shuffle, so a key repeated millions of times does
    not flood one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(*order, *_tie_order(df, keys))
    return (df.withColumn("_rank", F.row_number().over(window))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def keep_latest(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Newest ``ts`` per key (NULL times lose), ties by the remaining columns."""
    return keep_top(df, key, [F.desc_nulls_last(ts)])


def keep_first(df: DataFrame, key: str, by: Column | str) -> DataFrame:
    """Lowest ``by`` per key (NULL loses), ties by the remaining columns."""
    by = F.col(by) if isinstance(by, str) else by
    return keep_top(df, key, [by.asc_nulls_last()])


def flag_exists(df: DataFrame, parent: DataFrame, key: str, flag: str,
                parent_key: str | None = None) -> DataFrame:
    """Add ``flag``: whether ``df[key]`` equals a key of ``parent``; never NULL.

    A left join against the parent's distinct keys, so no row is lost or
    repeated; NULL keys never match.
    """
    parent_key = parent_key or key
    keys = (parent.select(F.col(parent_key).alias("_parent_key"))
                  .filter(F.col("_parent_key").isNotNull())
                  .distinct()
                  .withColumn(flag, F.lit(True)))
    joined = df.join(keys, df[key] == keys["_parent_key"], "left")
    return joined.drop("_parent_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def count_children(parent: DataFrame, child: DataFrame, key: str, child_id: str,
                   name: str) -> DataFrame:
    """Add ``name``: distinct children per parent key, 0 when none.

    The child table is reduced to one row per key before the join, with a
    map-side partial aggregate, instead of grouping the wide parent.
    """
    counts = (child.filter(F.col(key).isNotNull())
                   .groupBy(key)
                   .agg(F.count_distinct(child_id).alias(name)))
    return (parent.join(counts, key, "left")
                  .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group, numbered 1..k without gaps."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(window))
              .filter(F.col(rank_name) <= k))
