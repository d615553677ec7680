"""Mergeable sketches for cheap, frequently refreshed counts.

Each aggregate here keeps a fixed-size summary per group that Spark merges
map-side before the shuffle, so a group holding a third of all rows costs no
more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts (1%).
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values (HyperLogLog++)."""
    return F.approx_count_distinct(column, rsd).cast("double")


def approx_quantiles(column: Column | str, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles; each is a value present in the data."""
    col = F.col(column) if isinstance(column, str) else column
    return F.percentile_approx(col, list(quantiles), accuracy)


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of the rows, with their counts, in one scan.

    Counts are combined per task before the shuffle, so only (key, partial
    count) pairs move; the total comes from the same aggregated counts as a
    scalar subquery, not from a second scan of the input.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") > total * F.lit(share))
