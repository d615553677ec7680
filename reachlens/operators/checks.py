"""Data-quality checks: each returns its violations as a DataFrame.

A check never deletes anything; it describes the rows that break a rule.
``*_failures`` variants reduce a check to a one-row count so many checks can
be unioned into a single summary and computed in one job, with only that
summary collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, WARN, ERROR = "PASS", "WARN", "ERROR"


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their row counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside the list, with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            field: str) -> DataFrame:
    """Non-NULL child keys that match no parent key (exact comparison), with their row counts.

    Rows are counted per key before the join, so a key with a large share of
    all rows joins as a single row.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return (child.filter(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def unique_combination_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations occurring more than once; NULLs form their own groups."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1))


def key_failures(df: DataFrame) -> DataFrame:
    """From ``unique_violations``-shaped rows, a one-row count of failing values."""
    return df.agg(F.count(F.lit(1)).alias("failures"))


def key_checks(df: DataFrame, column: str) -> DataFrame:
    """Unique and not-NULL failures of one key column from a single grouping.

    One row: ``unique_failures`` = non-NULL values seen twice or more,
    ``null_failures`` = rows whose key is NULL.
    """
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count(F.when(F.col(column).isNotNull() & (F.col("n") > 1), 1)).alias("unique_failures"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0))
         .cast("long").alias("null_failures"))


def grade(failures: Column, severity: Column) -> Column:
    """PASS when nothing failed, else the check's severity (WARN or ERROR)."""
    return F.when(failures == 0, F.lit(PASS)).otherwise(F.upper(severity))


def summary_row(failures: DataFrame, model: str, test: str, column: str, severity: str,
                failures_column: str = "failures") -> DataFrame:
    """Label a one-row failure count as a graded check result."""
    fails = F.coalesce(F.col(failures_column), F.lit(0)).cast("long")
    return failures.select(
        F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(column).alias("column_name"),
        F.lit(severity).alias("severity"), fails.alias("failures"),
        grade(fails, F.lit(severity)).alias("status"))
