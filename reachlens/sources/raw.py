"""The seven raw feeds: declared all-text schemas and readers.

Feeds land as delimited text with a header or as tables.  Every business
column is declared as text and type inference stays off, so dirty values
reach staging unchanged; typing and validation are the models' work.  The two
event feeds also carry the loader's ``ingested_at`` timestamp.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.functions.columns import clean
from reachlens.params import parse_tasks

# Declared columns of each raw feed, in order (all text unless noted).
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_customers": ["customer_id", "created_at", "birth_date", "gender", "region", "city",
                      "customer_status", "risk_segment", "income_range"],
    "raw_accounts": ["account_id", "customer_id", "account_type", "created_at", "status"],
    "raw_cards": ["card_id", "customer_id", "account_id", "card_type", "created_at", "status"],
    "raw_merchants": ["merchant_id", "merchant_name", "merchant_category", "region", "city"],
    "raw_campaigns": ["campaign_id", "campaign_name", "start_date", "end_date", "campaign_type",
                      "target_product"],
    "raw_campaign_events": ["event_id", "campaign_id", "customer_id", "event_date", "event_type",
                            "channel", "ingested_at"],
    "raw_transactions": ["transaction_id", "customer_id", "card_id", "merchant_id",
                         "transaction_date", "amount", "currency", "installments",
                         "transaction_status", "transaction_type", "ingested_at"],
}

FEEDS = tuple(RAW_COLUMNS)

# Feeds that record when the loader received each row.
EVENT_FEEDS = ("raw_campaign_events", "raw_transactions")


def raw_schema(feed: str) -> T.StructType:
    """All-text schema of a feed; ``ingested_at`` is a timestamp without zone."""
    return T.StructType([
        T.StructField(c, T.TimestampNTZType() if c == "ingested_at" else T.StringType(), True)
        for c in RAW_COLUMNS[feed]
    ])


class MissingColumnError(ValueError):
    """A landed file lacks a declared column of its feed."""


def conform(df: DataFrame, feed: str) -> DataFrame:
    """Select the declared columns, in order, refusing input that lacks one."""
    present = set(df.columns)
    missing = [c for c in RAW_COLUMNS[feed] if c not in present]
    if missing:
        raise MissingColumnError(f"{feed} lacks declared column(s): {', '.join(missing)}")
    schema = raw_schema(feed)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, path: str, feed: str, fmt: str = "parquet",
             line_breaks: bool = True) -> DataFrame:
    """Read one feed from ``path`` as text columns.

    ``fmt`` is ``csv`` (header, no inference, ``"`` escapes ``"``; an empty
    field is NULL; quoted values may hold line breaks; every file must have the
    same header), ``parquet`` or ``table`` (``path`` is then a table name).

    A CSV file whose values may hold line breaks is read by a single task.
    Where none do, ``line_breaks=False`` lets Spark split large files.
    """
    if fmt == "csv":
        reader = spark.read.options(header=True, inferSchema=False, escape='"', multiLine=line_breaks)
        # reading with the first header as schema makes Spark compare each file's own with it
        df = reader.schema(reader.csv(path).schema).option("enforceSchema", False).csv(path)
        if "ingested_at" in RAW_COLUMNS[feed] and "ingested_at" in df.columns:
            df = df.withColumn("ingested_at", F.col("ingested_at").try_cast("timestamp_ntz"))
    elif fmt == "table":
        df = spark.table(path)
    else:
        df = spark.read.format(fmt).load(path)
    return conform(df, feed)


def spread(df: DataFrame, feed: str, tasks: int) -> DataFrame:
    """Deal a feed's rows over several tasks before they are parsed; 0 leaves the scan alone.

    For feeds that land as one large file (one Parquet row group), which a
    single task would parse otherwise.  The rows are hashed on the feed's
    trimmed key, which is also how staging deduplicates, so the dedup needs no
    second shuffle.  Feeds of many files don't need it.

    Adaptive execution sizes the tasks, so a large feed gets more of them, not
    larger ones, and a day's arrivals get few.  ``tasks`` counts where it asks
    for more than ``spark.sql.shuffle.partitions``.
    """
    if not tasks:
        return df
    key = clean(RAW_COLUMNS[feed][0])
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, key)
    return df.repartition(key)


def feed_path(root: str, feed: str, fmt: str = "parquet") -> str:
    """Location of a feed under one root: ``<root>/<feed>.<fmt>``."""
    if fmt == "table":
        return f"{root}.{feed}" if root else feed
    return os.path.join(root, f"{feed}.{fmt}")


def load_sources(spark: SparkSession, root: str, fmt: str = "parquet",
                 feeds: tuple[str, ...] = FEEDS, line_breaks: bool = True) -> dict[str, DataFrame]:
    """All feeds named from one location pattern, as conformed text frames; see ``read_raw``."""
    return dict(Feeds(spark, root, fmt, feeds, line_breaks))


class Feeds(Mapping):
    """The feeds under one location, each opened the first time a model reads it.

    A job that needs one feed never lists or reads the footers of the others.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 feeds: tuple[str, ...] = FEEDS, line_breaks: bool = True):
        self._spark, self._root, self._fmt, self._line_breaks = spark, root, fmt, line_breaks
        self._names = tuple(feeds)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in self._names:
            raise KeyError(feed)
        if feed not in self._opened:
            raw = read_raw(self._spark, feed_path(self._root, feed, self._fmt), feed, self._fmt,
                           self._line_breaks)
            self._opened[feed] = spread(raw, feed, parse_tasks(self._spark))
        return self._opened[feed]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
