"""Reading feeds as text: CSV quoting, empty fields, declared columns, sinks."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reachlens.sources.raw import MissingColumnError, load_sources, raw_schema, read_raw, spread
from reachlens.sources.releases import publish_table
from reachlens.sources.sinks import publish_view, write_partitioned

# An invented merchants file: a quoted name with an escaped quote and a comma,
# an empty field, padding and a very long name.
MERCHANTS_CSV = (
    'merchant_id,merchant_name,merchant_category,region,city\n'
    'MR1,"Say ""hi"", ok",travel,RM,Santiago\n'
    'MR2,,home, RM ,\n'
    'MR3,' + "x" * 320 + ',food,RM,Maipu\n'
)


def test_csv_feed_reads_every_column_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "raw_merchants.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(MERCHANTS_CSV)
    df = read_raw(spark, path, "raw_merchants", "csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 5
    rows = {r.merchant_id: r for r in df.collect()}
    assert rows["MR1"].merchant_name == 'Say "hi", ok'
    assert rows["MR2"].merchant_name is None and rows["MR2"].city is None
    assert rows["MR2"].region == " RM "
    assert len(rows["MR3"].merchant_name) == 320


def test_large_csv_files_split_where_no_value_breaks_a_line(spark):
    """An invented file of 2,000 merchants is read by several tasks, with the same rows."""
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "raw_merchants.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("merchant_id,merchant_name,merchant_category,region,city\n")
        handle.writelines(f'MR{i},"Shop, {i}",travel,RM,Santiago\n' for i in range(2000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        whole = read_raw(spark, path, "raw_merchants", "csv")
        split = read_raw(spark, path, "raw_merchants", "csv", line_breaks=False)
        tasks = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert tasks[0] == 1 and tasks[1] > 1
        assert sorted(whole.collect()) == sorted(split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_large_feeds_are_parsed_by_more_tasks_not_larger_ones(spark):
    """Invented merchants: twenty fit one task, 20,000 get more tasks than were asked for."""
    sizes = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        tasks = []
        for rows in (20, 20_000):
            merchants = spark.range(0, rows, 1, 1).select(
                *[F.col("id").cast("string").alias(c) for c in raw_schema("raw_merchants").fieldNames()])
            dealt = spread(merchants, "raw_merchants", 2).select("merchant_id", F.spark_partition_id().alias("task"))
            found = dealt.collect()
            assert len({r.merchant_id for r in found}) == rows
            tasks.append(len({r.task for r in found}))
        assert tasks[0] == 1 and tasks[1] > 2
    finally:
        for name in sizes:
            spark.conf.unset(name)


def test_csv_feed_missing_a_column_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "raw_merchants.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("merchant_id,merchant_name\nMR1,a\n")
    with pytest.raises(MissingColumnError):
        read_raw(spark, path, "raw_merchants", "csv")


def test_tables_and_views_round_trip(spark, data_root):
    sources = load_sources(spark, os.path.join(data_root, "sf0.001"))
    campaigns = sources["raw_campaigns"]
    stored = publish_table(campaigns, os.path.join(tempfile.mkdtemp(dir="/tmp"), "campaigns"))
    assert stored.exceptAll(campaigns).isEmpty() and campaigns.exceptAll(stored).isEmpty()
    publish_view(stored, "raw_campaigns_view")
    assert spark.table("raw_campaigns_view").count() == campaigns.count()


def test_days_with_a_single_row_are_written_by_many_tasks(spark):
    """Invented rows: five busy days, and 100 later ones that hold one row each."""
    busy = spark.range(5000).select("id", F.date_add(F.lit("2026-01-01"), (F.col("id") % 5).cast("int")).alias("day"))
    rare = spark.range(100).select((F.col("id") + 5000).alias("id"),
                                   F.date_add(F.lit("2090-01-01"), F.col("id").cast("int")).alias("day"))
    folder = tempfile.mkdtemp(prefix="days-", dir="/tmp")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = write_partitioned(busy.unionByName(rare), folder, "day", unique_by=("id",))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert stored.count() == 5100 and stored.select("day").distinct().count() == 105
    tasks = {os.path.basename(f)[:10] for f in glob.glob(f"{folder}/release-*/day=2090-*/part-*")}
    assert len(tasks) > 2
