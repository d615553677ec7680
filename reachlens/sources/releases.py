"""Published tables that are replaced as a whole.

A publishing job writes each release to a folder of its own.  Once the release
is complete and checked, one small file in the log names its folder, and from
then on readers find it.  Until then, and whenever the job fails, they find the
release before.  Earlier releases stay in place, so that running queries can
finish and a bad release can be taken back; how long to keep them is for the
owner of the folder to decide.

A folder has one publishing job at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.session import delete_folder

LOG_SCHEMA = "version bigint, folder string"


def releases(spark: SparkSession, path: str) -> list[str]:
    """Folders of all completed releases, the newest last."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(path, "log")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [os.path.join(path, row.folder) for row in sorted(log)]


def current_release(spark: SparkSession, path: str) -> str:
    """Folder of the release that readers use."""
    completed = releases(spark, path)
    if not completed:
        raise FileNotFoundError(f"nothing has been published under {path}")
    return completed[-1]


@contextmanager
def new_release(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write to; readers find it when the ``with`` block ends.

    If the block raises an error, the folder is deleted and nothing changes.
    """
    version, name = len(releases(spark, path)), f"release-{uuid.uuid4().hex}"
    folder = os.path.join(path, name)
    try:
        yield folder
    except BaseException:
        delete_folder(spark, folder)
        raise
    (spark.range(0, 1, 1, 1).select(F.lit(version).cast("bigint").alias("version"), F.lit(name).alias("folder"))
     .write.mode("append").parquet(os.path.join(path, "log")))


def publish_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                  check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Replace the table published at ``path`` in full and return it as stored.

    ``check`` gets the stored table before readers do and refuses it by
    raising an error.  Reading back cuts the lineage: later models scan the
    files, which survive the loss of any executor.
    """
    spark = df.sparkSession
    with new_release(spark, path) as folder:
        df.write.format(fmt).partitionBy(*partition_by).save(folder)
        stored = spark.read.format(fmt).load(folder)
        if check:
            check(stored)
    return stored


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table last published at ``path``."""
    return spark.read.format(fmt).load(current_release(spark, path))
