"""Default parameters shared by the jobs.

``as_of`` is the clock that decides what is "future".  A run resolves it once
and passes it to every model as a literal, so output does not drift while a
batch runs.  Resolution order: an explicit argument, then the session setting
``reachlens.as_of``, then the environment variable ``REACHLENS_AS_OF``, then
the current time (UTC).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# The flagship campaign: three interest-free instalments, May 2026.
DEFAULT_CAMPAIGN = "CPG2605CUO3"

AS_OF_SETTING = "reachlens.as_of"


def parse_tasks(spark: SparkSession) -> int:
    """Whether each feed is dealt over tasks before parsing; 0, the default, keeps the files' own.

    :func:`reachlens.sources.raw.spread` says how many tasks a number above 0
    gives.  Set ``reachlens.parse_tasks``, or the environment variable
    ``REACHLENS_PARSE_TASKS``, where feeds land as single large files.
    """
    return int(spark.conf.get("reachlens.parse_tasks", None)
               or os.environ.get("REACHLENS_PARSE_TASKS") or 0)


def resolve_as_of(spark: SparkSession | None = None, as_of: str | None = None) -> str:
    """Return the run's clock as ``YYYY-MM-DD HH:MM:SS`` text."""
    if as_of is not None:
        return str(as_of)
    if spark is not None:
        configured = spark.conf.get(AS_OF_SETTING, None)
        if configured:
            return configured
    return os.environ.get("REACHLENS_AS_OF") or datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
