"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(key: Column, folds: int) -> Column:
    """Cross-validation fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``.  The choice is spread evenly over
    the corpus and repeats for the same input; ``limit`` bounds the broadcast.
    """
    chosen = (labels.where(F.col("label").isNotNull())
              .select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id"))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each.

    One value larger than that travels alone, so memory follows the longest
    text instead of the number of rows in a batch.
    """
    for batch in batches:
        step = max(1, int(batch.num_rows * max_bytes / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def count_words(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or that with underscores added if a column is called so already."""
    while name in df.columns:
        name += "_"
    return name
