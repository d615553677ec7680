"""Compress vectors to one small number per part.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its own.  The codebooks start as the parts
of the first vectors and improve over a few rounds of Lloyd's method: assign
every part, then move every entry to the mean of its parts.

From the second round on, most entries no longer move.  A part whose entry
stayed where it was keeps its exact distance and is compared with the moved
entries only; any other part is compared with all of them.  Both give the same
choice as a full comparison, ties to the lower entry included.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.session import Scratch, written

#: Whole numbers up to here are exact in double precision.
EXACT = 2 ** 53


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` values, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def whole_numbers(vectors: DataFrame, width: int, scale: int, vector: str = "embedding") -> DataFrame:
    """Replace each vector by ``values``, its components times ``scale`` rounded down.

    Vectors that are null, of another width, or hold a null or non-finite
    component are left out.  Components too large for exact distances are an error.
    """
    others = [f for f in vectors.schema.fields if f.name != vector]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch[vector]), width))
            # nulls become NaN here
            numbers = np.floor(_rows(batch[vector], width).astype(np.float64) * scale)
            finite = np.isfinite(numbers).all(axis=1)
            numbers = numbers[finite]
            if numbers.size and 4 * width * float(np.abs(numbers).max()) ** 2 >= EXACT:
                raise OverflowError("vector components are too large for exact distances")
            kept = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays(
                [*(kept[f.name] for f in others), _lists(numbers.astype(np.int32), pa.int32())],
                names=[*(f.name for f in others), "values"])

    schema = T.StructType([*others, T.StructField("values", T.ArrayType(T.IntegerType()))])
    return vectors.select(*[f.name for f in others], vector).mapInArrow(convert, schema)


def distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``part`` to every entry; exact for whole numbers."""
    return (part ** 2).sum(axis=1)[:, None] - 2 * (part @ entries.T) + (entries ** 2).sum(axis=1)


def _nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = distances(part, entries)
    best = found.argmin(axis=1)  # the first of equal ones
    return best, found[np.arange(len(part)), best]


def reassign(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, chosen: np.ndarray,
             error: np.ndarray) -> None:
    """Update each row's nearest entry and its distance after some entries moved.

    ``chosen`` and ``error`` hold the result for the earlier entries and are changed in place.
    """
    lost = moved[chosen]
    chosen[lost], error[lost] = _nearest(part[lost], entries)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        held = np.flatnonzero(~lost)
        best, distance = _nearest(part[held], entries[active])
        best = active[best]
        closer = (distance < error[held]) | ((distance == error[held]) & (best < chosen[held]))
        chosen[held[closer]], error[held[closer]] = best[closer], distance[closer]


def assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Add or update ``entries`` and ``errors``, one of each per part.

    ``books`` has the shape parts, entries, values.  Without ``moved`` every
    part is compared with all entries.
    """
    parts, _, size = books.shape
    others = [f for f in rows.schema.fields if f.name not in ("entries", "errors")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _rows(batch["values"], parts * size).astype(np.float64).reshape(-1, parts, size)
            if moved is None:
                chosen = np.zeros((len(values), parts), np.int64)
                errors = np.zeros((len(values), parts))
                for p in range(parts):
                    chosen[:, p], errors[:, p] = _nearest(values[:, p], books[p])
            else:
                chosen = _rows(batch["entries"], parts).astype(np.int64)
                errors = _rows(batch["errors"], parts).astype(np.float64)
                for p in range(parts):
                    reassign(values[:, p], books[p], moved[p], chosen[:, p], errors[:, p])
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in others), _lists(chosen.astype(np.int16), pa.int16()),
                 _lists(errors.astype(np.int64), pa.int64())],
                names=[*(f.name for f in others), "entries", "errors"])

    schema = T.StructType([*others, T.StructField("entries", T.ArrayType(T.ShortType())),
                           T.StructField("errors", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(compare, schema)


def mean_entries(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its parts; unused ones stay.

    Every task adds up its own parts; what meets, and what the driver
    receives, is as large as the codebooks.
    """
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            chosen = _rows(batch["entries"], parts) + np.arange(parts) * entries
            values = _rows(batch["values"], parts * size).reshape(-1, size)
            np.add.at(totals[:, :size], chosen.ravel(), values)
            totals[:, size] += np.bincount(chosen.ravel(), minlength=len(totals))
        cell = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(totals.ravel()[cell])],
                                         names=["cell", "total"])

    sums = (assigned.select("values", "entries").mapInArrow(add, "cell bigint, total bigint")
            .groupBy("cell").agg(F.sum("total").alias("total")).collect())
    totals = np.zeros(parts * entries * (size + 1), np.int64)
    for row in sums:
        totals[row.cell] = row.total
    totals = totals.reshape(parts, entries, size + 1)
    count = totals[:, :, size:]
    return np.where(count > 0, totals[:, :, :size] // np.maximum(count, 1), books).astype(np.float64)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             scale: int = 256, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts, entries and values.

    ``vectors`` has ``vec_id``, the column named by ``vector`` and any others,
    which are kept.  The result replaces the vector by ``code`` (one byte per
    part) and ``error`` (squared distance to the coded vector, in units of
    ``1 / scale``).  The codebooks start with the vectors of the lowest ids.

    The width is that of most vectors that can be cut evenly.  Null vectors,
    those of another width and those with null or non-finite components are
    left out; repeated rows are coded once each; fewer vectors than
    ``entries`` give smaller codebooks, and an empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry number must fit in a byte")
    length = F.size(vector)
    usual = (vectors.where((length > 0) & (length % parts == 0)).groupBy(length.alias("width"))
             .count().orderBy(F.desc("count"), "width").first())
    width = usual.width if usual else parts
    numbers = whole_numbers(vectors, width, scale, vector)
    first = numbers.select("vec_id", "values").orderBy("vec_id", "values").limit(entries).collect()
    start = np.array([row["values"] for row in first], np.float64).reshape(-1, parts, width // parts)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    with Scratch(vectors.sparkSession) as scratch:
        rows, moved = numbers, None
        for n in range(rounds if first else 0):
            rows = scratch.write(assign(rows, books, moved), f"round-{n}")
            if n:
                scratch.drop(f"round-{n - 1}")
            better = mean_entries(rows, books)
            moved = (better != books).any(axis=2)
            books = better
        coded = assign(rows, books, moved) if first else rows.select(
            "*", F.array().cast("array<smallint>").alias("entries"), F.array().cast("array<bigint>").alias("errors"))
        others = [c for c in vectors.columns if c != vector]
        digits = F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0"))
        result = written(coded.select(
            *others, F.unhex(F.array_join(digits, "")).alias("code"),
            F.aggregate("errors", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("error")), "codes")
    return result, books.astype(np.int64)
