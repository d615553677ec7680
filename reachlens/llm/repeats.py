"""Remove long byte strings that occur more than once in a corpus (suffix sorting).

A string of ``length`` bytes that starts at two places puts two suffixes next
to each other in a suffix array.  Sorting every suffix of a corpus would move
hundreds of times its size, so most are settled in runs of neighbouring starts.

* The least of all ``CORE``-byte hashes inside a string, its anchor, depends on
  the string alone.  Neighbouring strings mostly share it and form a run.
* Runs of equal bytes are repeated as a whole.  Runs whose anchor occurs in no
  other bytes need no more work.
* The rest is cut into short runs at fixed distances from the anchor, so that
  equal strings fall into equal places.  All strings of a short run share most
  of their bytes, and the same two rules apply to those.
* What is left, mostly the edges of repeated passages, is sorted suffix by
  suffix: range-partitioned at sampled splitters by leading tokens, sorted in
  each task, and compared with its neighbours, across task boundaries too.

No step brings all text around one common passage to a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.common import slices
from reachlens.llm.hashing import RangeHash
from reachlens.session import Scratch, written

CORE = 48
#: Starts in a short run.
SHORT = 24
#: Low bits of a hash that are replaced by the position, so the leftmost of equal hashes wins.
PLACE = np.uint64((1 << 24) - 1)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours, in three passes over the values."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    grid = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    grid[:len(values)] = values
    grid = grid.reshape(blocks, width)
    before = np.minimum.accumulate(grid, 1).reshape(-1)
    after = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def suffix_groups(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring string starts that share an anchor.

    Returns, per run, the text's index, the first and last start and the
    anchor's place in the text, the anchor's hash and a 128-bit hash (two
    columns) of all bytes that the run's strings cover.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    hashes = RangeHash(data)
    at = np.arange(len(data) - CORE + 1)
    cores = hashes.of(at, at + CORE)
    least = least_in_windows((cores & ~PLACE) | (at.astype(np.uint64) & PLACE), length - CORE + 1)
    start = np.arange(len(least))
    anchor = start + (((least & PLACE) - start.astype(np.uint64)) & PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    inside = start + length <= ends[owner]
    run = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                                   | (inside[1:] != inside[:-1])))
    last = np.append(run[1:], len(start)) - 1
    run, last = run[inside[run]], last[inside[run]]
    text, middle = owner[run], (run + last + length) // 2
    whole = (hashes.of(run, middle), hashes.of(middle, last + length))
    begin = (ends - sizes)[text]
    return text, run - begin, last - begin, anchor[run] - begin, cores[anchor[run]], *whole


#: Texts are told apart by id and hash, so that a repeated id does no harm.
TEXT = ["doc_id", "version"]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            text, *columns = suffix_groups([_bytes(t) for t in batch["text"].to_pylist()], length)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(text)) for c in TEXT), *(pa.array(c.astype(np.int32)) for c in columns[:3]),
                 *(pa.array(c.astype(np.uint64).view(np.int64)) for c in columns[3:])],
                names=[*TEXT, "first", "last", "at", "anchor", "whole1", "whole2"])

    return docs.mapInArrow(rows, "doc_id bigint, version bigint, first int, last int, at int, "
                                 "anchor bigint, whole1 bigint, whole2 bigint")


def _short_runs(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Runs cut at multiples of ``SHORT`` bytes before their anchor.

    ``middle`` is a hash of the bytes that all strings of the place share,
    ``left`` and ``right`` are the run's other bytes.
    """
    names = [*TEXT, "first", "last", "known", "middle", "left", "right"]
    kinds = pa.schema(list(zip(names, [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.bool_()] + [pa.binary()] * 3)))

    def cut(data: bytes, first: int, last: int, at: int) -> Iterator[tuple]:
        for place in range((at - last) // SHORT, (at - first) // SHORT + 1):
            nearest, farthest = place * SHORT, min(place * SHORT + SHORT - 1, length - CORE)
            start, end = max(first, at - farthest), min(last, at - nearest)
            inner, outer = at - nearest, at - farthest + length
            yield (start, end, hashlib.blake2b(data[inner:outer], digest_size=16).digest(), data[start:inner],
                   data[outer:end + length])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found = [(doc_id, version, start, end, run["known"], *rest)
                     for doc_id, version, text, runs in zip(*(batch[c].to_pylist() for c in (*TEXT, "text", "runs")))
                     for data in [_bytes(text)] for run in runs
                     for start, end, *rest in cut(data, run["first"], run["last"], run["at"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * len(names), kinds.types)], schema=kinds)

    listed = runs.groupBy(*TEXT).agg(F.collect_set(F.struct("first", "last", "at", "known")).alias("runs"))
    return docs.join(listed, TEXT).select(*TEXT, "text", "runs").mapInArrow(
        rows, "doc_id bigint, version bigint, first int, last int, known boolean, "
              "middle binary, left binary, right binary")


def _settle(runs: DataFrame, key: list[str], content: list[str], scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """Repeated runs, and one run of each kind where a key has several kinds.

    Runs of one kind have equal ``content``.  ``known`` marks runs that are
    already found to be repeated and only show that others are.  Small sides
    of joins are stored first, so that Spark can split a very common key.
    """
    place = [c for c in runs.columns if c not in (*key, *content, "known")]
    kinds = scratch.write(runs.groupBy(*key, *content).agg(
        F.count("*").alias("copies"), F.bool_or("known").alias("known"), F.min(F.struct(*place)).alias("one")),
        f"{name}_kinds")
    again = scratch.write(kinds.where(F.col("copies") > 1).select(*key, *content), f"{name}_again")
    repeated = runs.where(~F.col("known")).join(again, [*key, *content]).select(*TEXT, "first", "last")
    mixed = scratch.write(kinds.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > 1).select(*key), f"{name}_mixed")
    unlike = kinds.join(mixed, key).select(
        *key, *content, (F.col("known") | (F.col("copies") > 1)).alias("known"), "one.*")
    return repeated, unlike


def _suffixes(runs: DataFrame) -> DataFrame:
    """Every string of the runs by two tokens: its bytes up to those that its run shares, and the rest."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def token(data: bytes) -> int:
            return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)

        for batch in slices(batches, "middle", 1 << 16):
            found = [(doc_id, version, start, known, token(left[start - first:] + middle),
                      token(right[:len(right) - (last - start)]))
                     for doc_id, version, first, last, known, middle, left, right in zip(*(batch[c].to_pylist() for c in (
                         *TEXT, "first", "last", "known", "middle", "left", "right")))
                     for start in range(first, last + 1)]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 6, kinds)],
                                             names=[*TEXT, "first", "known", "token1", "token2"])

    return runs.mapInArrow(rows, "doc_id bigint, version bigint, first int, known boolean, token1 bigint, token2 bigint")


def _neighbours(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Suffixes that equal a neighbour in sorted order.

    Equal suffixes can lie in two tasks.  So each task also reports its first
    and last one, and those are compared with each other.
    """
    order = ["token1", "token2", *TEXT, "first"]
    names = [*order, "known"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last suffix of a batch waits for its right neighbour
        held, met, first = None, False, True
        for batch in _with_end(batches):
            rows = [] if batch is None else [batch[c].to_numpy(zero_copy_only=False) for c in names]
            if held:
                rows = [np.append(h, r) for h, r in zip(held, rows)] if rows else held
            if not rows:
                return
            same = (rows[0][1:] == rows[0][:-1]) & (rows[1][1:] == rows[1][:-1])
            paired = np.append(met, same) | np.append(same, False)
            edge = np.zeros(len(paired), bool)
            edge[0], edge[-1] = first, batch is None or first and len(edge) == 1
            done = len(paired) - (batch is not None)
            held, met, first = [r[done:] for r in rows], paired[-1], first and not done
            kept = np.flatnonzero((paired | edge)[:done])
            yield pa.RecordBatch.from_arrays([pa.array(r[kept]) for r in (*rows, paired, edge)],
                                             names=[*names, "paired", "edge"])

    ordered = suffixes.select(names).repartitionByRange(*order).sortWithinPartitions(*order)
    found = scratch.write(ordered.mapInArrow(compare, T.StructType([
        *ordered.schema, *(T.StructField(c, T.BooleanType()) for c in ("paired", "edge"))])), "neighbours")
    edges = found.where("edge")
    across = edges.groupBy("token1", "token2").agg(F.count("*").alias("n")).where(F.col("n") > 1).drop("n")
    met = edges.where(~F.col("paired")).join(across, ["token1", "token2"], "left_semi").select(found.columns)
    return found.where("paired").unionByName(met).where(~F.col("known")).select(*TEXT, "first", F.col("first").alias("last"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """All batches that have rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def repeated_ranges(docs: DataFrame, scratch: Scratch, length: int = 400) -> DataFrame:
    """Byte ranges covered by repeated strings: ``doc_id``, ``version`` (hash of the text), ``start`` and ``end``.

    A range is made of strings of ``length`` bytes that also start anywhere
    else, in the same or another document.  Ranges may overlap.
    """
    runs = scratch.write(_runs(docs, length), "runs")
    often = scratch.write(runs.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > 1)
                          .select("anchor"), "anchors")
    runs = scratch.write(runs.join(often, "anchor", "left_semi").withColumn("known", F.lit(False)), "repeated_anchors")
    scratch.drop("runs")
    whole, unlike = _settle(runs, ["anchor"], ["whole1", "whole2"], scratch, "long")
    short = scratch.write(_short_runs(docs, unlike, length), "short_runs")
    parts, unlike = _settle(short, ["middle"], ["left", "right"], scratch, "short")
    found = whole.unionByName(parts).unionByName(_neighbours(_suffixes(unlike), scratch))
    return found.select(*TEXT, F.col("first").alias("start"), (F.col("last") + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document's bytes without those covered by repeated strings.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept_bytes``.  Null and empty texts have no bytes;
    texts shorter than ``length`` keep all of theirs.  Repeated rows are
    documents of their own, so each loses what it shares with the others; a
    ``doc_id`` may stand for several texts.  An empty table gives no rows.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                data, parts, done, spans = _bytes(text), [], 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                    spans += start > done or not spans
                    if start > done:
                        parts.append(data[done:start])
                    done = max(done, end)
                parts.append(data[done:])
                kept = b"".join(parts)
                rows.append((len(data), len(data) - len(kept), spans, kept))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    with Scratch(docs.sparkSession) as scratch:
        ranges = written(repeated_ranges(docs, scratch, length).groupBy(*TEXT).agg(
            F.collect_set(F.struct("start", "end")).alias("ranges")), "repeated_ranges")
    return docs.join(ranges, TEXT, "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary")
