"""Mix sources to target sizes along a curriculum that changes during training.

Every source has a weight and a schedule: how fast its documents come at
evenly spaced moments from the start to the end of training.  The weights
share out the words of the mix; a source too small for its share is repeated
up to a limit, and what it can't fill goes to the others.  The integral of the
schedule says how many of the source's words are due by each moment.  Its
documents lie in a fixed random order, so the words before a document give,
through the inverse of that integral, the moment at which it is due: its
position.  Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.common import count_words
from reachlens.session import written

#: Documents of one source that are put in order together.
BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class Share:
    """A source's weight and its relative rates from the start to the end of training."""

    weight: float
    rates: tuple[float, ...] = (1.0, 1.0)


def due_at(done: Column, rates: Sequence[float]) -> Column:
    """The moment, from 0 to 1, by which a share ``done`` of a source's words is due.

    Rates change linearly between moments, so the words due grow
    quadratically in each stretch, and the equation is solved for time.
    """
    step = 1 / (len(rates) - 1)
    areas = [(a + b) / 2 * step for a, b in zip(rates, rates[1:])]
    found = F.lit(None).cast("double")
    for i, area in enumerate(areas):
        left = done * sum(areas) - sum(areas[:i])
        root = F.sqrt(F.greatest(rates[i] ** 2 + 2 * left * (rates[i + 1] - rates[i]) / step, F.lit(0.0)))
        inside = F.coalesce(F.try_divide(2 * left, rates[i] + root), F.lit(0.0))
        # the last stretch whose start has been reached decides
        found = F.when(F.lit(i == 0) | (left >= 0), F.lit(i * step) + F.least(inside, F.lit(step))).otherwise(found)
    return found


def source_targets(sources: DataFrame, shares: Sequence[Share], repeats: int) -> DataFrame:
    """Add ``share_no`` and ``target`` to sources with their ``source_size``.

    Sources take the shares in turn, by code point, null last.  Together the
    targets equal all sizes; none exceeds ``repeats`` times its source.  With
    the sources in order of limit per weight, the full ones come first, and
    the common level of the others is the highest that any cut gives.

    Ranks and sums run over one small row per source in a single task.
    """
    weights = F.array(*[F.lit(float(s.weight)) for s in shares])
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sources.withColumn("share_no", (F.row_number().over(by_name) - 1) % len(shares))
    limit = F.col("source_size") * repeats
    weighed = ranked.withColumn("weight", weights[F.col("share_no")])
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(full, F.lit(0))) / open_weight
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
            .drop("weight", "level"))


def mix_sources(docs: DataFrame, shares: Sequence[Share], repeats: int = 3,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often and when each document is used, sorted by its first position.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns one row per
    document: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words used, repeats counted) and
    ``copies``, an array of ``position`` (0 to 1) and ``words``.  Only the
    last copy that a source needs can be cut short, so its sources' targets
    are met to the word.

    Documents without words are never used; null is a source of its own;
    repeated rows count once each.  An empty table gives no rows.  The order
    within a source follows a hash of ``doc_id``, so reruns agree.  Columns
    other than the three named are ignored.

    A source is ordered in blocks of hashes, and blocks are chained by their
    sums, so a source holding most documents is spread over many tasks.
    """
    stream = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = written(docs.select("doc_id", "source", stream.alias("stream"), count_words("text").alias("size"),
                                F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("draw")), "document_sizes")
    bits = max(0, (sized.count() // block_rows).bit_length())
    block = F.shiftright("draw", 63 - bits)
    sized = sized.withColumn("block", block)
    blocks = written(sized.groupBy("stream", "source", "block").agg(F.sum("size").alias("words")), "block_sizes")
    earlier = Window.partitionBy("stream").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("stream", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("block_start"))
    targets = source_targets(blocks.groupBy("stream", "source").agg(F.sum("words").alias("source_size")),
                             shares, repeats).drop("source")

    before = Window.partitionBy("stream", "block").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (sized.withColumn("in_block", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(starts.join(targets, "stream"), ["stream", "block"])
              .withColumn("start", F.col("block_start") + F.col("in_block"))
              .withColumn("wanted", F.round("target").cast("bigint")))

    def copy(n: int) -> Column:
        start = F.col("start") + n * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), F.col("wanted") - start), F.lit(0))
        done = F.try_divide(start, F.col("wanted"))
        position = reduce(lambda found, i: F.when(F.col("share_no") == i, due_at(done, shares[i].rates))
                          .otherwise(found), range(len(shares)), F.lit(None).cast("double"))
        return F.struct(position.alias("position"), words.alias("words"))

    copies = F.filter(F.array(*map(copy, range(repeats))), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda total, c: total + c["words"])
    return in_order(placed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "copies"),
        F.try_element_at("copies", F.lit(1))["position"])


def in_order(rows: DataFrame, position: Column) -> DataFrame:
    """Rows sorted by ``position`` over all tasks, ties by ``doc_id``; null last."""
    keys = [position.asc_nulls_last(), F.asc("doc_id")]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy to train on: ``position``, ``doc_id`` and ``words``, in training order."""
    copies = mixed.select("doc_id", F.explode("copies").alias("copy")).select("copy.position", "doc_id", "copy.words")
    return in_order(copies, F.col("position"))
