"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A sketch is filled in rounds: each round hashes every shingle into a bin and
keeps the least value of the bins that are still empty; after as many rounds
as there are bins, each further round fills one fixed bin, so no coordinate
stays empty.  Documents that agree on a band of coordinates are candidates,
and candidates are linked if their full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.common import slices
from reachlens.llm.hashing import RangeHash, mix
from reachlens.operators.graph import connected_components
from reachlens.session import written

#: Texts at a similarity of 0.8 share a band with a probability of 0.999, those at 0.5 with 0.14.
BANDS, ROWS = 40, 8
#: Shingles compared in one task; larger groups of candidates are tiled.
TILE = 1_000_000
#: Shingles that a document counts for at least, as a task also holds a value per pair of documents.
LEAST_SHINGLES = 250


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    Words are parted by ASCII white space, and A to Z count as lower case.  A
    text with fewer than ``width`` words has one shingle, its whole sequence;
    one without words has none.
    """
    parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    data = data + (32 * ((data >= 65) & (data <= 90))).astype(np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    words = RangeHash(data).of(starts, ends)
    first = np.cumsum([1] + [len(part) + 1 for part in parts])
    bounds = np.searchsorted(starts, first)
    grams = mix(words[:max(0, len(words) - width + 1)])
    for n in range(1, width):
        grams = mix(grams + words[n:len(grams) + n], n)
    for begin, end in zip(bounds, bounds[1:]):
        if end - begin >= width:
            yield np.unique(grams[begin:end - width + 1])
        else:
            whole = words[begin:end]
            placed = mix(whole + np.arange(1, len(whole) + 1, dtype=np.uint64))
            yield mix(placed.sum(keepdims=True, dtype=np.uint64)) if len(whole) else whole


def sketch(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketch: coordinates of two sets agree as often as the sets are similar."""
    values = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    turn = 0
    while turn < size and empty.any():
        # small sets take several rounds in one step; a bin keeps the least value of its first round
        turns = np.arange(turn, min(size, turn + max(1, 4 * size // len(shingles))), dtype=np.uint64)
        found = mix(shingles + mix(turns)[:, None])
        bins = (found >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        keys = np.sort((bins << np.uint64(54)) | (turns[:, None] << np.uint64(44))
                       | (found & np.uint64((1 << 44) - 1)), axis=None)
        bins = (keys >> np.uint64(54)).astype(np.int64)
        first = np.append(True, bins[1:] != bins[:-1])
        bins, keys = bins[first], keys[first]
        new = empty[bins]
        values[bins[new]] = mix(keys[new])
        empty[bins] = False
        turn += len(turns)
    for left in np.flatnonzero(empty):
        values[left] = mix(shingles, size + int(left)).min()
    return values


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """Shingle count, a 128-bit key of the shingle set, and band keys of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = mix(np.arange(BANDS * ROWS, dtype=np.uint64))
        for batch in slices(batches, "text", 2 << 20):
            counts, keys, bands = [], [], []
            for shingles in shingle_sets(batch["text"].to_pylist(), width):
                counts.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    bands.append([])
                    continue
                key = [mix(shingles, seed).sum(dtype=np.uint64) for seed in (1001, 1002)]
                keys.append(np.array(key).tobytes())
                agreed = mix(sketch(shingles) + place).reshape(BANDS, ROWS).sum(1, dtype=np.uint64)
                bands.append(_signed(mix(agreed)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>")


def linked_in(sets: list[np.ndarray], least: tuple[int, int]) -> np.ndarray:
    """Smallest index that each set reaches over links, comparing all sets given.

    Two sets are linked if ``least[1] * intersection >= least[0] * union``.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    column = (np.cumsum(count > 1) - 1)[column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        begin, end = np.searchsorted(column, [low, low + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[begin:end], column[begin:end] - low] = 1
        common += part @ part.T
    links = np.empty(common.shape, bool)
    # some rows at a time, as whole matrices of wide numbers would take several times the memory
    some = [slice(row, row + 256) for row in range(0, len(sets), 256)]
    for rows in some:
        links[rows] = least[1] * common[rows] >= least[0] * (sizes[rows, None] + sizes - common[rows])
    del common
    np.fill_diagonal(links, True)
    reached = np.arange(len(sets))
    while True:
        lower = np.concatenate([np.where(links[rows], reached, len(sets)).min(1) for rows in some])
        lower = np.minimum(lower, lower[lower])
        if (lower == reached).all():
            return reached
        reached = lower


def _links(members: DataFrame, width: int, least: tuple[int, int]) -> DataFrame:
    """Links between candidates, as edges that connect exactly what is linked.

    ``members`` has ``doc_id``, ``text``, ``cluster``, ``tiles``.  Documents of
    a cluster over the tile size are dealt into blocks, and each pair of
    blocks is compared in a task of its own.
    """
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = [_signed(s) for s in shingle_sets(batch["text"].to_pylist(), width)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["cluster"], batch["tiles"],
                 pa.array(sets, pa.list_(pa.int64()))],
                names=["doc_id", "cluster", "tiles", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        ids, cluster = table["doc_id"].to_numpy(), table["cluster"].to_numpy()
        lists = table["shingles"].combine_chunks()
        sets = np.split(lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:-1] - lists.offsets[0].as_py())
        a, b = [], []
        cuts = np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1]))
        for begin, end in zip(cuts, np.append(cuts[1:], len(ids))):
            reached = linked_in(sets[begin:end], least)
            other = reached != np.arange(end - begin)
            a.append(ids[begin:end][other])
            b.append(ids[begin:end][reached[other]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    block = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    sets = members.mapInArrow(
        shingled, "doc_id bigint, cluster bigint, tiles bigint, shingles array<bigint>")
    dealt = (sets.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other")))
    # small clusters share a task
    tile = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("cluster"), F.lit(4096))).otherwise(
        F.col("cluster"))
    return (dealt.withColumn("tile", tile).groupBy("tiles", "tile", "low", "high")
            .applyInArrow(lambda table: compare(table.select(["doc_id", "cluster", "shingles"])),
                          "a bigint, b bigint"))


def candidate_clusters(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``cluster`` of the documents that may be linked, as they agree on a band.

    ``rows`` has ``doc_id`` and ``bands``.  Links never leave a cluster, but for
    the rare ones whose documents agree on no band.
    """
    keys = rows.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = (keys.groupBy("band", "key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
               .where(F.col("n") > 1).drop("n"))
    near = (keys.join(buckets, ["band", "key"]).where(F.col("doc_id") != F.col("least"))
            .select("doc_id", "least").distinct())
    return connected_components(near, "doc_id", "least").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def tile_counts(sized: DataFrame) -> DataFrame:
    """Number of blocks, ``tiles``, that the documents of each ``cluster`` are dealt into.

    ``sized`` has ``cluster`` and ``n_shingles`` of every candidate.  Two
    blocks meet in a task, so both their shingles and their documents are bounded.
    """
    load = F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES)))
    tiles = sized.groupBy("cluster").agg(F.ceil(load / (TILE / 2)).cast("bigint").alias("tiles"))
    return tiles.withColumn("tiles", F.when(F.col("tiles") <= 2, 1).otherwise(F.col("tiles")))


def near_duplicates(docs: DataFrame, width: int = 5, least: tuple[int, int] = (80, 100)) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if intersection and union of their sets of
    ``width``-word shingles stand at least as ``least[0]`` to ``least[1]``.
    ``component_id`` is the smallest ``doc_id`` reachable over links; that
    document is kept.  Texts without words are linked with nothing.
    """
    rows = written(sketched(docs, width), "sketches")
    # equal sets are linked at once; the smallest document stands for them
    same = (rows.where(F.col("content").isNotNull()).groupBy("content")
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    # written first, so that Spark can split a very common set in the join
    same = written(same.where(F.col("copies") > 1).drop("copies"), "equal_sets")
    first = written(rows.join(same, "content", "left").select(
        "doc_id", "n_shingles", "bands", F.coalesce("first", "doc_id").alias("first")), "firsts")
    clusters = candidate_clusters(first.where(F.col("first") == F.col("doc_id")))
    sized = written(clusters.join(first.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    members = sized.select("doc_id", "cluster").join(tile_counts(sized), "cluster")
    # candidates grow with the corpus, so they are never broadcast
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")
    linked = connected_components(_links(texts, width, least)).select(
        F.col("node").alias("first"), "component")
    return first.join(linked, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
