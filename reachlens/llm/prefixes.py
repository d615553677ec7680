"""The tree of shared conversation beginnings, with totals for every node.

Each distinct sequence of first turns is a node, named by a digest of those
turns.  Nodes are counted first.  Then the tree is cut into blocks: a block is
a subtree that few conversations enter, and the few busy nodes above all
blocks form one more.  A task gives each node of its blocks a slot through a
minimal perfect hash of the digests, checked against the digest stored there,
scatters the counts into flat arrays, and adds children to parents through an
array of parent slots, deepest first.  What blocks add up to goes to the busy
nodes above them, which are then treated the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.common import count_words
from reachlens.llm.hashing import mix
from reachlens.session import Scratch, written

ROOT = bytes(16)
#: Nodes that a task gathers before it adds them up, apart from one larger block.
GATHERED = 200_000
#: Conversation ids joined into one text before they are hashed.
CHUNK_IDS = 50_000


class SlotTable:
    """A minimal perfect hash of distinct 16-byte digests: ``n`` digests, slots 0 to ``n - 1``.

    On each level, digests that hash to a place of their own get a slot
    there; the others go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.stored = np.zeros_like(digests)
        rest, used = digests, 0
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            single = np.bincount(place, minlength=2 * len(rest)) == 1
            slots = np.where(single, used + np.cumsum(single) - 1, -1)
            self.levels.append(slots)
            found = slots[place]
            self.stored[found[found >= 0]] = rest[found >= 0]
            used += int(single.sum())
            rest = rest[found < 0]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] ^ mix(digests[:, 1]), level + 1) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for those that are not in the table."""
        found = np.full(len(digests), -1)
        rest = np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            slot = slots[self._place(digests[rest], level, len(slots))]
            taken = slot >= 0
            same = taken.copy()
            same[taken] = (self.stored[slot[taken]] == digests[rest[taken]]).all(axis=1)
            found[rest[same]] = slot[same]
            # a place taken by another digest can't belong to this one on a later level
            rest = rest[~taken]
        return found


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (digests of all beginnings, the empty one first) and ``words`` per turn."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    steps = conversations.select(
        "conv_id",
        F.transform(turns, lambda t: F.unhex(F.sha2(F.concat(
            F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"), 256))).alias("turns"),
        F.transform(turns, lambda t: count_words(text(t))).alias("words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch["turns"].to_pylist():
                path = [ROOT]
                for turn in turns:
                    path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), batch["words"]],
                names=["conv_id", "path", "words"])

    return steps.mapInArrow(chain, "conv_id bigint, path array<binary>, words array<bigint>")


NODES = ("block binary, node binary, parent binary, depth bigint, conv_id bigint, words bigint")
TOTALS = ("n_children", "n_leaves", "saved_tokens")


def _beginnings(paths: DataFrame, busy: frozenset[bytes]) -> DataFrame:
    """One row per conversation and beginning; ``block`` is null for busy nodes."""
    shared = paths.sparkSession.sparkContext.broadcast(busy)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                columns: tuple[list, ...] = ([], [], [], [], [], [])
                part = batch.slice(row, 1000).to_pydict()
                for conv_id, path, words in zip(part["conv_id"], part["path"], part["words"]):
                    block, parent = None, None
                    for depth, node in enumerate(path):
                        if block is None and node not in shared.value:
                            block = node
                        for column, value in zip(columns, (
                                block, node, parent, depth, conv_id, words[depth - 1] if depth else 0)):
                            column.append(value)
                        parent = node
                kinds = [pa.binary()] * 3 + [pa.int64()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["block", "node", "parent", "depth", "conv_id", "words"])

    return paths.mapInArrow(spread, NODES)


def add_up(nodes: dict[str, np.ndarray], node: np.ndarray, parent: np.ndarray) -> dict[str, np.ndarray]:
    """Totals of every node's subtree, given whole subtrees or the top of the tree.

    ``nodes`` holds ``depth``, ``conv_id``, ``n_convs``, ``words`` and what
    each node has from blocks below it (``n_children``, ``n_leaves``,
    ``saved_tokens``).  Adds ``is_top``, whether the parent is elsewhere, and
    ``parent_conv_id``, which has no meaning there.
    """
    table = SlotTable(node)
    slot, above = table.find(node), table.find(parent)
    flat = {name: np.zeros(len(node), np.int64) for name in (*TOTALS, "conv_id")}
    for name in flat:
        flat[name][slot] = nodes[name]
    inside = above >= 0
    np.add.at(flat["n_children"], above[inside], 1)
    flat["n_leaves"] += flat["n_children"] == 0
    flat["saved_tokens"][slot] += (nodes["n_convs"] - 1) * nodes["words"]
    deepest = np.argsort(-nodes["depth"], kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(nodes["depth"][deepest])) + 1):
        level = level[inside[level]]
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(flat[name], above[level], flat[name][slot[level]])
    return nodes | {name: flat[name][slot] for name in TOTALS} | {
        "is_top": ~inside, "parent_conv_id": flat["conv_id"][above]}


RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS)


def _add_up_blocks(rows: DataFrame) -> DataFrame:
    """Apply ``add_up`` to partitions that hold whole blocks, sorted by block."""
    numbers = ("depth", "conv_id", "n_convs", "words", *TOTALS)

    def totals(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables).combine_chunks()
        node, parent = (table[name].combine_chunks() for name in ("node", "parent"))
        found = add_up({name: table[name].to_numpy() for name in numbers}, _digests(node), _digests(parent))
        columns = [pa.array(found[name], mask=found["is_top"] if name == "parent_conv_id" else None)
                   for name in RESULT]
        return pa.RecordBatch.from_arrays([node, parent, pa.array(found["is_top"]), *columns],
                                          names=["node", "parent", "is_top", *RESULT])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = batch["block"].to_pylist()
            cut = next((i for i, block in enumerate(blocks) if block != last), len(blocks))
            if sum(t.num_rows for t in held) >= GATHERED and cut < len(blocks):
                yield totals([*held, pa.Table.from_batches([batch.slice(0, cut)])])
                held, batch = [], batch.slice(cut)
            held.append(pa.Table.from_batches([batch]))
            last = blocks[-1]
        if held:
            yield totals(held)

    return rows.mapInArrow(walk, "node binary, parent binary, is_top boolean, " + ", ".join(
        f"{name} bigint" for name in RESULT))


def ending_digests(paths: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids of the conversations that end there, in order.

    Ids are sorted and joined in many tasks, even for one node.  Only the
    last step, the hash itself, has to see a node's text from start to end; it
    takes it piece by piece.
    """
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id")
    ends = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            pieces = [(a, b) for start, end in zip(starts, [*starts[1:], len(nodes)])
                      for a in range(start, end, CHUNK_IDS) for b in [min(end, a + CHUNK_IDS)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[a] for a, _ in pieces], pa.binary()),
                 pa.array([ids[a] for a, _ in pieces], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in pieces], pa.string())],
                names=["node", "first_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for other, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if other == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = other, hashlib.sha256(ids.encode())
            yield _named(done)
        if state:
            yield _named([(node, state.hexdigest())])

    pieces = ends.mapInArrow(join, "node binary, first_id bigint, ids string")
    return (pieces.repartition("node").sortWithinPartitions("node", "first_id")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())],
                                      names=["node", "ends_sha256"])


def prefix_tree(conversations: DataFrame, least_busy: int = 10_000, busy_share: float = 0.001) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id`` (unique) and ``turns``, an array of
    ``role`` and ``text`` in order; other columns are ignored.  Null turns
    count as none, null roles and texts as empty.  Equal conversations share
    all their nodes.  An empty table gives no rows.

    Columns: ``conv_id`` (lowest of the conversations that begin so),
    ``depth`` (turns), ``parent_conv_id`` (the same of the node one turn
    shorter), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (words that needn't be processed again, over
    the subtree) and ``ends_sha256`` (of the comma-joined ids that end here).

    A node is busy if more than ``least_busy`` conversations and more than
    ``busy_share`` of all begin with it.  So there are at most ``1 /
    busy_share`` times as many busy nodes as a conversation has turns on
    average, which bounds what is broadcast and what one task adds up at the top.
    """
    with Scratch(conversations.sparkSession) as scratch:
        paths = scratch.write(conversation_paths(conversations), "paths")
        limit = max(least_busy, int(paths.count() * busy_share))
        crowded = (paths.select(F.explode("path").alias("node")).groupBy("node").count()
                   .where(F.col("count") > limit).select("node"))
        busy = frozenset(bytes(row.node) for row in crowded.collect()) | {ROOT}

        nodes = scratch.write(_beginnings(paths, busy).groupBy("node").agg(
            F.min("block").alias("block"), F.coalesce(F.min("parent"), F.lit(b"\xff" * 16)).alias("parent"),
            F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.min("words").alias("words")), "nodes")
        nothing = [F.lit(0).cast("bigint").alias(name) for name in TOTALS]
        blocks = nodes.where(F.col("block").isNotNull()).select("*", *nothing)
        low = scratch.write(_add_up_blocks(blocks.repartition("block").sortWithinPartitions("block")), "low")

        below = low.where("is_top").groupBy("parent").agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens")).withColumnRenamed("parent", "node")
        top = nodes.where(F.col("block").isNull()).join(below, "node", "left").fillna(0, list(TOTALS))
        top = scratch.write(_add_up_blocks(top.repartition(1)), "top")

        above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id"))
        tree = low.join(above, "parent", "left").withColumn(
            "parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).drop("top_conv_id").unionByName(top)
        empty = hashlib.sha256().hexdigest()
        return written(tree.join(ending_digests(paths), "node", "left").select(
            *RESULT, F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256")), "prefix_tree")
