"""Find benchmark items inside documents, also slightly edited ones.

An item with an error budget of k edits is cut into k + 1 pieces.  A passage
within the budget holds at least one piece unchanged (pigeonhole), so exact
piece hits give all candidates, and Myers' bit-parallel edit distance decides.
Short items have no such budget and count only where they stand as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.common import free_name, slices
from reachlens.session import written

MATCHES = "array<struct<item_id:bigint,edits:int>>"
#: Letters and digits, except of scripts written without spaces: Thai, Lao, Burmese, Khmer, Chinese, Japanese.
LETTER = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
                    r"\U00020000-\U0003ffff]")


def normalise(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def parts_word(text: str, at: int) -> bool:
    """Whether a cut before character ``at`` goes through a word, or parts an accent from its letter."""
    if not 0 < at < len(text):
        return False
    if unicodedata.combining(text[at]) or unicodedata.category(text[at]) == "Mc":
        return True
    before = at - 1
    while before and unicodedata.category(text[before])[0] == "M":
        before -= 1
    return bool(LETTER.match(text[before]) and LETTER.match(text[at]))


def fewest_edits(pattern: str, text: str) -> int:
    """Edit distance between ``pattern`` and the part of ``text`` closest to it.

    Myers' algorithm: one bit per character of the pattern, one step per
    character of the text.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    up, down, edits = full, 0, size
    best = edits
    for c in text:
        match = where.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = down | (~(diagonal | up) & full)
        right_down = up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        best = min(best, edits)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up = right_down | (~(diagonal | right_up) & full)
        down = right_up & diagonal
    return best


class ItemFinder:
    """Finds normalised benchmark items in texts within their error budgets.

    Items under ``min_chars`` characters have to stand there unchanged, as whole words.
    """

    def __init__(self, items: dict[int, str], chars_per_edit: int, min_chars: int):
        self.items = items
        self.short = {i for i, text in items.items() if len(text) < min_chars}
        self.budget = {i: 0 if i in self.short else len(text) // chars_per_edit
                       for i, text in items.items()}
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item, text in items.items():
            parts = self.budget[item] + 1
            cuts = [len(text) * n // parts for n in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places[text[start:end]].append((item, end - 1))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """Items in a normalised text, each with its fewest edits."""
        found: dict[int, int] = {}
        tried = set()
        for end, places in self.pieces.iter(text) if len(self.pieces) else ():
            for item, place in places:
                start = end - place
                if found.get(item) == 0 or (item, start) in tried:
                    continue
                if item in self.short:
                    if not parts_word(text, start) and not parts_word(text, end + 1):
                        found[item] = 0
                    continue
                tried.add((item, start))
                pattern, budget = self.items[item], self.budget[item]
                edits = 0 if text.startswith(pattern, max(0, start)) and start >= 0 else fewest_edits(
                    pattern, text[max(0, start - budget):start + len(pattern) + budget])
                if edits <= min(budget, found.get(item, budget)):
                    found[item] = edits
        return sorted(found.items())


def _blocks(items: DataFrame, block_chars: int) -> Iterator[dict[int, str]]:
    """Normalised benchmark items in blocks of about ``block_chars`` characters, one at a time."""
    usable = items.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(chars // block_chars)
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield {row.item_id: text for row in rows if (text := normalise(row.text))}


@lru_cache(maxsize=1)
def finder_of(items: tuple[tuple[int, str], ...], chars_per_edit: int, min_chars: int) -> ItemFinder:
    """One finder per Python worker, which later tasks of the worker use again."""
    return ItemFinder(dict(items), chars_per_edit, min_chars)


def find_items(docs: DataFrame, items: DataFrame, chars_per_edit: int = 20, min_chars: int = 40,
               block_chars: int = 20_000_000) -> DataFrame:
    """``doc_id`` and ``matches`` (item and edits) of every document.

    ``items`` has ``item_id`` and ``text``.  One edit is allowed per
    ``chars_per_edit`` characters of an item.  An edited item under
    ``min_chars`` normalised characters can't be told from ordinary text, so
    these are found only unchanged and as whole words.  Null and blank items
    and texts match nothing.  Every row is judged by its own text, so a
    repeated ``doc_id`` gives as many rows as it has.

    A benchmark over ``block_chars`` characters is searched in blocks.  The
    driver and the workers hold one block at a time, and the matches so far
    are stored with the texts in between.
    """
    rows = docs.select("doc_id", "text").withColumn("matches", F.array().cast(MATCHES))
    before = None
    for known in _blocks(items, block_chars):
        if before:
            rows = written(_find(rows, before, chars_per_edit, min_chars), "benchmark_matches")
        before = known
    return _find(rows, before, chars_per_edit, min_chars).select("doc_id", "matches")


def drop_contaminated(docs: DataFrame, items: DataFrame, block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` without the rows whose text holds an item; see ``find_items`` for the rules.

    Documents stay where they are: nothing is shuffled.
    """
    matches = free_name(docs, "matches")
    rows = docs.withColumn(matches, F.array().cast(MATCHES))
    before = None
    for known in _blocks(items, block_chars):
        if before:
            rows = written(_find(rows, before, matches=matches).where(F.size(matches) == 0), "clean_documents")
        before = known
    return _find(rows, before, matches=matches).where(F.size(matches) == 0).drop(matches)


def _find(rows: DataFrame, known: dict[int, str], chars_per_edit: int = 20, min_chars: int = 40,
          matches: str = "matches") -> DataFrame:
    """Add the items of one block to the column ``matches``."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(known.items()))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = finder_of(shared.value, chars_per_edit, min_chars)
        for batch in slices(batches, "text"):
            found = [[*earlier, *({"item_id": i, "edits": e} for i, e in finder.find(normalise(text)))]
                     for text, earlier in zip(batch["text"].to_pylist(), batch[matches].to_pylist())]
            yield batch.set_column(batch.schema.get_field_index(matches), matches, pa.array(found, kind))

    return rows.mapInArrow(search, rows.schema)
