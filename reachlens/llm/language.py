"""Language identification by cross-parsing with suffix automata.

A text is parsed into the longest phrases that occur in a language's sample
text.  The better the language fits, the longer the phrases and the fewer of
them; the language with the fewest, normalised by its sample's size, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.common import slices

#: Characters that are parsed together; a phrase ends at the end of its block.
BLOCK = 512


def sample_texts(docs: DataFrame, texts: int = 60, chars: int = 600) -> dict[str, str]:
    """Sample text of each language in ``docs`` (``doc_id``, ``text``, ``lang``).

    Takes ``chars`` characters from the middle of ``texts`` documents per
    language, chosen by a hash of their id; rows without text or language are
    left out.  The bound makes the models small enough for every worker.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    middle = F.greatest(F.lit(1), F.length("text").cast("int") / 2 - chars // 2).cast("int")
    rows = (docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
            .select("lang", "doc_id", F.substring("text", middle, F.lit(chars)).alias("text"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
            .orderBy("lang", "place").collect())
    found: dict[str, dict[str, None]] = {}
    for row in rows:
        found.setdefault(row.lang, {})[row.text] = None  # copies count once
    return {lang: " ".join(parts) for lang, parts in found.items()}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = edges[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = copy
                    state = link[state]
        last = new
    return edges


class Transitions:
    """Transitions of an automaton as rows laid over each other in flat arrays.

    Most states have one transition.  The row of a state begins at a place of
    its own where all its transitions fall on free cells; each cell names the
    state that it belongs to.  So the size follows the number of transitions,
    whatever the size of the alphabet.  Symbol ``fill`` leaves states as they are.
    """

    def __init__(self, edges: list[dict[int, int]], fill: int):
        self.fill = fill
        #: Where a new phrase goes from the start; 0 for letters that the sample lacks.
        self.start = np.zeros(fill + 1, np.int32)
        self.start[list(edges[0])] = list(edges[0].values())
        cells = 2 * sum(map(len, edges)) + fill + 1
        owner, target = [-1] * cells, [0] * cells
        places = np.random.default_rng(1)
        self.row = np.zeros(len(edges), np.int32)
        # long rows first, while there is room
        for state in sorted(range(len(edges)), key=lambda s: -len(edges[s])):
            place = int(places.integers(cells - fill))
            while any(owner[place + symbol] >= 0 for symbol in edges[state]):
                place = (place + 1) % (cells - fill)
            self.row[state] = place
            for symbol, following in edges[state].items():
                owner[place + symbol], target[place + symbol] = state, following
        self.owner, self.target = np.array(owner, np.int32), np.array(target, np.int32)

    def step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states, and where a new phrase begins."""
        cell = self.row[state] + symbol
        begun = (self.owner[cell] != state) & (symbol != self.fill)
        following = np.where(begun, self.start[symbol], self.target[cell])
        return np.where(symbol == self.fill, state, following), begun


class CrossParser:
    """Counts the phrases of many texts at once, a few table lookups per character.

    Symbol 0 is any run of non-letters, 1 a letter that no sample has, and
    the last one fills up blocks.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.langs = [lang for lang, _ in samples]
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.symbol = np.zeros(0x110000, np.uint16)
        self.symbol[[c for c in range(0x110000) if chr(c).isalpha()]] = 1
        for i, letter in enumerate(letters, 2):
            self.symbol[[ord(c) for c in {letter, letter.upper()} if len(c) == 1]] = i
        self.fill = len(letters) + 2
        self.tables = [self._table(text) for _, text in samples]
        self.bits = np.array([math.log2(len(text) + 2) for _, text in samples])

    def symbols(self, text: str) -> np.ndarray:
        found = self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        return found[(found != 0) | np.append(True, found[:-1] != 0)] if len(found) else found

    def _table(self, text: str) -> Transitions:
        return Transitions(suffix_automaton(self.symbols(text).tolist()), self.fill)

    def bits_per_letter(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Whether each text has letters, and its normalised phrases in each language."""
        parts = [self.symbols(text) for text in texts]
        sizes = np.array([len(p) for p in parts])
        blocks = np.maximum(1, -(-sizes // BLOCK))
        grid = np.full((blocks.sum(), BLOCK), self.fill, np.uint16)
        first = np.append(0, np.cumsum(blocks)[:-1])
        flat = grid.reshape(-1)
        for part, at in zip(parts, first * BLOCK):
            flat[at:at + len(part)] = part
        columns = np.ascontiguousarray(grid.T)
        counts = np.empty((len(texts), len(self.langs)))
        for i, table in enumerate(self.tables):
            state = np.zeros(len(grid), np.int32)
            phrases = np.ones(len(grid), np.int32)
            for column in columns:
                state, begun = table.step(state, column)
                phrases += begun
            counts[:, i] = np.add.reduceat(phrases, first)
        return (np.array([bool(p.any()) for p in parts]),
                counts * self.bits / np.maximum(1, sizes)[:, None])


@lru_cache(maxsize=2)
def parser_of(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser per Python worker, which later tasks of the worker use again."""
    return CrossParser(samples)


def identify_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    ``samples`` maps each language to sample text.  Texts that are null or
    have no letter, and all texts if there are no samples, give ``und`` and
    score 0.  The score compares the winner with the runner-up.
    """
    known = tuple(sorted(samples.items()))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            texts = [text or "" for text in batch["text"].to_pylist()]
            if not texts:
                continue
            langs, scores = ["und"] * len(texts), np.zeros(len(texts))
            if known:
                parser = parser_of(known)
                lettered, bits = parser.bits_per_letter(texts)
                best = bits.argmin(1)
                ordered = np.sort(bits, 1)
                second = ordered[:, min(1, len(known) - 1)]
                scores = np.where(lettered, second / (ordered[:, 0] + second), 0.0)
                langs = [parser.langs[b] if ok else "und" for b, ok in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {key}, lang_pred string, score double")
