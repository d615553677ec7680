"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits that stand for letters become plain letters.  Lexicon terms begin at a
word's start.  A term inside an exception phrase doesn't count, and the summed
weights are normalised by the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.common import labelled_sample, slices

#: Look-alike Cyrillic and Greek letters, and digits and signs used for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
    "ј": "j", "ԁ": "d", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
FOLD = str.maketrans(LOOKALIKES)
WORD = re.compile(r"[^\W_]+")
#: Lengths of the word beginnings that may become terms.
STEMS = range(4, 11)


def fold(text: str | None) -> str:
    """Folded words of a text, each with one space before it, and a last space."""
    words = WORD.findall((text or "").lower().translate(FOLD))
    return " " + " ".join(words) + " " if words else ""


@dataclass
class Lexicon:
    """Terms with weights, exception phrases and the calibration of the score.

    A term is a word's beginning with a space before it, or a whole word with
    a space on both sides.  ``calibration`` turns (1, log of one plus the
    summed weights, summed weights per hundred words) into log-odds.
    """

    terms: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    calibration: tuple[float, float, float] = (-3.0, 2.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found if len(found) else None


def hits(folded: str, automaton: ahocorasick.Automaton | None) -> dict[int, float]:
    """Weight of the strongest term at each word start, without exception phrases."""
    best: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded) if automaton and folded else ():
        start = end - length + 1
        if weight is None:
            spared.append((start, end))
        elif weight > best.get(start, 0.0):
            best[start] = weight
    for first, last in spared:
        for start in [s for s in best if first <= s < last]:
            del best[start]
    return best


def features(folded: str, automaton: ahocorasick.Automaton | None) -> tuple[float, float, float]:
    total = sum(hits(folded, automaton).values())
    return 1.0, math.log1p(total), 100 * total / (100 + folded.count(" "))


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {" " + w[:n] for w in words for n in STEMS if n <= len(w)} | {f" {w} " for w in words}


def _phrases(folded: str, automaton: ahocorasick.Automaton | None) -> set[str]:
    """Each hit together with the word before it and with the word after it."""
    found = set()
    for start in hits(folded, automaton):
        end = folded.index(" ", start + 1)
        found.add(folded[start:folded.find(" ", end + 1) + 1] if end + 1 < len(folded) else "")
        found.add(folded[folded.rfind(" ", 0, start):end + 1] if start else "")
    return found - {""}


def _counts(sample: DataFrame, parts) -> DataFrame:
    """Documents of either label that hold each string of ``parts(folded text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in slices(batches, "text"):
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                seen[label > 0].update(parts(fold(text)))
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([seen[1][t] for t in terms], pa.int64()),
             pa.array([seen[0][t] for t in terms], pa.int64())], names=["term", "bad", "good"])

    return (sample.mapInArrow(count, "term string, bad bigint, good bigint")
            .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def _calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), gradient)
    return tuple(map(float, w))


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000,
                  max_terms: int = 2_000, min_documents: int = 5,
                  min_weight: float = 2.0) -> Lexicon:
    """Learn terms, weights, exceptions and calibration from labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic).  At most
    ``max_documents`` of them are read.  A term's weight is the lower end of
    its log-odds ratio between toxic and other documents.  Phrases around a
    term that occur in other documents alone become exceptions.  Without
    labels of both kinds the lexicon is empty and every score is low.
    """
    sample = labelled_sample(docs, labels, max_documents).persist()
    try:
        sizes = {bool(r.label > 0): r["count"] for r in sample.groupBy("label").count().collect()}
        bad, good = sizes.get(True, 0), sizes.get(False, 0)
        if not bad or not good:
            return Lexicon({})
        b, g = F.col("bad") + 0.5, F.col("good") + 0.5
        weight = F.log(b / (bad + 1.0)) - F.log(g / (good + 1.0)) - 1.64 * F.sqrt(1 / b + 1 / g)
        rows = (_counts(sample, _terms).where(F.col("bad") >= min_documents)
                .withColumn("weight", weight).where(F.col("weight") >= min_weight)
                .orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "term").limit(max_terms).collect())
        lexicon = Lexicon({r.term: r.weight for r in rows})
        automaton_of = lexicon.automaton
        phrases = (_counts(sample, lambda text, made=[]: _phrases(
                       text, made[0] if made else made.append(automaton_of()) or made[0]))
                   .where((F.col("good") >= min_documents) & (F.col("bad") == 0))
                   .orderBy(F.desc("good"), "term").limit(max_terms).collect())
        lexicon.exceptions = {r.term for r in phrases}
        rows = _featured(sample, lexicon, ["label"]).select("label", "features").collect()
        x, y = np.array([r.features for r in rows]), np.array([r.label > 0 for r in rows], float)
        lexicon.calibration = _calibrate(x, y)
        return lexicon
    finally:
        sample.unpersist()


def _featured(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in slices(batches, "text"):
            found = [features(fold(text), automaton) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(found, pa.list_(pa.float64()))],
                names=[*keep, "features"])

    rows = docs.select(*keep, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(measure, f"{schema}, features array<double>")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every document.

    Null and empty texts get the score of a text without any hit.
    """
    a, b, c = lexicon.calibration
    odds = a + b * F.col("features")[1] + c * F.col("features")[2]
    return _featured(docs, lexicon, ["doc_id"]).select(
        "doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without those whose score is one half or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, weights = lexicon.automaton(), np.array(lexicon.calibration)
        for batch in slices(batches, "text"):
            found = [features(fold(text), automaton) for text in batch["text"].to_pylist()]
            if found:
                yield batch.filter(pa.array(np.array(found) @ weights < 0))

    return docs.mapInArrow(keep, docs.schema)
