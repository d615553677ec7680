"""Find and mask personal data in texts.

Exact patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Further spans (secrets and unusual forms of those kinds) are
candidates on which several labelers vote: a shape labeler with patterns, a
gazetteer labeler with known prefixes, domains and lengths, and a context
labeler with the words before the span.  Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is, and its
posteriors train the classifier that accepts or drops a span.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.common import slices

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNS = re.compile("[0-9@]")

#: Candidates beyond the exact patterns.
CANDIDATES = {
    "email": re.compile(r"[\w.%+-]{1,64}(?:@| ?[\[(]at[\])] ?)[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"),
    "phone": re.compile(r"(?<![\w+.-])(?:00[0-9]{1,3}|\(?[0-9]{3}\)?)[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "secret": re.compile(r"(?<![\w+/=-])(?=[A-Za-z_+/=-]*+[0-9])[\w+/=-]{20,}"),
}
SHAPES = {
    "email": re.compile(r"[^@]*@[^@]*\.[A-Za-z]{2,}"),
    "phone": re.compile(r"\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}|00.*"),
    "secret": re.compile(r"(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ghp_|sk-|xox)[\w-]+|(?=.*[a-z])(?=.*[A-Z])[\w+/=-]{24,})"),
}
#: Top-level domains in common use.
TOP_DOMAINS = frozenset("""
    com org net edu gov mil int info biz name pro io co ai app dev me tv cloud online site tech shop
    ar at au be bg br ca ch cl cn cz de dk ee es eu fi fr gr hk hr hu id ie il in is it jp kr lt lu lv mx my nl no
    nz pe ph pl pt ro rs ru se sg si sk th tr tw ua uk us uy vn za
""".split())
#: Country calling codes of the same countries.
CALLING_CODES = frozenset("""
    1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 60 61 62 63 64 65 66 81 82 84 86 90 91
    351 352 353 354 358 359 370 371 372 380 381 385 386 420 421 598 852 886 972
""".split())
#: How keys and tokens of common services begin.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ya29.", "eyJ", "ghp_", "gho_", "ghu_", "ghs_", "github_pat_", "glpat-", "hf_",
                "npm_", "pypi-", "sk-", "sk_live_", "pk_live_", "rk_live_", "SG.", "xoxa", "xoxb", "xoxp", "xoxs")
#: Lengths of keys and digests written as text.
KEY_LENGTHS = frozenset([32, 40, 64])


def is_listed(kind: str, span: str) -> bool:
    """Whether a span has an ending, beginning or length that the lists name."""
    if kind == "email":
        return re.split(r"\W", span)[-1].lower() in TOP_DOMAINS
    if kind == "secret":
        return span.startswith(KEY_PREFIXES) or len(span) in KEY_LENGTHS
    digits = re.sub("[^0-9]", "", span)
    if span.startswith("00"):
        return any(digits[2:2 + n] in CALLING_CODES for n in (1, 2, 3))
    # area codes begin with 2 to 9; those that end in 11 are service numbers
    return digits[0] > "1" and digits[1:3] != "11"


CONTEXT = {
    "email": re.compile(r"(?i)mail|contact|write|address|schreib|correo|courriel"),
    "phone": re.compile(r"(?i)phone|call|tel|mobile|fax|ruf|llam|appel"),
    "secret": re.compile(r"(?i)token|secret|passw|api|key|bearer|credential"),
}
LABELERS = ("shape", "gazetteer", "context")


class Cover:
    """Answers whether a span overlaps any of a set of spans, by binary search."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        ordered = sorted(spans)
        self.starts = [start for start, _, _ in ordered]
        self.reach = list(accumulate((end for *_, end in ordered), max))

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, searched from each at sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that the exact patterns accept, in order."""
    found = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in match.group().split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """(start, kind, end, votes) of candidates outside the exact spans.

    A vote is 1 for personal data, 0 against.
    """
    exact = Cover(taken)
    for kind, pattern in CANDIDATES.items():
        if kind == "email" and "@" not in text and "at]" not in text and "at)" not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            if exact.meets(start, end):
                continue
            span, before = match.group(), text[max(0, start - 24):start]
            yield start, KINDS.index(kind), end, (
                int(bool(SHAPES[kind].fullmatch(span))), int(is_listed(kind, span)),
                int(bool(CONTEXT[kind].search(before))))


def has_signs(text: str) -> bool:
    """Whether a text can hold any span at all: each kind needs a digit or an address sign."""
    return bool(SIGNS.search(text)) or "at]" in text or "at)" in text


def count_votes(docs: DataFrame) -> dict[tuple[int, tuple[int, ...]], int]:
    """How often each vote pattern occurs, per kind, over all documents.

    The table has at most 2 to the power of the labelers rows per kind.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in batch["text"].to_pylist():
                if text and has_signs(text):
                    seen.update((k, v) for _, k, _, v in candidate_spans(text, exact_spans(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in seen], pa.int32()),
             pa.array([list(v) for _, v in seen], pa.list_(pa.int32())),
             pa.array(list(seen.values()), pa.int64())], names=["kind", "votes", "n"])

    rows = (docs.select("text").mapInArrow(count, "kind int, votes array<int>, n bigint")
            .groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect())
    return {(row.kind, tuple(row.votes)): row.n for row in rows}


def train_classifier(counts: dict[tuple[int, tuple[int, ...]], int],
                     rounds: int = 30) -> dict[int, tuple[float, ...]]:
    """Weights (intercept first) of the span classifier of each kind.

    Expectation-maximisation gives every vote pattern the probability that
    its spans are personal data; logistic regression on the votes learns
    these, shrunk towards one vote in favour of each labeler, so that few
    spans change little.  Without candidates two of three votes decide.
    """
    start = np.array([-1.5] + [1.0] * len(LABELERS)) * 2
    weights = {KINDS.index(kind): tuple(start) for kind in CANDIDATES}
    for kind, group in groupby(sorted(counts.items()), key=lambda item: item[0][0]):
        patterns = [(votes, n) for (_, votes), n in group]
        x = np.array([votes for votes, _ in patterns], float)
        n = np.array([n for _, n in patterns], float)
        real = np.where(2 * x.sum(1) > x.shape[1], 0.9, 0.1)
        for _ in range(rounds):
            # two imagined spans per class keep every labeler better than chance
            odds = np.log(((n * real).sum() + 1) / ((n * (1 - real)).sum() + 1))
            yes = (n * real @ x + 3) / ((n * real).sum() + 4)
            no = (n * (1 - real) @ x + 1) / ((n * (1 - real)).sum() + 4)
            odds = odds + x @ np.log(yes / no) + (1 - x) @ np.log((1 - yes) / (1 - no))
            real = 1 / (1 + np.exp(-odds))
        inputs, w = np.column_stack([np.ones(len(x)), x]), start.copy()
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
            gradient = inputs.T @ (n * (p - real)) + (w - start)
            w -= np.linalg.solve((inputs * (n * p * (1 - p))[:, None]).T @ inputs
                                 + np.eye(len(w)), gradient)
        weights[kind] = tuple(map(float, w))
    return weights


def find_spans(text: str, weights: dict[int, tuple[float, ...]]) -> tuple[list, list]:
    """Exact spans of a text, and all spans with those that the classifier adds."""
    if not has_signs(text):
        return [], []
    exact = exact_spans(text)
    added: list[tuple[int, int, int]] = []
    # candidates of one kind never overlap, so each kind is held against those before it
    for kind, candidates in groupby(candidate_spans(text, exact), key=lambda c: c[1]):
        w, earlier = weights[kind], Cover(added)
        added += [(start, kind, end) for start, _, end, votes in candidates
                  if w[0] + sum(a * b for a, b in zip(w[1:], votes)) > 0 and not earlier.meets(start, end)]
    return exact, sorted(exact + added)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def label_spans(docs: DataFrame, weights: dict[int, tuple[float, ...]]) -> DataFrame:
    """``doc_id``, ``exact`` and ``spans`` of every document.

    Both are lists of (kind, start, end), in code points, end exclusive,
    ordered by start and kind.  Null and empty texts have none.
    """
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        for batch in slices(batches, "text"):
            found = [find_spans(text or "", weights) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([listed(a) for a, _ in found], kind_of),
                 pa.array([listed(b) for _, b in found], kind_of)], names=["doc_id", "exact", "spans"])

    rows = docs.select("doc_id", "text")
    key = rows.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(label, f"doc_id {key}, exact {spans}, spans {spans}")


def mask_texts(docs: DataFrame, weights: dict[int, tuple[float, ...]]) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null."""
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [text and mask(text, find_spans(text, weights)[1])
                     for text in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(masked, docs.schema)
