"""Pack tokenized documents into fixed-size training sequences (harmonic packing).

A piece of length L belongs to the class of the k pieces that fit one
sequence, k = capacity // L, and a sequence of that class is closed when it
holds exactly k pieces.  Each task fills its own sequences, so packing needs
no shuffle and a lost task is simply packed again.
"""

from __future__ import annotations

from array import array
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from string import punctuation
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reachlens.llm.common import slices

SCHEMA = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

#: Words kept with their ids in each Python worker, about 200 bytes each.
CACHED_WORDS = 200_000
#: Marks that the tokenizer always splits from the letters beside them; an apostrophe may belong to them.
MARKS = punctuation.replace("'", "")
#: Control characters that Python takes for white space and tokenizers don't.
CONTROLS = "\x1c\x1d\x1e\x1f"
#: Byte-level vocabularies write bytes without a visible character as U+0100 and up.
UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARS = "".join(chr(256 + UNSEEN.index(b) if b in UNSEEN else b) for b in range(256))


class WordEncoder(dict):
    """Encodes texts with a tokenizer that splits at white space and ignores case.

    Maps each word to its ids as little-endian unsigned 32-bit integers, so a
    common word is tokenized once per Python worker, however it is written.
    When half of the words it may keep are new, those not seen since the last
    such moment are dropped.  Texts with the tokenizer's special strings or odd
    control characters go through the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.whole = [*CONTROLS, *(
            t.content for t in self.tokenizer.get_added_tokens_decoder().values())]

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.pop(word, None)
        if ids is None:
            ids = self._tokenize(word)
        self[word] = ids
        return ids

    def _tokenize(self, word: str) -> bytes:
        if word.isalpha():
            if word == word.lower() and (word.isascii() or is_normalized("NFC", word)):
                # a run of letters needs neither normalising nor splitting
                letters = word if word.isascii() else charmap_decode(word.encode(), "strict", BYTE_CHARS)[0]
                return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            return self._encode(word)
        core = word.strip(MARKS)
        if core != word and core.lower().isalpha():
            before, _, after = word.partition(core)
            return (self[before] if before else b"") + self[core] + (self[after] if after else b"")
        return self._encode(word)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if any(mark in text for mark in self.whole):
            return self._encode(text)
        if len(self) > CACHED_WORDS // 2:
            self.earlier = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, lower(text).split()))


def lower(text: str) -> str:
    """The text in lower case, or as it is where the tokenizer might see a difference."""
    low = text.lower()
    # capital sigma has two lower-case forms, and some letters take up an accent only in lower case
    if text.isascii() or ("\u03a3" not in text and is_normalized("NFC", text)
                          and is_normalized("NFC", low)):
        return low
    return text


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, which later tasks of the worker use again."""
    return WordEncoder(tokenizer_json)


@dataclass
class Packer:
    """Fills the sequences of one task.

    A piece is (doc_id, start, token bytes, tokens of the document).  A
    remainder that would leave more than ``slack`` of its sequences unused is
    cut at the next reciprocal of the capacity, so padding stays below it.
    """

    capacity: int
    slack: float
    next_id: int
    open: dict[int, list[tuple]] = field(default_factory=lambda: defaultdict(list))
    rows: list[tuple] = field(default_factory=list)

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, tokens, total in pieces:
            length = len(tokens) // 4
            self.rows.append((doc_id, start, length, tokens, total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def add(self, doc_id: int, tokens: bytes) -> None:
        total, start = len(tokens) // 4, 0
        while start < total:
            left = total - start
            fit = max(1, self.capacity // left)
            length = min(left, self.capacity)
            if fit * length < (1 - self.slack) * self.capacity:
                fit += 1
                length = self.capacity // fit
                fit = self.capacity // length
            group = self.open[fit]
            group.append((doc_id, start, tokens[4 * start:4 * (start + length)], total))
            if len(group) == fit:
                self.close(self.open.pop(fit))
            start += length

    def finish(self) -> None:
        """Pour what unfinished classes hold into full sequences.

        The last, partly filled one is cut into powers of two, which need no
        padding.
        """
        rest = [piece for fit in sorted(self.open) for piece in self.open[fit]]
        left = sum(len(piece[2]) // 4 for piece in rest)
        rest.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, tokens, total = rest.pop()
                length = len(tokens) // 4
                if length > room:
                    rest.append((doc_id, start + room, tokens[4 * room:], total))
                    tokens, length = tokens[:4 * room], room
                pieces.append((doc_id, start, tokens, total))
                room -= length
            self.close(pieces)
        self.open.clear()


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
         slack: float = 0.01) -> DataFrame:
    """Pieces of all documents with their place in sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null text counts as empty and yields its end token alone; an empty table
    gives no rows.  ``tokens`` holds a piece's ids as little-endian unsigned
    32-bit integers.  Documents of any length are cut into several pieces.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    end = end_id.to_bytes(4, "little")

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_json)
        packer = Packer(capacity, slack, TaskContext.get().partitionId() << 36)
        for batch in slices(batches, "text", 4 << 20):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                packer.add(doc_id, encoder.encode(text or "") + end)
            yield table(packer.rows)
            packer.rows = []
        packer.finish()
        yield table(packer.rows)

    return docs.select("doc_id", "text").mapInArrow(pack_task, SCHEMA)
