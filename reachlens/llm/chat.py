"""Format conversations with a chat template and find each turn in the output.

The template is a black box.  It renders the first turn, then the first two,
and so on; what a step adds to the output is that turn's span.  If a step
changes earlier output, the template rewrites history and that turn is
reported.  A second rendering with a marker for the text shows where the text
lies in the span, which gives the loss mask of the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

#: Strings that steer chat models: <s>, </s>, [INST], [/INST] and the start of <|...|>.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|\|)")
ESCAPED = re.compile(r"([<\[])(\\*)\\(/?s>|/?INST\]|\|)")
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)</s>\n", re.DOTALL)
#: A private-use character that stands for a text.
MARKER = "\ue000"


def escape(text: str) -> str:
    """Break every control string with one more backslash after its first character."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def plain_template(turns: Turns) -> str:
    """``<|role|>``, the escaped text and ``</s>`` per turn; a bar in a role becomes ``%7C``."""
    return "".join(f"<|{role.replace('%', '%25').replace('|', '%7C')}|>\n{escape(text)}</s>\n"
                   for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that ``plain_template`` formatted."""
    return [(role.replace("%7C", "|").replace("%25", "%"), unescape(text))
            for role, text in TURN.findall(formatted)]


def locate(turns: Turns, template: Template) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """Formatted text, each turn's span and text span, and the first turn that rewrites history.

    Spans from before a rewrite would point into text that has changed, so
    they are dropped.
    """
    output, spans, rewritten = "", [], None
    for n, (role, _) in enumerate(turns, 1):
        longer = template(turns[:n])
        if not longer.startswith(output):
            rewritten = rewritten or n
            spans = []
            output = longer
            continue
        marked = template([*turns[:n - 1], (role, MARKER)])
        start = marked.find(MARKER, len(output))
        spans.append((len(output), len(longer), start, start + len(longer) - len(marked) + 1))
        output = longer
    return output, spans, rewritten


def format_conversations(rows: DataFrame, template: Template = plain_template,
                         learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turns``, ``loss``, ``rewritten_at``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by number (null first), ties by role and text; repeated rows are
    turns of their own; null roles and texts count as empty.  ``turns`` holds
    the span of every turn, ``loss`` the spans of the learned role's texts,
    in code points, end exclusive.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = lambda pairs: [{"start": a, "end": b} for a, b in pairs]
        for batch in batches:
            found = []
            for rows in batch["turns"].to_pylist():
                turns = [(row["role"], row["text"]) for row in rows]
                text, spans, rewritten = locate(turns, template)
                roles = [role for role, _ in turns[len(turns) - len(spans):]]
                found.append((text, listed(s[:2] for s in spans), listed(
                    s[2:] for s, role in zip(spans, roles) if role == learned_role), rewritten))
            columns = list(zip(*found)) or [[]] * 4
            kinds = [pa.string(), pa.list_(span), pa.list_(span), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "formatted", "turns", "loss", "rewritten_at"])

    empty = F.lit("")
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    spans = "array<struct<start:int,end:int>>"
    return grouped.mapInArrow(
        render, f"conv_id bigint, formatted string, turns {spans}, loss {spans}, rewritten_at int")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts, read from the formatted text and the loss mask alone."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["formatted"].to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            learned = [[unescape(text[s["start"]:s["end"]]) for s in spans]
                       for text, spans in zip(texts, batch["loss"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(turns, pa.list_(turn)),
                 pa.array(learned, pa.list_(pa.string())), pa.array(map(len, texts), pa.int64())],
                names=["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id bigint, turns array<struct<role:string,text:string>>, "
              "learned array<string>, formatted_chars bigint")
