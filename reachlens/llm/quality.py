"""Quality filtering by weak supervision, in DataFrame functions alone.

Heuristic rules vote good, bad or abstain on each document.  Expectation-
maximisation over the counts of vote patterns estimates how each rule votes on
good and on bad documents, and a document stays if it is probably good; no
single rule can reject it.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.session import written

SPACE = r"[ \t-\r]"

#: Rule name, figure it judges, range for a good vote, range for a bad vote.
RULES = [
    ("length", "n_words", (100, None), (None, 50)),
    ("word_length", "word_chars / n_words", (3, 9), (12, None)),
    ("symbols", "n_symbols / n_words", (None, 0.02), (0.1, None)),
    ("lines", "n_dup_lines / n_lines", (None, 0.05), (0.3, None)),
    ("repeats", "n_repeat_words / n_words", (None, 0.1), (0.3, None)),
    ("capitals", "n_capitals / word_chars", (None, 0.2), (0.5, None)),
    ("exclamations", "n_exclamations / n_words", (None, 0.02), (0.1, None)),
]
VOTES = (-1, 0, 1)


def text_figures(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols, lines and repetitions of every whole text.

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in their text.  Null and blank texts have zeros throughout.
    Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    # unlike $, \z doesn't also match before a last line end, which can be a word here
    trimmed = F.regexp_replace("text", rf"^{SPACE}+|{SPACE}+\z", "")
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, f"{SPACE}+")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    grams = F.when(F.size("words") >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1),
                                      F.get("words", i + 2)).alias("gram"), i.alias("at")))))
    count = {
        "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace("text", r"\P{Lu}+", "")),
        "n_exclamations": F.length(F.regexp_replace("text", "[^!]+", "")),
    }
    figures = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        *(c.cast("long").alias(name) for name, c in count.items()),
        lines.alias("lines"), grams.alias("grams"))
    # a window is repeated if a neighbour in sorted order equals it
    same = lambda i, gram: F.coalesce(F.get("grams", i)["gram"] == gram, F.lit(False))
    repeated = F.sort_array(F.transform(
        F.filter("grams", lambda g, i: same(i - 1, g["gram"]) | same(i + 1, g["gram"])),
        lambda g: g["at"]))
    figures = figures.select(
        "doc_id", "n_words", "word_chars", *count,
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated, F.array().cast("array<int>")).alias("repeated"))
    # each window covers three words, fewer if the next one begins inside it
    covered = F.aggregate(
        F.transform("repeated", lambda at, i: F.least(
            F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return figures.select("*", covered.alias("n_repeat_words")).drop("repeated")


def _vote(figure: str, good: tuple, bad: tuple) -> Column:
    value = F.expr(f"try_divide({figure.replace(' / ', ', ')})" if "/" in figure else figure)

    def within(limits: tuple) -> Column:
        low, high = limits
        return ((value >= low if low is not None else F.lit(True))
                & (value < high if high is not None else F.lit(True)))

    vote = F.when(within(bad), -1).when(within(good), 1).otherwise(0)
    return F.when(value.isNull(), 0).otherwise(vote)


def with_votes(figures: DataFrame) -> DataFrame:
    """Add each rule's vote: 1 good, -1 bad, 0 abstains."""
    return figures.select("*", *(_vote(*rule[1:]).alias(f"vote_{rule[0]}") for rule in RULES))


def _log_odds(odds: dict[tuple[str, int], float], prior: float) -> Column:
    """Log-odds that a document is good, given its votes."""
    parts = [reduce(lambda c, v: c.when(F.col(f"vote_{name}") == v, odds[name, v]),
                    VOTES[1:], F.when(F.col(f"vote_{name}") == VOTES[0], odds[name, VOTES[0]]))
             for name, *_ in RULES]
    return reduce(add, parts, F.lit(math.log(prior / (1 - prior))))


def estimate_rules(voted: DataFrame, rounds: int = 15) -> tuple[dict[tuple[str, int], float], float]:
    """How much each vote of each rule says for a good document, and the share of good ones.

    Expectation-maximisation over the counts of vote patterns, of which there
    are at most 3 to the power of the number of rules, whatever the size of
    the corpus.  It starts from the majority of the votes.  An empty table
    gives even odds.
    """
    names = [f"vote_{name}" for name, *_ in RULES]
    patterns = written(voted.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "votes")
    good = F.when(reduce(add, map(F.col, names)) > 0, 0.9).otherwise(0.1)
    odds, prior = {(name, v): 0.0 for name, *_ in RULES for v in VOTES}, 0.5
    for _ in range(rounds):
        weighed = patterns.select(*names, (good * F.col("n")).alias("good"),
                                  ((1 - good) * F.col("n")).alias("bad"))
        sums = weighed.agg(*(
            F.coalesce(F.sum(F.when(F.col(f"vote_{name}") == v, F.col(side))), F.lit(0.0))
            .alias(f"{name}{v}{side}")
            for name, *_ in RULES for v in VOTES for side in ("good", "bad"))).first()
        total = {side: sum(sums[f"{RULES[0][0]}{v}{side}"] for v in VOTES)
                 for side in ("good", "bad")}
        share = {(name, v, side): (sums[f"{name}{v}{side}"] + 1) / (total[side] + len(VOTES))
                 for name, *_ in RULES for v in VOTES for side in ("good", "bad")}
        odds = {(name, v): math.log(share[name, v, "good"] / share[name, v, "bad"])
                for name, *_ in RULES for v in VOTES}
        prior = (total["good"] + 1) / (total["good"] + total["bad"] + 2)
        good = 1 / (1 + F.exp(-_log_odds(odds, prior)))
    return odds, prior


def judge_quality(docs: DataFrame) -> DataFrame:
    """Figures, votes and ``quality`` (probability of a good document) of every document."""
    voted = written(with_votes(text_figures(docs)), "quality")
    odds, prior = estimate_rules(voted)
    return voted.select("*", (1 / (1 + F.exp(-_log_odds(odds, prior)))).alias("quality"))
