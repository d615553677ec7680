"""Operators for training corpora on small tables made up here, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reachlens.llm import (
    chat, decontaminate, language, neardup, packing, pii, quality, repeats, toxicity, warc,
)
from reachlens.session import Scratch

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, label string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def words(count: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(count))


def table(spark, texts):
    """Documents with clashing extra columns (``label``)."""
    rows = [(i, t, None, "s", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


ODD = [None, "", "   \n\t ", "one", "é ß", "x" * 9000, words(3000), "a b c", "a b c"]


def test_toxicity_folds_and_separates(spark):
    """Invented insults are found behind look-alike letters; exceptions spare a term."""
    texts = [words(60) + (" blorkhead grumpf" if i % 3 == 0 else " fine") for i in range(90)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)], "doc_id bigint, label int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    scores = by_id(toxicity.score_toxicity(docs, lexicon))
    assert len(scores) == len(texts)
    assert all((scores[i].score >= 0.5) == (i % 3 == 0) for i in range(90))
    assert all(scores[i].score < 0.5 for i in range(90, len(texts)))
    assert toxicity.fold("Bl0rkhe4d, ВLORKHEAD!") == " blorkhead blorkhead "
    spared = toxicity.Lexicon({" blork": 3.0}, {" blork cheese "})
    assert toxicity.hits(" blork cheese blork ", spared.automaton()) == {13: 3.0}
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, lexicon).collect()}
    assert kept == {i for i, row in scores.items() if row.score < 0.5}
    nothing = toxicity.learn_lexicon(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, nothing).collect())


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_keeps_every_token_once(spark, tokenizer_file):
    texts = [words(RNG.randint(1, 900)) for _ in range(60)] + ODD + [
        "it's <|endoftext|> here", "ΟΔΟΣ Straße İx", "a\x1cb", "été 12,5"]
    rows = packing.pack(table(spark, texts), tokenizer_file, capacity=256).collect()
    plain = packing.encoder_of(open(tokenizer_file, encoding="utf-8").read()).tokenizer
    pieces, sequences = {}, {}
    for row in rows:
        assert len(row.tokens) == 4 * row.length > 0
        pieces.setdefault(row.doc_id, []).append((row.start, bytes(row.tokens)))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(t for _, t in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.02 * sum(row.length for row in rows)
    assert packing.pack(table(spark, ["a"]).limit(0), tokenizer_file).count() == 0


def brute_figures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams, covered = Counter(zip(found, found[1:], found[2:])), set()
    for i in range(len(found) - 2):
        if grams[tuple(found[i:i + 3])] > 1:
            covered.update((i, i + 1, i + 2))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_figures_and_verdicts(spark):
    good = ["\n".join(words(12) + "." for _ in range(12)) for _ in range(60)]
    bad = ["\n".join(["BUY!! ## NOW!! $$ CHEAP!!"] * 30) for _ in range(20)]
    texts = good + bad + ODD + ["a b c a b c a b", " a\x0bb \n\n x | y \n x | y ",
                                 # a last word of a character that ends lines elsewhere
                                 "a b c \u2028", "a \x85", "a \u2029", "\u2028 a\n", "\x85"]
    rows = by_id(quality.judge_quality(table(spark, texts)))
    for i, text in enumerate(texts):
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines,
                row.n_repeat_words) == brute_figures(text)
    assert all(rows[i].quality >= 0.5 for i in range(60))
    assert all(rows[i].quality < 0.5 for i in range(60, 80))
    assert quality.judge_quality(table(spark, ["a"]).limit(0)).count() == 0


def test_language_by_fewest_phrases(spark):
    """Two invented languages with other syllables."""
    def say(syllables, count):
        return " ".join("".join(RNG.choices(syllables, k=3)) for _ in range(count)).capitalize() + "."

    one, two = ["ka", "to", "mi", "ru"], ["sch", "eng", "ulf", "ö"]
    rows = [(i, say(two if i % 2 else one, 40), "two" if i % 2 else "one") for i in range(40)]
    samples = language.sample_texts(spark.createDataFrame(
        [*rows, (99, None, "one"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    assert set(samples) == {"one", "two"}
    texts = [say(two if i % 2 else one, 30) for i in range(20)] + [None, "", "12 !?", say(one, 4000)]
    found = by_id(language.identify_language(table(spark, texts), samples))
    assert [found[i].lang_pred for i in range(24)] == ["one", "two"] * 10 + ["und"] * 3 + ["one"]
    assert {r.lang_pred for r in language.identify_language(table(spark, ["abc"]), {}).collect()} == {"und"}


def test_suffix_automaton_accepts_substrings_only():
    text = [RNG.randrange(3) for _ in range(60)]
    edges = language.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i, min(60, i + 6) + 1)}
    for _ in range(500):
        probe, state = [RNG.randrange(3) for _ in range(RNG.randint(1, 6))], 0
        for symbol in probe:
            state = edges[state].get(symbol) if state is not None else None
        assert (state is not None) == (tuple(probe) in inside)


def test_transitions_equal_the_automaton():
    """Laid over each other in flat arrays, the transitions still parse like the automaton itself."""
    text = [RNG.choice([1, 2, 3, RNG.randint(4, 900)]) for _ in range(2000)]
    edges = language.suffix_automaton(text)
    table = language.Transitions(edges, 1000)
    assert len(table.target) < 3 * sum(map(len, edges)) + 1001
    state = 0
    for symbol in [*text[500:700], *(RNG.randint(1, 999) for _ in range(500)), *text[:50], 1000, text[50]]:
        following, begun = table.step(np.array([state]), np.array([symbol]))
        expected = state if symbol == 1000 else edges[state].get(symbol, edges[0].get(symbol, 0))
        assert (following[0], begun[0]) == (expected, symbol != 1000 and symbol not in edges[state])
        state = expected


def test_cover_finds_overlaps():
    for _ in range(300):
        spans = [(a, 0, a + RNG.randint(1, 9)) for a in RNG.choices(range(60), k=RNG.randint(0, 12))]
        start = RNG.randint(0, 60)
        end = start + RNG.randint(1, 9)
        assert pii.Cover(spans).meets(start, end) == any(a < end and start < b for a, _, b in spans)


def test_personal_data_spans_and_masking(spark):
    """All addresses, numbers and keys here are invented."""
    secret = "0123456789abcdef0123456789abcdef01234567"
    texts = ["write a.b@mail.example.com or call +1 (555) 010-9999 now",
             "from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             f'api token = "{secret}" ok', "a@b@c.de", None, "", "no signs at all", "9" * 5000]
    docs = table(spark, texts)
    weights = pii.train_classifier(pii.count_votes(docs))
    rows = by_id(pii.label_spans(docs, weights))
    said = {i: [(s.kind, texts[i][s.start:s.end]) for s in rows[i].spans] for i in range(4)}
    assert said[0] == [("email", "a.b@mail.example.com"), ("phone", "+1 (555) 010-9999")]
    assert said[1] == [("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert said[2] == [("secret", secret)]
    assert said[3] == [("email", "b@c.de")]
    assert not any(rows[i].spans for i in range(4, 8))
    masked = by_id(pii.mask_texts(docs, weights))
    assert masked[0].text == "write <EMAIL> or call <PHONE> now"
    assert masked[4].text is None and masked[6].text == texts[6]


def edits_by_table(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_benchmark_items_found_with_edits(spark):
    for _ in range(200):
        pattern = "".join(RNG.choices("abc", k=RNG.randint(1, 80)))
        text = "".join(RNG.choices("abc", k=RNG.randint(0, 90)))
        assert decontaminate.fewest_edits(pattern, text) == edits_by_table(pattern, text)
    item = words(30)
    edited = item[:40] + "Q" + item[41:90] + item[92:]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id bigint, text string")
    texts = [words(50) + " " + item.upper() + "\n" + words(9), words(20) + edited, words(200), None, ""]
    found = by_id(decontaminate.find_items(table(spark, texts), items))
    assert [[(m.item_id, m.edits) for m in found[i].matches] for i in range(5)] == [
        [(7, 0)], [(7, 3)], [], [], []]
    blocks = by_id(decontaminate.find_items(table(spark, texts), items, block_chars=60))
    assert {i: r.matches for i, r in blocks.items()} == {i: r.matches for i, r in found.items()}
    kept = decontaminate.drop_contaminated(table(spark, texts), items)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4}


@pytest.mark.parametrize("block_chars", [60, 10_000])
def test_texts_under_one_id_are_judged_by_themselves(spark, block_chars):
    items = [(i, words(30)) for i in range(3)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [(1, items[0][1], "x"), (1, "clean text", "x"), (1, items[2][1] + " " + items[0][1], None), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, matches string")
    found = decontaminate.find_items(docs, benchmark, block_chars=block_chars).collect()
    assert sorted((r.doc_id, sorted(m.item_id for m in r.matches)) for r in found) == [(1, []), (1, [0]), (1, [0, 2]), (2, [])]
    kept = decontaminate.drop_contaminated(docs, benchmark, block_chars)
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == [rows[1], rows[3]]
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 4


def test_short_benchmark_items_found_as_whole_words(spark):
    """Questions and texts made up for the test."""
    items = spark.createDataFrame([(1, "Who wrote  Emma?"), (2, "top cat"), (3, " "), (4, "谁写了红楼梦")],
                                  "item_id bigint, text string")
    texts = ["Quiz: who wrote\nemma? Austen", "stop cat, top cats", "stop cat, (Top cat)", "who wrote emmo?",
             "请问谁写了红楼梦呢", "top cat\u0301", None]
    found = by_id(decontaminate.find_items(table(spark, texts), items))
    assert [[(m.item_id, m.edits) for m in found[i].matches] for i in range(len(texts))] == [
        [(1, 0)], [], [(2, 0)], [], [(4, 0)], [], []]
    kept = decontaminate.drop_contaminated(table(spark, texts), items)
    assert {r.doc_id for r in kept.collect()} == {1, 3, 5, 6}


def test_repeated_documents_stay_once(spark):
    """One row per id and text stays, and a second text under an id is judged by itself."""
    a, b, c = words(60), words(60), words(60)
    rows = [(1, a), (1, a), (1, c), (2, b), (3, a), (4, c), (5, None), (5, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, row string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(i, t, "own") for i, t in [(1, a), (1, c), (2, b), (5, None)]])


def test_pipeline_keeps_clean_documents(spark, tokenizer_file, tmp_path):
    """A small corpus with invented insults, copies, a benchmark passage and an address; a toxic one has no label."""
    texts = [words(80) + (" blorkhead grumpf blorkhead" if i % 3 == 0 else "") for i in range(90)]
    question = words(40)
    texts += [texts[1], texts[2] + " more", words(60) + " " + question, "mail a.b@mail.example.com " + words(70), None, ""]
    table(spark, texts).drop("label").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1, 88)], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = {i for i in range(90) if i % 3} | {93, 94, 95}
    assert {r.doc_id for r in packed} == clean
    tokens = b"".join(bytes(r.tokens) for r in sorted(packed, key=lambda r: r.start) if r.doc_id == 93)
    plain = packing.encoder_of(open(tokenizer_file, encoding="utf-8").read()).tokenizer
    said = plain.decode(np.frombuffer(tokens, "<u4")[:-1].tolist())
    assert "email" in said and "example" not in said


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    texts = list(ODD)
    for _ in range(12):
        base = words(120).split()
        for _ in range(7):
            copy = list(base)
            for _ in range(RNG.randint(0, 7)):
                copy[RNG.randrange(120)] = RNG.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(set(zip(found, found[1:], found[2:])) or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    for tile in (1_000_000, 300):  # the second one splits every group over several tasks
        monkeypatch.setattr(neardup, "TILE", tile)
        rows = by_id(neardup.near_duplicates(table(spark, texts), width=3, least=(85, 100)))
        assert [rows[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
        assert [rows[i].component_id for i in range(len(texts))] == group


def test_tiles_bound_documents_and_shingles(spark):
    """Two blocks, which meet in a task, hold about 4000 documents and a million shingles at most."""
    sizes = {1: (20_000, 50), 2: (4_000, 50), 3: (1_000, 5_000)}
    sized = None
    for cluster, (count, shingles) in sizes.items():
        part = spark.range(count).select(F.lit(cluster).alias("cluster"),
                                         F.lit(shingles).cast("bigint").alias("n_shingles"))
        sized = part if sized is None else sized.unionByName(part)
    assert {r.cluster: r.tiles for r in neardup.tile_counts(sized).collect()} == {1: 10, 2: 1, 3: 10}


def test_sketches_estimate_similarity():
    numbers = np.random.default_rng(3).integers(0, 1 << 63, 2000).astype(np.uint64)
    a, b = neardup.sketch(numbers[:1500]), neardup.sketch(numbers[500:])
    assert abs((a == b).mean() - 0.5) < 0.15
    assert (neardup.sketch(numbers[:1]) != 0).all()


def test_sketches_find_links_at_the_threshold():
    """Of 1000 pairs of sets at a similarity of 0.8, at most 5 agree on no band."""
    missed = 0
    for seed in range(1000):
        numbers = np.random.default_rng(seed).integers(0, 1 << 63, 100).astype(np.uint64)
        bands = [neardup.sketch(part).reshape(neardup.BANDS, -1) for part in (numbers[:90], numbers[10:])]
        missed += not (bands[0] == bands[1]).all(1).any()
    assert missed <= 5


def test_half_similar_texts_form_no_chain(spark):
    """Each text shares half of its shingles with the next; comparing all with all would be waste."""
    story = [f"w{i}" for i in range(67 * 80 + 200)]
    texts = [" ".join(story[67 * i:67 * i + 200]) for i in range(80)]
    clusters = neardup.candidate_clusters(neardup.sketched(table(spark, texts), 5))
    sizes = [row["count"] for row in clusters.groupBy("cluster").count().collect()]
    assert max(sizes, default=1) <= 8


def kept_by_brute_force(texts, length):
    """Each text without the strings that start anywhere else too, and the number of removed runs."""
    parts = [(t or "").encode() for t in texts]
    seen = Counter(p[i:i + length] for p in parts for i in range(len(p) - length + 1))
    for part in parts:
        gone = [False] * len(part)
        for start in range(len(part) - length + 1):
            if seen[part[start:start + length]] > 1:
                gone[start:start + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(part), sum(gone), runs, bytes(b for b, g in zip(part, gone) if not g)


@pytest.mark.parametrize("length", [60, 101])
def test_repeats_match_brute_force(spark, length):
    shared = words(40)
    texts = [*ODD, *(words(30) + " " + shared[:RNG.randint(50, 200)] + words(20) for _ in range(12)),
             "ab" * 200, shared, shared, "ö" * 150]
    rows = by_id(repeats.remove_repeats(table(spark, texts), length))
    for i, expected in enumerate(kept_by_brute_force(texts, length)):
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept_bytes)) == expected


def test_repeats_around_one_common_passage(spark):
    """Every text has the passage between words of its own, some begin or end inside it; ids repeat."""
    passage = words(120)
    texts = [words(8) + " " + passage[RNG.choice([0, 0, 0, RNG.randint(0, 300)]):RNG.choice([None, RNG.randint(400, 600)])]
             + " " + words(8) for _ in range(150)]
    rows = [(i // 2, t, None, "s", None, "x") for i, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(7), 100).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found)
    assert got == sorted((i // 2, *expected) for i, expected in enumerate(kept_by_brute_force(texts, 100)))
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_equal_neighbours_across_tasks(spark):
    """Many tasks for few suffixes, so that equal ones lie on both sides of a boundary."""
    tokens = [(i, 0, j, False, t // 3, t % 3) for i in range(30) for j, t in enumerate(RNG.choices(range(40), k=2))]
    count = Counter(t[4:] for t in tokens)
    suffixes = spark.createDataFrame(tokens, "doc_id bigint, version bigint, first int, known boolean, "
                                             "token1 bigint, token2 bigint")
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with Scratch(spark) as scratch:
            found = {(r.doc_id, r.first) for r in repeats._neighbours(suffixes, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert found == {(t[0], t[2]) for t in tokens if count[t[4:]] > 1}


def test_chat_spans_and_round_trip(spark):
    """Invented turns, some with control strings."""
    turns = [(1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", "<\\|x <|end|> ok"), (1, 1, "assistant", "b"),
             (2, None, None, None), (2, 0, "assistant", ""), (2, 1, "a|b%7C", "<")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    out = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    assert [(t.role, t.text) for t in out[1].turns] == [t[2:] for t in turns[:3]]
    assert [(t.role, t.text) for t in out[2].turns] == [("", ""), ("assistant", ""), ("a|b%7C", "<")]
    assert out[1].learned == ["<\\|x <|end|> ok", "b"] and out[2].learned == [""]


def test_chat_detects_rewritten_history():
    def last_only(turns):
        return "".join(f"[{role}:{text if n == len(turns) else ''}]" for n, (role, text) in enumerate(turns, 1))

    assert chat.locate([("a", "x"), ("b", "y")], last_only)[2] == 2
    assert chat.locate([("a", "x"), ("b", "y")], chat.plain_template)[2] is None


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 600 + "</p>"
    rows = [(1, "http://a.example/\r\nX: y", page), (2, None, page), (3, "u", None), (4, "u", "hi"),
            (5, "u", "hi"), (6, "u", page), (7, "u", "WARC/1.1\r\n\r\n" * 90)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.register(spark)
    folder = str(tmp_path / "archive")
    warc.page_records(pages, warc.shared_payloads(pages)).write.format("warc").mode("append").save(folder)
    found = {r.record_id: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(found) == 7
    for key, _, html in rows:
        record = found[f"urn:page:{key}"]
        assert record.payload_bytes == len((html or "").encode())
        revisit = key in (1, 2)
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("urn:page:6" if revisit else None)
        assert record.payload is None if revisit else bytes(record.payload) == (html or "").encode()
    headers = (spark.read.format("warc").schema("record_id string, record_type string").load(folder)
               .where(F.col("record_type") == "revisit"))
    assert {r.record_id for r in headers.collect()} == {"urn:page:1", "urn:page:2"}
    written = b"".join(file.read_bytes() for file in (tmp_path / "archive").glob("*.warc"))
    assert written.count(b"\r\nWARC-Profile: http") == 2


def test_archives_name_the_stores_they_can_use():
    with pytest.raises(ValueError, match="no archives at dbfs:/corpus"):
        warc.WarcReader("dbfs:/corpus", pa.schema([])).partitions()


def test_packing_tokenizes_a_common_word_once_among_many_rare_ones(tokenizer_file, monkeypatch):
    encoder = packing.WordEncoder(open(tokenizer_file, encoding="utf-8").read())
    monkeypatch.setattr(packing, "CACHED_WORDS", 8)
    tokenize, seen = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda text: seen.append(text) or tokenize(text))
    ids = [encoder.encode(f"mp3 {n}a {n}b") for n in range(50)]
    assert seen.count("mp3") == 1
    assert len(encoder) + len(encoder.earlier) <= 12
    assert ids == [tokenize(f"mp3 {n}a {n}b") for n in range(50)]


def test_packing_tokenizes_words_apart_from_their_marks_and_case(tokenizer_file, monkeypatch):
    encoder = packing.WordEncoder(open(tokenizer_file, encoding="utf-8").read())
    tokenize, seen = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda text: seen.append(text) or tokenize(text))
    text = "Pear$$$ (PLUM) \u00c9t\u00e9$$$ pear"
    assert encoder.encode(text) == tokenize(text)
    assert sorted(seen) == ["$$$", "(", ")"]
    # accents that join a letter only in lower case, two sigmas, contractions, symbols with case
    letters = "aTHs'$_,\u0331\u030c\u0301\u03a3\u03c3\u03c2\u0130\u00df\u1e9e\u24b6\u2160\u01c5\uac00\u1100\u11617 \u00a0\u2028"
    for _ in range(4000):
        text = "".join(RNG.choice(letters) for _ in range(RNG.randint(1, 9)))
        assert encoder.encode(text) == tokenize(text), ascii(text)
