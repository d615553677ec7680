"""The package's operators applied to the tables of a corpus folder.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``, reads whole tables and returns one result.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import (
    chat, codes, curriculum, decontaminate, language, neardup, packing, pii, quality, repeats,
    toxicity, warc,
)
from reachlens.llm.common import fold_of
from reachlens.session import shared_dir, written


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth of the labels."""
    docs = _table(spark, root, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    labels = (_table(spark, root, "labels").where(~held_out)
              .select("doc_id", F.col("toxic").alias("label")))
    lexicon = toxicity.learn_lexicon(docs, labels)
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with checksums of their ids."""
    pieces = packing.pack(_table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text figures of every document and whether it is worth keeping."""
    judged = quality.judge_quality(_table(spark, root, "documents"))
    failed = ((F.col("n_words") < 50)
              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = _table(spark, root, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    samples = language.sample_texts(docs.where(~held_out))
    return language.identify_language(docs, samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in every document; a document with any is contaminated."""
    found = decontaminate.find_items(_table(spark, root, "documents"),
                                     _table(spark, root, "benchmark"))
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"),
                        F.transform("matches", lambda m: m["item_id"]).alias("item_ids"), "matches")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: exact spans counted and hashed, all spans listed."""
    docs = _table(spark, root, "documents")
    found = pii.label_spans(docs, pii.train_classifier(pii.count_votes(docs)))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in pii.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed("exact"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return neardup.near_duplicates(_table(spark, root, "documents"), width=3, least=(85, 100))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    left = repeats.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, read them back and describe each record.

    Length and digest of a response are taken from the payload that was read.
    """
    warc.register(spark)
    pages = _table(spark, root, "pages")
    folder = os.path.join(shared_dir(spark), "archives", uuid.uuid4().hex)
    records = warc.page_records(pages, written(warc.shared_payloads(pages), "shared_payloads"))
    records.write.format("warc").mode("append").save(folder)
    page = lambda column: F.substring_index(column, ":", -1).cast("bigint")
    found = spark.read.format("warc").load(folder)
    return found.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the output."""
    read = chat.read_conversations(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector as 16 codebook numbers, with its error and that of its label."""
    coded, books = codes.compress(_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # stored, so that Spark knows its size before it joins a label that most vectors share
    per_label = written(coded.groupBy(F.col("label").alias("same_label")).agg(
        F.sum("error").alias("label_error")), "label_errors")
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


#: Large sources come early, small ones late.
SHARES = (curriculum.Share(5, (3.0, 2.0, 1.0)), curriculum.Share(2), curriculum.Share(1, (1.0, 4.0)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, in training order."""
    return curriculum.mix_sources(_table(spark, root, "documents"), SHARES, repeats=3)
