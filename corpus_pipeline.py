"""Clean a corpus for language-model training and pack it into sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the cluster's shared folder and reads it again for the
next, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import decontaminate, neardup, packing, pii, toxicity
from reachlens.llm.common import free_name
from reachlens.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the labels scores below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon = toxicity.learn_lexicon(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity.drop_toxic(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles.

    Rows that repeat a ``doc_id`` and its text are one document, of which one
    row stays.  Different texts under one ``doc_id`` are compared like any others.
    """
    row = free_name(docs, "row")
    if docs.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        keyed = docs.withColumn(row, F.col("doc_id"))
    else:
        # numbered in order, so that the smallest doc_id of a group stays
        once = docs.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", "text")
        keyed = written(once.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = neardup.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return keyed.join(dropped, row, "left_anti").drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and the text's length brought up to date."""
    masked = pii.mask_texts(docs, pii.train_classifier(pii.count_votes(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenized documents in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
