"""From raw documents to a tokenized training corpus, in five stages.

Every stage takes the documents that the one before kept and returns them with the same columns;
the last returns token ids. Stages are written to the shared work folder and read again, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm import bpe, language, mixing, near_duplicates, passages
from homescope.llm.keys import with_row_keys
from homescope.session import new_work_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter. Languages are learned
    from the labels in ``lang``; documents without a label get the one found."""
    found = docs.withColumn("found", language.identify(F.col("text"), language.language_vectors(docs)))
    kept = found.where((F.col("found.lang") != "und") | (F.regexp_count("text", F.lit(r"\p{L}")) > 0))
    return kept.withColumn("lang", F.coalesce("lang", "found.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id. Documents
    that share an id or have none are judged by their texts like all others."""
    keyed = with_row_keys(docs, "row_key")
    kept = near_duplicates.near_duplicate_groups(keyed, id_col="row_key").where("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents with nothing left."""
    cleaned = passages.drop_passages(docs).where((F.col("removed_words") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    keyed = with_row_keys(docs, "row_key")
    copies = mixing.mix(keyed, id_col="row_key").where("copies > 0").select("row_key", "copies")
    return keyed.join(copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``ids`` and ``n_tokens`` of every document. The tokenizer file
    is looked for in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE)
    return bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer).drop("text")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus/{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
