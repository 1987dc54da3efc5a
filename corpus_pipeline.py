"""From raw documents to a tokenised training mix, in five stages.

Each stage takes the session, the documents that the stage before has kept, and
the data folder (for tables beside the documents).  :func:`run` writes each
stage's result to shared storage and reads it back, so that a lost executor never
costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, lines, mixing, near, rules
from stratus.session import saved
from stratus.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the certified quality rules reject."""
    labels = read_table(spark, sf_dir, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    return rules.good_documents(docs, labels)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of a text that stand in an earlier document; drop documents of which nothing is left."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    left = lines.without_repeated_runs(docs).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", length) if length is not None else left


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near.near_groups(docs, width=5, percent=80).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document can appear twice."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs), share=1.5, most_passes=2)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix (little-endian unsigned 32-bit integers)."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, path).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
