"""The operators over the ``documents`` table of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, context_tree, exact, language, lines, mixing, near, rules, substrings, toxicity, weak_labels
from stratus.sources.tables import read_table


def _remainder(divisor: int) -> F.Column:
    """crc32 of the document's id as text, modulo ``divisor``: a fold that any engine can compute."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the word-level byte-pair encoding of every document, and of its decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(_remainder(4) != 2))
    return language.identify(documents, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under models of four fifths of the documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = context_tree.score_documents(documents, documents.where(_remainder(5) != 1))
    return scores.select("doc_id", (_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near.near_groups(documents, width=3, percent=90)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies (A-Z in either case) stays, and how many there are."""
    return exact.exact_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus, sources weighing 5, 2, 1 in turn."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.mix(documents, mixing.cyclic_weights(documents), share=1.5, most_passes=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def _quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return rules.quality_verdicts(documents, _quality_labels(spark, data_dir))


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in an earlier place, and how many lines went."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_runs(documents, count_as="n_removed")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document from a classifier trained without labels."""
    return weak_labels.quality_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in an earlier one in runs of 50 or more, and a digest of the others."""
    cut = substrings.without_earlier_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document; a fifth of the labels is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder(5) != 0).select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(documents, labels)
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")
