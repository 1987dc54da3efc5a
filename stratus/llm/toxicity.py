"""Toxicity scores, learned from a few labels and many weak voters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.texts import mix, runs, span_hashes, totals, word_spans
from stratus.session import saved

# Bytes as letters: capitals as small ones, everything else in ASCII as a blank; letters beyond ASCII stay.
_CODES = np.arange(256)
_SMALL = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES)
LETTERS = np.where((_SMALL >= 97) & (_SMALL <= 122) | (_CODES >= 128), _SMALL, 32).astype(np.uint8)
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes of a word's beginning; a longer word counts for each
KIND = np.uint64(7)  # the lowest bits of a term say whether it is a word (0) or which beginning
LEXICONS = 4  # toxic words are dealt to so many lists, each a voter of its own
MANY = 3  # matches from which a voter gives its second vote
LOUD = (0.3, 0.1)  # capitals per letter and exclamation marks per word of a shouted text
VOTERS = 2 * (LEXICONS + len(BEGINNINGS)) - LEXICONS + len(LOUD)


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, int, list[bool]]]:
    """(terms, number of words, whether each measure calls it loud) of each text; terms are hashed words and their beginnings."""
    for _, data, offsets in runs(column):
        letters = LETTERS[data]
        starts, ends, first = word_spans(letters, offsets)
        terms, owners = [], []
        for kind, length in enumerate((0, *BEGINNINGS)):
            words = np.flatnonzero(ends - starts > length)
            hashes = span_hashes(letters, starts[words], starts[words] + length if length else ends)
            terms.append(mix(hashes + np.uint64(kind)) & ~KIND | np.uint64(kind))
            owners.append(np.searchsorted(first, words, "right") - 1)
        order = np.argsort(np.concatenate(owners), kind="stable")
        terms, cuts = np.concatenate(terms)[order], np.searchsorted(np.concatenate(owners)[order], np.arange(len(offsets)))
        capitals, marks, size = (np.r_[0, np.cumsum(x)][offsets] for x in ((data >= 65) & (data <= 90), data == 33, letters != 32))
        n = np.diff(first)
        loud = np.stack([np.diff(capitals) > LOUD[0] * np.maximum(np.diff(size), 20), np.diff(marks) > LOUD[1] * np.maximum(n, 10)], 1)
        for i in range(len(n)):
            yield terms[cuts[i] : cuts[i + 1]], int(n[i]), loud[i].tolist()


def _texts_with(texts: DataFrame, known: np.ndarray | None = None, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Terms, sorted, and how many of the texts have each; rarer ones than ``least`` and, if given, all but ``known`` are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.unique(terms) for terms, *_ in _terms(batch.column(0))]
            terms = np.concatenate(each) if each else np.zeros(0, np.uint64)
            terms, n = totals(terms, np.ones(len(terms), np.int64))
            keep = np.isin(terms, known) if known is not None else slice(None)
            yield pa.RecordBatch.from_arrays([pa.array(terms[keep].view(np.int64)), pa.array(n[keep])], ["term", "n"])

    counted = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas()
    return totals(counted["term"].to_numpy(np.int64).view(np.uint64), counted["n"].to_numpy(np.int64))


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio for a term being in ``toxic`` and ``clean`` texts at different rates; 0 if it is no commoner in toxic ones."""
    a, b, na, nb = toxic.astype(float), clean.astype(float), max(n_toxic, 1), max(n_clean, 1)
    part = lambda k, n, p: k * np.log(np.maximum(p, 1e-12)) + (n - k) * np.log(np.maximum(1 - p, 1e-12))
    both = (a + b) / (na + nb)
    ratio = 2 * (part(a, na, a / na) + part(b, nb, b / nb) - part(a, na, both) - part(b, nb, both))
    return np.where(a / na > 2 * b / nb, ratio, 0)


def _tree(tables: np.ndarray) -> list[int]:
    """For each voter the one it depends on most (-1 for the first), so that the dependences form the strongest tree.

    ``tables`` holds, by class, the joint counts of every two voters' votes.
    """
    joint = tables / tables.sum((-2, -1), keepdims=True)
    apart = joint.sum(-1, keepdims=True) * joint.sum(-2, keepdims=True)
    share = tables[:, 0, 0].sum((-2, -1)) / tables[:, 0, 0].sum()
    tie = np.einsum("c,cij->ij", share, (joint * np.log(joint / apart)).sum((-2, -1)))
    parent, best = [-1] * len(tie), {i: (tie[0, i], 0) for i in range(1, len(tie))}
    while best:
        new = max(best, key=best.get)
        parent[new] = best.pop(new)[1]
        best = {i: max(old, (tie[new, i], new)) for i, old in best.items()}
    return parent


def posteriors(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, trust: float = 0.98, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each pattern of votes and label, by expectation-maximisation.

    ``votes`` is 0 or 1 for each pattern and voter; ``labels`` is 1, 0, or -1 if not
    known, and right with probability ``trust``.  How often each voter votes in
    either class is estimated given the vote of the voter that it agrees with
    most, so that voters who repeat each other aren't counted twice.
    """
    sure = np.where(labels < 0, 0.0, np.where(labels == 1, 1, -1) * np.log(trust / (1 - trust)))
    toxic, known = 1 / (1 + np.exp(-sure)), labels >= 0
    both = np.stack([1 - votes, votes], 2).astype(float)
    for step in range(rounds):
        weight = np.stack([1 - toxic, toxic]) * (counts * known if step == 0 else counts)
        tables = np.einsum("cp,pia,pjb->cijab", weight, both, both, optimize=True) + 0.5
        parent = _tree(tables)
        log = np.log(weight.sum(1) + 1)[:, None] + np.zeros((2, len(votes)))
        for i, up in enumerate(parent):
            table = tables[:, i, i].diagonal(axis1=1, axis2=2) if up < 0 else tables[:, up, i]
            rate = np.log(table / table.sum(-1, keepdims=True))
            log += rate[:, votes[:, i]] if up < 0 else rate[:, votes[:, up], votes[:, i]]
        new = 1 / (1 + np.exp(-np.clip(log[1] - log[0] + sure, -50, 50)))
        if np.abs(new - toxic).max() < 1e-4:
            return new
        toxic = new
    return toxic


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", class_texts: int = 20_000, least_evidence: float = 10, voter_evidence: float = 30) -> DataFrame:
    """(id, score, predicted) of every document; ``labels`` (id, toxic) marks some as toxic or not.

    Terms, that is words and beginnings of words, that toxic texts have much more
    often than others make up the lexicons and patterns of the voters; they are
    found in about ``class_texts`` labelled texts of each class, chosen by a hash of
    their id.  Every document is then read whole.  The counts of all vote patterns in
    the corpus tell a generative model how far each voter can be trusted and which
    voters repeat each other, and so how likely a text with such votes is toxic.
    These probabilities train a logistic regression on the terms of the labelled
    texts, which scores every document.

    ``score`` is between 0 and 1; ``predicted`` is 1 from 0.5 on.  A text that is null,
    empty or without letters is scored like any text without a toxic term.  Null
    labels and labels of a null id are left out; an id with several counts as toxic if
    one says so.  Without labelled texts of both classes nothing can be learned, and every
    score is 0.  Rows with null or repeated ids get a row each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    labels = labels.toDF("id", "toxic").where("id is not null and toxic is not null").groupBy("id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    given = {0: 1, 1: 1} | dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, min(1.0, class_texts / given[1])).otherwise(min(1.0, class_texts / given[0]))
    chosen = labels.where(F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1_000_000)) < share * 1_000_000)
    sample = saved(docs.join(F.broadcast(chosen), "id"), "labelled")  # chosen ids are bounded by class_texts

    n = dict(sample.groupBy("toxic").count().collect())
    if len(n) < 2:
        return docs.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    terms, toxic = _texts_with(sample.where("toxic = 1"), least=3)
    also, seen = _texts_with(sample.where("toxic = 0"), known=terms)
    clean = np.zeros(len(terms), np.int64)
    clean[np.searchsorted(terms, also)] = seen
    proof = evidence(toxic, clean, n[1], n[0])
    lexicon = spark.sparkContext.broadcast((terms[proof >= least_evidence], proof[proof >= least_evidence] >= voter_evidence))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, voting = lexicon.value
        voter = np.where(known & KIND, LEXICONS - 1 + (known & KIND).astype(np.int64), (known >> np.uint64(20)).astype(np.int64) % LEXICONS)
        for batch in batches:
            votes, features = [], []
            for found, words, loud in _terms(batch.column(1)):
                found = found[np.isin(found, known)]
                at, times = np.unique(np.searchsorted(known, found), return_counts=True)
                hits = np.bincount(voter[at], times * voting[at], LEXICONS + len(BEGINNINGS))
                votes.append(sum(1 << i for i, vote in enumerate([*(hits > 0), *(hits[LEXICONS:] >= MANY), *loud]) if vote))
                length, total = int(words).bit_length(), int(hits.sum()).bit_length()
                features.append([*(2 * at), *(2 * at[times >= MANY] + 1), -1 - length, -100 - total])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.int32()), pa.array(features, pa.list_(pa.int32()))], ["id", "votes", "terms"])

    described = saved(docs.mapInArrow(read, f"id {kind}, votes int, terms array<int>"), "votes")
    patterns = described.join(labels, "id", "left").groupBy("votes", F.coalesce("toxic", F.lit(-1)).alias("toxic")).count().toPandas()  # 3 * 2 ** VOTERS at most
    bits = patterns["votes"].to_numpy()[:, None] >> np.arange(VOTERS) & 1
    patterns["p"] = posteriors(bits, patterns["toxic"].to_numpy(), patterns["count"].to_numpy())
    believed = spark.createDataFrame(pd.DataFrame(patterns[["votes", "toxic", "p"]]), "votes int, toxic int, p double")

    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True)
    learned = described.join(F.broadcast(chosen), "id").join(F.broadcast(believed), ["votes", "toxic"])
    either = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("part")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("part"))))
    learned = learned.select("terms", (1 / share).alias("texts"), either.alias("e")).select("terms", "e.label", (F.col("e.part") * F.col("texts")).alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=60).fit(hashing.transform(saved(learned, "believed")))
    score = vector_to_array("probability")[1]
    return model.transform(hashing.transform(described)).select(F.col("id").alias(id_col), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
