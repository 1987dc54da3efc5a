"""A quality classifier trained without labels, from heuristics that disagree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.texts import LOWER, mix, runs, shingles, span_hashes, word_spans

# Each heuristic votes bad above the first number and good below the second; in between it abstains.
HEURISTICS = {
    "symbols per word": (0.3, 0.02),
    "exclamation marks per word": (0.3, 0.05),
    "capitals per letter": (0.5, 0.2),
    "share of repeated 3-word windows": (0.3, 0.05),
    "line breaks and bars per word": (0.3, 0.06),
    "share of repeated 5-word windows": (0.2, 0.03),
    "share of ASCII characters other than letters and blanks": (0.2, 0.08),
}
BAD, NONE, GOOD = 0, 1, 2
SLOTS = 1 << 14


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_KINDS = [_table("#*$%&|<>"), _table("!"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("abcdefghijklmnopqrstuvwxyz"), _table("\n|"), _table("".join(c for c in map(chr, range(33, 127)) if not c.isalpha()))]


def _describe(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(vote of each heuristic, slots, weights) for each text; slots are hashed 3-byte pieces with their share."""
    for _, data, offsets in runs(column):
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(LOWER[data], starts, ends)
        sums = [np.r_[0, np.cumsum(k[data])] for k in _KINDS]
        symbols, marks, capitals, small, breaks, others = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
        again = lambda words, width: 1 - min(len(shingles(words, width)) / max(len(words) - width + 1, 1), 1)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            n = max(int(b - a), 1)
            words, size = hashes[a:b], max(int(offsets[i + 1] - offsets[i]), 1)
            scores = (symbols[i] / n, marks[i] / n, capitals[i] / max(capitals[i] + small[i], 1), again(words, 3), breaks[i] / n, again(words, 5), others[i] / size)
            votes = np.array([BAD if s > high else GOOD if s < low else NONE for s, (high, low) in zip(scores, HEURISTICS.values(), strict=True)])
            text = data[offsets[i] : offsets[i + 1]].astype(np.uint64)
            pieces = text[:-2] << np.uint64(16) | text[1:-1] << np.uint64(8) | text[2:] if len(text) > 2 else np.zeros(0, np.uint64)
            counts = np.bincount((mix(pieces) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
            slots = np.flatnonzero(counts)
            weights = np.sqrt(counts[slots] / max(len(pieces), 1))  # a vector of length one
            yield votes, slots, weights


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of being good for each pattern of votes, by expectation-maximisation.

    Heuristics are taken to vote independently, given what a text is.  Each one's
    accuracy, how often it votes for what in good and in bad texts, and the share
    of good texts are estimated together, beginning with the majority's view.
    """
    good = np.clip(0.5 + 0.45 * np.sign((patterns - 1).sum(1)), 0.05, 0.95)
    good[(patterns == BAD).any(1)] = 0.1  # heuristics look for faults; a fault found says more than many not found
    for _ in range(rounds):
        log = []
        for share in (1 - good, good):
            weight = share * counts
            rates = np.stack([np.bincount(p, weight, 3) + 0.5 for p in patterns.T])
            rates /= rates.sum(1, keepdims=True)
            log.append(np.log(weight.sum() + 1) + sum(np.log(r[p]) for r, p in zip(rates, patterns.T, strict=True)))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_texts: int = 6000, epochs: int = 4) -> DataFrame:
    """(id, quality_score, kept) of every document.

    Overlapping heuristics vote on every text.  Expectation-maximisation over the
    counts of all vote patterns in the corpus tells how far each can be trusted,
    and gives every pattern a probability of being good.  These probabilities, not
    the votes, train a linear scorer on hashed 3-byte pieces, with a sample of
    about ``train_texts`` documents chosen by a hash of their id.  The scorer then
    reads every whole text; ``quality_score`` is between 0 and 1, and ``kept`` means
    0.5 or more.

    A text that is null, empty or without words scores 0.  Rows with null or
    repeated ids get a row each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    powers = 3 ** np.arange(len(HEURISTICS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pattern, n = np.unique([int(v @ powers) for v, _, _ in _describe(batch.column(0))], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern.astype(np.int64)), pa.array(n)], ["pattern", "n"])

    counted = docs.select("text").mapInArrow(vote, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    codes = np.array([r["pattern"] for r in counted], np.int64)  # at most 3 ** 7 patterns
    good = posteriors(codes[:, None] // powers % 3, np.array([r["n"] for r in counted], float)) if len(codes) else np.zeros(0)

    def learn(_: tuple, table: pa.Table) -> pa.Table:
        texts = table.sort_by("id").column("text").combine_chunks()
        seen = [(good[np.searchsorted(codes, int(v @ powers))], slots, w) for v, slots, w in _describe(texts) if len(slots)]
        weights, bias, order = np.zeros(SLOTS), 0.0, np.random.default_rng(0)
        for epoch in range(epochs):
            for i in order.permutation(len(seen)):
                target, slots, w = seen[i]
                step = 4.0 / (1 + epoch) * (target - 1 / (1 + np.exp(-np.clip(weights[slots] @ w + bias, -30, 30))))
                weights[slots] += step * w
                bias += 0.05 * step
        return pa.table({"weights": [np.r_[weights, bias].tolist()]})

    share = min(1.0, train_texts / max(sum(r["n"] for r in counted), 1))
    sample = docs.where(F.pmod(F.xxhash64("id", F.lit("quality sample")), F.lit(1_000_000)) < share * 1_000_000)
    model = sample.groupBy(F.lit(0).alias("all")).applyInArrow(learn, "weights array<double>").first()
    shared = spark.sparkContext.broadcast(np.array(model["weights"]) if model else np.zeros(SLOTS + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value[:-1], shared.value[-1]
        for batch in batches:
            scores = np.array([1 / (1 + np.exp(-np.clip(weights[slots] @ w + bias, -30, 30))) if len(slots) else 0.0 for _, slots, w in _describe(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(scores >= 0.5, pa.bool_())], ["id", "quality_score", "kept"])

    return docs.mapInArrow(score, f"id {kind}, quality_score double, kept boolean").withColumnRenamed("id", id_col)
