"""Language identification with Bloom filters that answer for all languages at once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.texts import LOWER, mix, runs, totals

WIDTH = 4  # bytes of an n-gram
UNKNOWN = "und"


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams of letters and single blanks, and for each text its first n-gram.

    Other ASCII characters become blanks, so digits, punctuation and symbols
    say nothing about a language; n-grams with two blanks are left out.
    """
    small = LOWER[data]
    small = np.where((small >= 128) | ((small >= 97) & (small <= 122)), small, 32).astype(np.uint64)
    n = max(len(data) - WIDTH + 1, 0)
    keys = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        keys = (keys << np.uint64(8)) | small[i : i + n]
    blank = np.r_[0, np.cumsum(small == 32)]
    keep = blank[WIDTH:] - blank[:-WIDTH] < 2 if n else np.zeros(0, bool)
    inner = offsets[1:-1]  # no n-gram runs from one text into the next
    for i in range(1, WIDTH):
        at = inner - i
        keep[at[(at >= 0) & (at < n)]] = False
    return keys[keep], np.searchsorted(np.flatnonzero(keep), offsets)


class BitSlicedFilter:
    """A Bloom filter for each language, stored slot by slot.

    A slot holds one bit per language, in as many 64-bit words as that takes.  The AND of an n-gram's slots is the set
    of all languages that contain it, found with as many reads as one filter
    takes.
    """

    def __init__(self, languages: list[str], bits: int = 20, hashes: int = 2):
        self.languages, self.bits, self.hashes = languages, bits, hashes
        self.slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)

    @staticmethod
    def bits_for(grams: int, false_positives: float, hashes: int = 2) -> int:
        """Bits of a slot's number, so that a filter with ``grams`` n-grams has at most so many false positives."""
        slots = -hashes * grams / math.log(1 - false_positives ** (1 / hashes))
        return max(10, math.ceil(math.log2(slots + 1)))

    def _places(self, keys: np.ndarray) -> list[np.ndarray]:
        h = mix(keys)
        return [((h >> np.uint64(i * self.bits)) & np.uint64((1 << self.bits) - 1)).astype(np.int64) for i in range(self.hashes)]

    def add(self, language: int, keys: np.ndarray) -> None:
        for at in self._places(keys):
            self.slots[language // 64, at] |= np.uint64(1 << language % 64)

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """The languages of each n-gram, one row for every 64 languages."""
        first, *rest = self._places(keys)
        out = self.slots[:, first]
        for at in rest:
            out &= self.slots[:, at]
        return out

    def false_positives(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that its filter claims to hold."""
        return np.array([((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** self.hashes for i in range(len(self.languages))])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 4000, false_positives: float = 0.01, most_languages: int = 1024) -> BitSlicedFilter:
    """Fill the filters with the n-grams that are typical of each language.

    ``texts_per_language`` bounds the sample of labelled rows: about so many of
    each language, chosen by a hash of their id.  Every typical n-gram of the sample
    goes into its language's filter, and the filters are large enough for the
    language with most of them to have at most ``false_positives``.  More than
    ``most_languages`` different labels are an error, since a column with that
    many hardly holds languages.
    An n-gram is typical if its share of the language's n-grams is
    at least twice its mean share over all languages.  Rows without a text or a
    language are not used.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages + 1).collect()}
    languages = list(sizes)  # the commonest first
    if not languages:
        return BitSlicedFilter([])
    if len(languages) > most_languages:
        raise ValueError(f"column {lang_col} holds more than {most_languages} different labels")
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in runs(batch.column(0)):
                keys, first = _grams(data, offsets)
                of = np.repeat(langs[row : row + len(offsets) - 1], np.diff(first))
                for lang in set(langs[row : row + len(offsets) - 1]):
                    own = keys[of == lang]
                    held.setdefault(lang, []).append(totals(own, np.ones(len(own), np.int64)))
        for lang, parts in held.items():
            keys, counts = totals(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    grams = chosen.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sums = grams.groupBy("lang").agg(F.sum("n").alias("all"))
    rates = grams.join(sums, "lang").withColumn("rate", F.col("n") / F.col("all"))
    mean = rates.groupBy("gram").agg((F.sum("rate") / len(languages)).alias("mean"))
    typical = rates.join(mean, "gram").where((F.col("rate") >= 2 * F.col("mean")) | F.lit(len(languages) == 1))
    found = typical.select("lang", "gram").toArrow()
    grams = found.column("gram").to_numpy().view(np.uint64)
    number = pa.compute.index_in(found.column("lang"), pa.array(languages)).to_numpy()
    model = BitSlicedFilter(languages, BitSlicedFilter.bits_for(int(np.bincount(number, minlength=1).max()), false_positives))
    for i in range(len(languages)):
        model.add(i, grams[number == i])
    return model


def identify(docs: DataFrame, model: BitSlicedFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row, from its whole text alone.

    The languages of all n-grams of a text are counted bit by bit; each count is
    corrected for the false positives that its filter gives, and the largest
    wins (ties: the language with more labelled texts).  ``score`` is its share of all
    corrected counts.  A text that is null or has no letter gets ``und`` and
    score 0; a text with letters, but no known n-gram, gets the language
    with most labelled texts and score 0.  Rows with null or repeated ids get a row each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # grows with the distinct n-grams of the labelled sample, not with the corpus

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        wrong = model.false_positives()[:, None]
        names = np.array(model.languages or [UNKNOWN], object)
        for batch in batches:
            for row, data, offsets in runs(batch.column(1)):
                keys, first = _grams(data, offsets)
                masks, n = model.masks(keys), np.diff(first)
                hits = np.empty((len(names), len(n)))
                for i in range(len(names)):
                    sums = np.r_[0, np.cumsum((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)]
                    hits[i] = sums[first[1:]] - sums[first[:-1]]
                if model.languages:
                    hits = np.maximum((hits - wrong * n) / (1 - wrong), 0)
                best, all_hits = hits.argmax(0), hits.sum(0)
                letters = np.r_[0, np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))]
                lettered = letters[offsets[1:]] > letters[offsets[:-1]]
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
                score = np.where(lettered & (all_hits > 0), hits[best, np.arange(len(n))] / np.maximum(all_hits, 1e-9), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(n)), pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()), pa.array(score)], [id_col, "lang_pred", "score"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
