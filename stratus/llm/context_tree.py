"""Language-model scores by context-tree weighting over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.texts import LOWER, Lookup, mix, runs, span_hashes, totals, word_spans
from stratus.session import saved

DEPTH = 5  # bytes of the longest context
BRANCH = 3  # contexts that end in the same so many bytes are weighed together; the tree above them is small for any corpus
_BLOCKS = "kind string, bucket int, keys binary, counts binary"
_LOG2 = np.log(2.0)
_PART_BYTES = 32 << 20  # contexts that one task looks up at once; a branch asked for more often is sent to several


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by 8; exact to about 1e-12 for x > 0."""
    small = np.ones_like(x)
    for i in range(8):
        small = small * (x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(small)


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(context, byte) as one number for every byte and an end mark (0) of each text, and where each text begins.

    The context is the DEPTH bytes before, older ones higher; before its first
    byte a text has zeros.
    """
    n = len(offsets) - 1
    begins = offsets + np.arange(n + 1) * (DEPTH + 1)  # each text after DEPTH zeros, with its end mark
    padded = np.zeros(int(begins[-1]) + DEPTH, np.uint64)
    padded[np.arange(len(data)) + np.repeat(np.arange(n) * (DEPTH + 1) + DEPTH, np.diff(offsets))] = LOWER[data]
    keys = np.zeros(int(begins[-1]), np.uint64)
    for i in range(DEPTH + 1):
        keys = (keys << np.uint64(8)) | padded[i : i + len(keys)]
    keep = np.ones(len(keys), bool)
    for i in range(DEPTH):
        keep[begins[1:] - 1 - i] = False  # contexts that reach over the end mark
    return keys[keep], offsets + np.arange(n + 1)


def _low(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys & np.uint64((1 << bits) - 1)


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys differs from the one before."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return first


def _levels(keys: np.ndarray, counts: np.ndarray, low: int, high: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(context, byte) with counts for contexts of ``low`` to ``high`` bytes; the sorted ``keys`` are those of the longest."""
    levels = [(keys, counts)]
    for d in range(high - 1, low - 1, -1):
        levels.append(totals(_low(levels[-1][0], 8 * (d + 1)), levels[-1][1]))
    return levels[::-1]


def _weigh(levels: list[tuple[np.ndarray, np.ndarray]], low: int, bit: int, below: tuple[np.ndarray, np.ndarray] | None) -> tuple[list[tuple], tuple[np.ndarray, np.ndarray]]:
    """The nodes of decision number ``bit`` at each level, and the weighted log probabilities at the lowest.

    ``below`` has the log probabilities of the contexts longer than all of ``levels``.
    """
    nodes = []
    for d in range(low + len(levels) - 1, low - 1, -1):
        keys, counts = levels[d - low]
        node = keys >> np.uint64(8 - bit)  # the context and the decisions before this one
        first = _firsts(node)
        names, of = node[first], np.cumsum(first) - 1
        one = ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
        n = np.stack([np.bincount(of, counts * ~one, len(names)), np.bincount(of, counts * one, len(names))])
        own = _kt(*n)
        if below is None:
            weighted, deeper = own, np.zeros(len(names))
        else:
            children = np.bincount(np.searchsorted(names, _low(below[0], 8 * d + bit)), below[1], len(names))
            weighted = np.logaddexp(own, children) - _LOG2
            deeper = np.exp(children - _LOG2 - weighted)
        nodes.append((names, of, one, n, deeper))
        below = names, weighted
    return nodes[::-1], below


def _branch_weights(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the contexts of BRANCH and more bytes tell those one byte shorter: a log probability for each of their nodes.

    A node is named by a one, its context and the decisions before it.
    """
    levels, names, logs = _levels(keys, counts, BRANCH, DEPTH), [], []
    for bit in range(8):
        at, log = _weigh(levels, BRANCH, bit, None)[1]
        bits = 8 * (BRANCH - 1) + bit
        names.append(_low(at, bits) | np.uint64(1 << bits))
        logs.append(log)
    return totals(np.concatenate(names), np.concatenate(logs))


class ContextTree:
    """Probabilities of the next byte, mixed over the contexts of every length up to DEPTH.

    A byte is eight binary decisions.  Each decision has a tree of contexts; a
    node's weight is the posterior probability that its longer contexts predict
    better than its own Krichevsky-Trofimov estimate.  ``tables[d]`` holds the
    log10 probability of each byte seen after a context of d bytes, for use where
    no longer context was seen with it; ``rest[d]`` passes the probability that a
    context leaves to unseen bytes on to the context one byte shorter, so that the
    probabilities of all bytes add up to one after any context.

    A tree can be built in parts: :meth:`top` from the weights of all branches,
    then each branch below it, from its own contexts only.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, high: int = DEPTH, above: ContextTree | None = None, below: list[tuple[np.ndarray, np.ndarray]] | None = None):
        self.tables: list[Lookup] = list(above.tables) if above else []
        self.rest: list[Lookup] = list(above.rest) if above else []
        low = len(self.tables)
        levels = _levels(keys, counts, low, high)
        logs = [np.zeros(len(k)) for k, _ in levels]
        self.ends = [self._decide(levels, logs, low, bit, above.ends[bit] if above else None, below[bit] if below else None) for bit in range(8)]
        for d, ((keys, counts), log) in enumerate(zip(levels, logs, strict=True), low):
            context = keys >> np.uint64(8)
            first = np.flatnonzero(_firsts(context))
            shorter = self._score(_low(keys, 8 * d), d - 1) * np.log(10) if d else np.full(len(keys), -np.log(257.0))
            left = 1 - np.add.reduceat(np.exp(log), first) if len(first) else np.zeros(0)
            below_left = 1 - np.add.reduceat(np.exp(shorter), first) if len(first) else np.zeros(0)
            rest = np.log10(np.maximum(left, 1e-12)) - np.log10(np.maximum(below_left, 1e-12))
            self.tables.append(Lookup(keys, (log / np.log(10)).astype(np.float32), counts))
            self.rest.append(Lookup(context[first], rest.astype(np.float32), left))

    @classmethod
    def top(cls, keys: np.ndarray, counts: np.ndarray, names: np.ndarray, logs: np.ndarray) -> ContextTree:
        """The contexts shorter than BRANCH bytes, with the sums of what :func:`_branch_weights` gives for all others."""
        marks = np.uint64(1) << np.arange(8 * (BRANCH - 1), 8 * BRANCH + 1, dtype=np.uint64)
        edges = np.searchsorted(names, marks)
        return cls(keys, counts, BRANCH - 1, below=[(names[i:j] - mark, logs[i:j]) for i, j, mark in zip(edges[:-1], edges[1:], marks[:-1], strict=True)])

    @staticmethod
    def _decide(levels: list[tuple[np.ndarray, np.ndarray]], logs: list[np.ndarray], low: int, bit: int, above: tuple | None, below: tuple | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add to ``logs`` what decision number ``bit`` of each byte costs.

        ``above`` and the result are the nodes on the level over the first and on the
        last one, each with the estimate for a one and the product of weights on its way.
        """
        names, guess, mixed = above or (None, None, None)
        for d, (own_names, of, one, n, deeper) in enumerate(_weigh(levels, low, bit, below)[0], low):
            own = (n[1] + 0.5) / (n.sum(0) + 1)
            if d:
                up = np.searchsorted(names, _low(own_names, 8 * (d - 1) + bit))
                guess, mixed = guess[up], mixed[up]
            else:
                guess, mixed = np.zeros(len(own_names)), np.ones(len(own_names))
            p = guess + mixed * own  # nothing longer: this node's own estimate gets all the weight left
            logs[d - low] += np.log(np.where(one, p[of], 1 - p[of]))
            names, guess, mixed = own_names, guess + mixed * (1 - deeper) * own, mixed * deeper
        return names, guess, mixed

    def _score(self, keys: np.ndarray, depth: int) -> np.ndarray:
        out, rest = np.zeros(len(keys)), np.arange(len(keys))
        for d in range(depth, -1, -1):
            log, found = self.tables[d].get(keys)
            out[rest] += log
            if found.all():
                return out
            rest, keys = rest[~found], keys[~found]
            out[rest] += self.rest[d].get(keys >> np.uint64(8))[0]
            keys = keys & np.uint64((1 << 8 * d) - 1)
        out[rest] -= np.log10(257.0)
        return out

    def score(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each byte after its context."""
        return self._score(keys, DEPTH)


def _buckets(kind: str, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each word, or of each context: those that end in the same BRANCH bytes stay together."""
    return (mix(keys if kind == "word" else _low(keys >> np.uint64(8), 8 * BRANCH)) % np.uint64(buckets)).astype(np.int64)


def corpus_counts(docs: DataFrame, buckets: int, text_col: str = "text") -> DataFrame:
    """Counts of all words and of all bytes with their contexts, over every whole text.

    A task adds up what it has read before anything is shuffled, so a word that
    is everywhere travels once per task.  Returns packed rows (kind, bucket,
    keys, counts): each word or context belongs to one bucket, by :func:`_buckets`.
    """

    def pack(kind: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        bucket = _buckets(kind, keys, buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        keys, counts = keys[order], counts[order]
        parts = [(b, keys[i:j].tobytes(), counts[i:j].tobytes()) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
        return pa.RecordBatch.from_pylist([{"kind": kind, "bucket": b, "keys": k, "counts": c} for b, k, c in parts], pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"word": [], "byte": []}
        for batch in batches:
            for _, data, offsets in runs(batch.column(0)):
                small = LOWER[data]
                starts, ends, _ = word_spans(small, offsets)
                for kind, keys in (("word", span_hashes(small, starts, ends)), ("byte", _keys(small, offsets)[0])):
                    held[kind].append(totals(keys, np.ones(len(keys), np.int64)))
                    if len(held[kind]) == 16:
                        held[kind] = [totals(*(np.concatenate(x) for x in zip(*held[kind], strict=True)))]
        for kind, parts in held.items():
            if parts:
                yield pack(kind, *totals(*(np.concatenate(x) for x in zip(*parts, strict=True))))

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            more = [np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("counts", np.int64))]
            keys, counts = totals(np.r_[keys, more[0]], np.r_[counts, more[1]])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([key[1].as_py()], pa.int32()), pa.array([keys.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary())], ["kind", "bucket", "keys", "counts"])

    return docs.select(text_col).mapInArrow(count, _BLOCKS).groupBy("kind", "bucket").applyInArrow(add, _BLOCKS)


def _counted_from(counts: DataFrame, kind: str, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys counted ``least`` times or more."""

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys, n = np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64)
                best = n >= least
                yield pa.RecordBatch.from_arrays([pa.array([keys[best].tobytes()], pa.binary()), pa.array([n[best].tobytes()], pa.binary())], ["keys", "counts"])

    rows = counts.where(F.col("kind") == kind).select("keys", "counts").mapInArrow(top, "keys binary, counts binary").toLocalIterator()
    parts = [(np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["counts"], np.int64)) for r in rows]
    return totals(*(np.concatenate(x) for x in zip(*parts, strict=True))) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _packed(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays.values()], list(arrays))


def _count_class(n: np.ndarray) -> np.ndarray:
    """Counts in classes, eight to each doubling."""
    return (8 * np.log2(n)).astype(np.int64)


def context_model(counts: DataFrame, most: int) -> tuple[ContextTree, Lookup, DataFrame]:
    """The context tree of all counted bytes: its top, the log probabilities of the commonest bytes in context, and all branches.

    The branches stay in their buckets, one row (bucket, depth, keys, logs,
    contexts, rest) for each length of context.  At most ``most`` keys are in the
    second part; their values are those of the branches.
    """
    spark = counts.sparkSession
    blocks = counts.where("kind = 'byte'").select("keys", "counts", "bucket")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys, n = np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64)
                names, logs = _branch_weights(keys, n)
                short, many = totals(_low(keys, 8 * BRANCH), n)
                yield _packed(keys=short, counts=many, names=names, logs=logs, classes=np.bincount(_count_class(n), minlength=512))

    kinds = {"keys": np.uint64, "counts": np.int64, "names": np.uint64, "logs": np.float64}
    sums = {c: np.zeros(0, t) for c, t in kinds.items()}
    classes = np.zeros(512, np.int64)
    for r in saved(blocks.mapInArrow(weigh, ", ".join(f"{c} binary" for c in [*kinds, "classes"])), "context-weights").toLocalIterator():
        more = {c: np.r_[sums[c], np.frombuffer(r[c], t)] for c, t in kinds.items()}
        sums["keys"], sums["counts"] = totals(more["keys"], more["counts"])
        sums["names"], sums["logs"] = totals(more["names"], more["logs"])
        classes += np.frombuffer(r["classes"], np.int64)
    top = ContextTree.top(**sums)
    least = int((np.cumsum(classes[::-1])[::-1] > most).sum())  # the classes from here on have at most so many keys
    shared = spark.sparkContext.broadcast(top)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c, bucket in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                keys, n = np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64)
                tree = ContextTree(keys, n, above=shared.value)
                for d in range(BRANCH, DEPTH + 1):
                    table, rest = tree.tables[d], tree.rest[d]
                    common = _count_class(n) >= least if d == DEPTH else np.zeros(0, bool)
                    row = _packed(keys=table.keys, logs=table.values, contexts=rest.keys, rest=rest.values, common=common)
                    yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([d], pa.int32()), *row.columns], ["bucket", "depth", *row.schema.names])

    branches = saved(blocks.mapInArrow(grow, "bucket int, depth int, keys binary, logs binary, contexts binary, rest binary, common binary"), "context-branches")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, v, c in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                common = np.frombuffer(c, bool)
                yield _packed(keys=np.frombuffer(k, np.uint64)[common], logs=np.frombuffer(v, np.float32)[common])

    rows = branches.where(F.col("depth") == DEPTH).select("keys", "logs", "common").mapInArrow(pick, "keys binary, logs binary").collect()
    keys, logs = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (("keys", np.uint64), ("logs", np.float32)))
    return top, Lookup(keys, logs, logs), branches.drop("common")


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_contexts: int = 1 << 20, common_word: float = 1e-6, buckets: int | None = None) -> DataFrame:
    """Score every whole text with models of all ``training`` texts.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score).  Texts are
    read with A-Z as small letters; tokens are words and one end mark.
    ``base_score`` is the log10 probability of the tokens by their smoothed counts,
    ``score`` that of the bytes by context-tree weighting.

    Counts and tree cover the whole training corpus.  Words that make up a share of
    ``common_word`` of all words or more, a million at most, and the ``most_contexts``
    commonest bytes in context are sent to every task; all rarer ones are joined with
    their counts or their branch of the tree.  So about the same part of a text is
    joined at any size of the corpus.  The two bounds and ``buckets`` change how the
    work is spread, not the scores.

    A null or empty text has its end mark only.  Without training texts nothing
    is known, and all bytes are equally likely.  Rows with a null or repeated id
    get a row each.
    """
    spark = docs.sparkSession
    buckets = buckets or max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = saved(corpus_counts(training, buckets, text_col), "corpus-counts")
    n_training = training.count()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [np.frombuffer(x, np.int64) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([len(x) for x in n], pa.int64()), pa.array([int(x.sum()) for x in n], pa.int64())], ["distinct", "all"])

    seen = counts.where("kind = 'word'").select("counts").mapInArrow(sizes, "distinct bigint, all bigint").agg(F.sum("distinct"), F.sum("all")).first()
    distinct, tokens = (seen[0] or 0) + (n_training > 0), (seen[1] or 0) + n_training
    words, n = _counted_from(counts, "word", common_word * tokens)
    top, bytes_seen, branches = context_model(counts, most_contexts)
    shared = spark.sparkContext.broadcast((bytes_seen, Lookup(words, n, n)))
    short = spark.sparkContext.broadcast(top)
    floor = np.log10(tokens + 0.5 * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen, common = shared.value
        for batch in batches:
            for row, data, offsets in runs(batch.column(1)):
                small = LOWER[data]
                keys, begins = _keys(small, offsets)
                log, near = bytes_seen.get(keys)
                log = np.add.reduceat(log.astype(np.float64), begins[:-1])
                far = np.r_[0, np.cumsum(~near)][begins]
                starts, ends, first = word_spans(small, offsets)
                hashes = span_hashes(small, starts, ends)
                n, found = common.get(hashes)
                sums = [np.r_[0, np.cumsum(x)] for x in (np.where(found, np.log10(n + 0.5), 0.0), found)]
                base, known = (x[first[1:]] - x[first[:-1]] for x in sums)
                size = np.diff(first) + 1
                rare = np.r_[0, np.cumsum(~found)][first]
                ids = batch.column(0).slice(row, len(size))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(size), pa.array(known.astype(np.int64) + (n_training > 0)), pa.array(base + np.log10(n_training + 0.5) - size * floor), pa.array(log), pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~found].view(np.int64))), pa.ListArray.from_arrays(pa.array(far, pa.int32()), pa.array(keys[~near].view(np.int64)))],
                    [id_col, "n_tokens", "n_known", "base_score", "score", "rare", "far"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    first = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>, far array<bigint>")
    first = saved(first.withColumn("row", F.monotonically_increasing_id()), "scores")

    def asked(kind: str, column: str) -> DataFrame:
        """Rare contexts by bucket, so that they meet what is known of them."""

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rare = batch.column(1)
                keys = rare.flatten().to_numpy().view(np.uint64)
                rows = np.repeat(batch.column(0).to_numpy(), np.diff(rare.offsets.to_numpy()))
                bucket = _buckets(kind, keys, buckets)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                full = [(b, i, j) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
                keys, rows = keys[order], rows[order]
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _, _ in full], pa.int32()), pa.array([keys[i:j].tobytes() for _, i, j in full], pa.binary()), pa.array([rows[i:j].tobytes() for _, i, j in full], pa.binary())], ["bucket", "keys", "rows"])

        return first.where(F.size(column) > 0).select("row", column).mapInArrow(ask, "bucket int, keys binary, rows binary")

    def descend(asked: pa.Table, branch: pa.Table) -> pa.Table:
        keys, rows = (np.frombuffer(b"".join(asked.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("rows", np.int64)))
        if not len(keys):
            return pa.table({"row": rows, "far_log": np.zeros(0)})
        parts = {r["depth"]: r for r in branch.to_pylist()}
        tree = copy(short.value)
        for of, key, value in (("tables", "keys", "logs"), ("rest", "contexts", "rest")):
            arrays = [(np.frombuffer(parts[d][key], np.uint64), np.frombuffer(parts[d][value], np.float32)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.float32)) for d in range(BRANCH, DEPTH + 1)]
            setattr(tree, of, [*getattr(tree, of), *(Lookup(k, v, v) for k, v in arrays)])
        of, place = np.unique(rows, return_inverse=True)
        return pa.table({"row": of, "far_log": np.bincount(place, tree.score(keys))})

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(k, np.int64)), pa.array(np.frombuffer(c, np.int64))], ["word", "n"])

    # A row for each rare word of a text: always about the same share of its words.
    known = counts.where("kind = 'word'").select("keys", "counts").mapInArrow(listed, "word bigint, n bigint").where(F.col("n") < common_word * tokens)
    rarely = first.select("row", F.explode("rare").alias("word")).join(known, "word", "left")
    rarely = rarely.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log"))
    far = asked("byte", "far")
    parts = far.groupBy("bucket").agg(F.ceil(F.sum(F.length("keys")) / _PART_BYTES).cast("int").alias("parts"))
    far = far.join(F.broadcast(parts), "bucket").select("bucket", F.pmod(F.xxhash64("rows"), "parts").cast("int").alias("part"), "keys", "rows")
    branches = branches.join(F.broadcast(parts), "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    far = far.groupBy("bucket", "part").cogroup(branches.groupBy("bucket", "part")).applyInArrow(descend, "row bigint, far_log double")
    far = far.groupBy("row").agg(F.sum("far_log").alias("far_log"))
    return first.join(rarely, "row", "left").join(far, "row", "left").select(
        F.col(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("log", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("far_log", F.lit(0.0))).alias("score"),
    )
