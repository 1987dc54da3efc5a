"""Jaccard similarity join of documents on word n-grams, as a blocked sparse matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.texts import LOWER, mix, runs, shingles, span_hashes, word_spans
from stratus.operators.components import components
from stratus.session import saved

BLOCK = 256  # documents multiplied with each other at once
COLUMNS = 4096  # n-grams multiplied at once
FEW = 24  # rows that agree on a column block are paired one by one up to this many, beyond it they are sorted into families


class Columns:
    """Cuts the n-gram columns of the incidence matrix into blocks, so that similar rows agree on a whole block.

    Two rows that reach the similarity differ in at most d columns, a bound that
    follows from the smaller row's size.  With more than d blocks, they are equal
    in one at least, and only rows that are equal in a block are multiplied.  The
    number of blocks depends on the size class of the smaller row, so a row is cut
    for its own class and, where its partner may be smaller, for the class below.

    Blocks that hold little would bring unlike rows together.  A row therefore
    offers the blocks of its rare n-grams; if not more than d of them hold enough,
    the blocks of all its n-grams too; and if these are too few as well, those that
    hold less.  Whichever of two rows offers enough, the other offers the same.
    """

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent, self.frequent = percent, frequent
        self.least = [1]  # smallest size in each class
        while self.least[-1] < 1 << 40:
            low = self.least[-1]
            self.least.append(max(low + 1, low * 112 // percent, (low - 1) * 100 // percent + 1))

    def offers(self, row: np.ndarray) -> tuple[np.ndarray, int]:
        """Keys of the column blocks that a row (sorted n-gram hashes) offers, and how many of them a similar row shares.

        Of more than d blocks, all but d are equal.  Two similar rows therefore share at
        least the smaller of their two numbers, while rows with a stray n-gram in common
        share a block or two.
        """
        size = len(row)
        level = int(np.searchsorted(self.least, size, "right")) - 1
        rare = row
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, row), len(self.frequent) - 1)
            rare = row[self.frequent[at] != row]
        keys, least = [], 255
        for k in (level, level - 1):
            if k < 0 or k < level and -(-size * self.percent // 100) >= self.least[level]:
                continue
            differ = (self.least[k + 1] - 1) * (100 - self.percent) // self.percent
            blocks = differ + 1 if differ == 0 else differ * 11 // 10 + 4
            enough = max(1, self.least[k] * 2 // (5 * blocks))
            for kind, part in enumerate((rare, row)):
                edges = np.searchsorted(part >> np.uint64(32), (np.arange(blocks + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(blocks))
                sums = np.r_[np.uint64(0), np.cumsum(mix(part), dtype=np.uint64)]
                full = np.diff(edges)
                key = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(blocks, dtype=np.uint64) + np.uint64((2 * k + kind) << 32)))
                keys.append(key[full >= enough])
                offered = len(keys[-1])
                if offered > differ:
                    break
            else:
                keys.append(key[full < enough])
                offered = blocks
            least = min(least, offered - differ)
        return np.concatenate(keys), least


def _rows(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, data, offsets in runs(column):
        small = LOWER[data]
        starts, ends, first = word_spans(small, offsets)
        words = span_hashes(small, starts, ends)
        for i, j in zip(first[:-1], first[1:], strict=True):
            yield shingles(words[i:j], width)


def _frequent(docs: DataFrame, text_col: str, id_col: str, width: int, texts: int, share: float) -> np.ndarray:
    """N-grams in at least ``share`` of a sample of about ``texts`` documents.

    Which n-grams are taken for frequent changes the work, never the result.
    """
    n = docs.count()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [r.view(np.int64) for r in _rows(batch.column(0), width)]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True) if keys else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["gram", "n"])

    sample = docs.where(F.pmod(F.xxhash64(id_col, F.lit("frequent")), F.lit(1_000_000)) < 1_000_000 * min(1.0, texts / max(n, 1)))
    counts = sample.select(text_col).mapInArrow(grams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= max(8, share * min(n, texts))).select("gram").toPandas()
    return np.sort(found["gram"].to_numpy(np.int64).view(np.uint64))


def _candidates(docs: DataFrame, text_col: str, width: int, columns: Columns, buckets: int) -> DataFrame:
    """(a, b, many) for rows a < b that share as many column blocks as similar rows do; where many rows share a block a, its rows b."""
    shared = docs.sparkSession.sparkContext.broadcast(columns)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = shared.value
        keys, rows, least, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            key, row, few = np.concatenate(keys), np.concatenate(rows), np.concatenate(least)
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            both, few = np.stack([key, row], 1)[order], few[order]
            full = [(b, i, j) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
            columns = [pa.array([b for b, _, _ in full], pa.int32()), *(pa.array([x[i:j].tobytes() for _, i, j in full], pa.binary()) for x in (both, few))]
            return pa.RecordBatch.from_arrays(columns, ["bucket", "pairs", "least"])

        seen = set()
        for batch in batches:
            for row in _rows(batch.column(0), width):
                if len(row) and (name := identity(row)) not in seen:
                    seen.add(name)
                    offered, few = columns.offers(row)
                    keys.append(offered)
                    rows.append(np.full(len(offered), name, np.uint64))
                    least.append(np.full(len(offered), few, np.uint8))
                    held += len(offered)
                    if held > 6_000_000:
                        yield flush()
                        keys, rows, least, held = [], [], [], 0
                        seen.clear()
        if held:
            yield flush()

    def meet(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(p, x) for b in batches for p, x in zip(b.column("pairs").to_pylist(), b.column("least").to_pylist(), strict=True)]
        both = np.frombuffer(b"".join(p for p, _ in parts), np.uint64).reshape(-1, 2)
        least = np.frombuffer(b"".join(x for _, x in parts), np.uint8)
        del parts
        order = np.argsort(both[:, 0], kind="stable")
        both, least = both[order], least[order]
        same = both[1:, 0] == both[:-1, 0]
        met = np.r_[False, same] | np.r_[same, False]  # most blocks have one row
        both, least = both[met], least[met]
        order = np.lexsort((both[:, 1], both[:, 0]))
        both, least = both[order], least[order]
        new = np.r_[True, (both[1:] != both[:-1]).any(1)][: len(both)]
        both, least = both[new], least[new]
        first = np.flatnonzero(np.r_[True, both[1:, 0] != both[:-1, 0]][: len(both)])
        size = np.diff(np.r_[first, len(both)])
        row, place, group = both[:, 1], np.arange(len(both)) - np.repeat(first, size), np.repeat(size, size)
        large = group > FEW
        yield pa.RecordBatch.from_arrays(
            [pa.array(both[large, 0].view(np.int64)), pa.array(row[large].view(np.int64)), pa.array(np.ones(large.sum(), bool)), *[pa.array(np.ones(large.sum(), np.int32))] * 2], names
        )
        for step in range(1, FEW):
            at = np.flatnonzero(~large & (place >= step))
            if not len(at):
                break
            few = np.minimum(least[at - step], least[at]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[at - step].view(np.int64)), pa.array(row[at].view(np.int64)), pa.array(np.zeros(len(at), bool)), pa.array(np.ones(len(at), np.int32)), pa.array(few)], names
            )

    names = ["a", "b", "many", "shared", "least"]
    offered = docs.select(text_col).mapInArrow(offer, "bucket int, pairs binary, least binary")
    met = offered.groupBy("bucket").applyInArrow(meet, "a bigint, b bigint, many boolean, shared int, least int")
    counted = met.groupBy("a", "b", "many").agg(F.sum("shared").alias("shared"), F.min("least").alias("least"))
    return counted.where("shared >= least").select("a", "b", "many")


def parities(row: np.ndarray) -> bytes:
    """For each of two to four times as many bins as a row has n-grams, whether it holds an odd number of them.

    Two rows differ in at least as many n-grams as bins.
    """
    bins = 1 << max(6, (2 * len(row) - 1).bit_length())
    return np.packbits((np.bincount((row & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1).astype(bool), bitorder="little").tobytes()


def kin(sketches: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """The first row that each row is tied to, directly or through others, by pairs whose parities allow the similarity."""
    width = min(map(len, sketches))
    bits = np.empty((len(sketches), width // 8), np.uint64)
    for i, sketch in enumerate(sketches):  # a longer one is folded: bins that fall together add up
        bits[i] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width // 8), 0)
    label, left = np.arange(len(bits)), np.arange(len(bits))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            i = reached.pop()
            differ = np.bitwise_count(bits[left] ^ bits[i]).sum(1, dtype=np.int64)
            near = differ * (100 + percent) <= (100 - percent) * (size[left] + size[i])
            label[left[near]] = first
            reached.extend(left[near])
            left = left[~near]
    return label


def _families(groups: DataFrame, members: DataFrame, percent: int, buckets: int) -> DataFrame:
    """(a, b) ties within ``groups`` (a: column block, b: row) that leave no two similar rows of a group apart."""
    sketches = members.join(groups.select(F.col("b").alias("row")).distinct(), "row").select("row", "n_shingles", "parities").dropDuplicates(["row"])

    def tie(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(list(batches))
        group, row, size = (part.column(c).to_numpy() for c in ("a", "b", "n_shingles"))
        order = np.lexsort((row, group))
        for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            first = at[kin(part.column("parities").take(pa.array(at)).to_pylist(), size[at], percent)]
            tied = first != at
            yield pa.RecordBatch.from_arrays([pa.array(row[first[tied]]), pa.array(row[at[tied]])], ["a", "b"])

    known = groups.join(sketches, F.col("b") == F.col("row")).select(F.pmod("a", F.lit(buckets)).alias("bucket"), "a", "b", "n_shingles", "parities")
    return known.groupBy("bucket").applyInArrow(tie, "a bigint, b bigint").distinct()


def identity(row: np.ndarray) -> np.uint64:
    """One number for a set of n-grams; documents with equal sets are one row of the matrix."""
    return mix(np.array([mix(row).sum(dtype=np.uint64) + np.uint64(len(row))], np.uint64))[0]


def multiply(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of rows reach the similarity, from the product of the incidence matrix with its transpose.

    Overlaps add up over blocks of columns; work stops once no pair can still
    reach the overlap that the two sizes ask for.
    """
    size = np.array([len(r) for r in rows])
    names, column = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), size)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    need = percent * (size[:, None] + size[None, :])  # overlap * (100 + percent) must be as large
    overlap, left = np.zeros(need.shape, np.int64), size.copy()
    for low in range(0, len(names), COLUMNS):
        i, j = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(rows), min(COLUMNS, len(names) - low)), np.float32)
        part[row[i:j], column[i:j] - low] = 1
        overlap += (part @ part.T).astype(np.int64)
        left -= np.bincount(row[i:j], minlength=len(rows))
        possible = (overlap + np.minimum(left[:, None], left[None, :])) * (100 + percent) >= need
        np.fill_diagonal(possible, False)
        if not possible.any():
            return possible
    return possible


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, sample_texts: int = 20_000, frequent_share: float = 0.005) -> DataFrame:
    """(id, n_shingles, component_id, n_links) of every document.

    A document is the set of its distinct ``width``-word n-grams, with A-Z as small
    letters; one with fewer words has its whole word sequence as the only n-gram.
    Two documents link when their intersection is at least ``percent`` % of their
    union.  ``component_id`` is the smallest id that links reach, ``n_links`` the
    number of documents that a document links with.

    No link is missed.  Documents with equal sets are one row of the matrix, and
    only rows that agree on enough blocks of columns are multiplied (see
    ``Columns``): pair by pair where few share a block.  Where many do, short
    sketches tell which can be similar, and these are multiplied as a family, in
    blocks of rows.  Words and n-grams are compared by 64-bit hashes.

    A document that is null, empty or without words has no n-grams and is alone.
    Rows that repeat an id are told apart by their texts; a row without an id gives
    its text's other copies no smaller id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = Columns(percent, _frequent(docs, "text", "id", width, sample_texts, frequent_share))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(r), identity(r).view(np.int64), parities(r)) if len(r) else (0, None, None) for r in _rows(batch.column(1), width)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_shingles", "row", "parities"])

    members = saved(docs.mapInArrow(describe, f"id {kind}, n_shingles bigint, row bigint, parities binary"), "rows")
    rows = members.where("row is not null").groupBy("row").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    found = saved(_candidates(docs, "text", width, columns, buckets), "candidates")

    family = components(_families(found.where("many").select("a", "b"), members, percent, buckets))
    family = saved(family.union(family.select("component", "component").distinct()).toDF("row", "family"), "families")
    # Families are dealt into blocks of rows by a hash, and each pair of blocks is one product.
    sizes = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = family.join(sizes, "family").withColumn("block", F.pmod(F.hash("row"), F.col("blocks")))
    products = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("family").alias("a"), F.col("family").alias("b"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "row", "block"
    )
    known = family.withColumnRenamed("family", "fa").join(found.where("not many").withColumnRenamed("a", "row"), "row", "right").withColumnRenamed("row", "a")
    known = known.join(family.toDF("b", "fb"), "b", "left").where("fa is null or fb is null or fa <> fb")
    pairs = known.select("a", "b", F.lit(0).alias("i"), F.lit(1).alias("j"), F.explode(F.array(F.struct(F.col("a").alias("row"), F.lit(0).alias("block")), F.struct(F.col("b").alias("row"), F.lit(1).alias("block")))).alias("x")).select("a", "b", "i", "j", "x.*")
    asked = saved(products.union(pairs), "products")
    texts = asked.select("row").distinct().join(rows, "row").join(docs, F.col("first") == F.col("id")).select("row", "copies", "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

        def product(part: pa.Table) -> pa.RecordBatch:
            grams = list(_rows(part.column("text").combine_chunks(), width))
            row, copies, block = (part.column(c).to_numpy() for c in ("row", "copies", "block"))
            # Texts were fetched by id; where an id repeats, other rows' texts and repeats of the row's own came along.
            own = list({r: i for i, (g, r) in enumerate(zip(grams, row, strict=True)) if identity(g).view(np.int64) == r}.values())
            row, copies, block = row[own], copies[own], block[own]
            links = multiply([grams[i] for i in own], percent)
            if part.column("i")[0].as_py() != part.column("j")[0].as_py():
                links &= block[:, None] != block[None, :]
            label = np.arange(len(row))
            while True:  # to the first row that links reach within this product
                new = np.minimum(label, np.where(links, label[None, :], len(row)).min(1))
                if (new == label).all():
                    break
                label = new
            some = links.any(1)
            return pa.RecordBatch.from_arrays([pa.array(row[some]), pa.array(row[label[some]]), pa.array((links @ copies)[some])], schema=schema)

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            key = np.stack([table.column(c).to_numpy() for c in ("a", "b", "i", "j")], 1)
            edges = np.r_[0, np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1, len(key)]
            for i, j in zip(edges[:-2], edges[1:-1], strict=True):
                yield product(table.slice(i, j - i))
            rest = table.slice(edges[-2])
        if rest is not None and len(rest):
            yield product(rest)

    work = asked.join(texts, "row").repartition("a", "b", "i", "j").sortWithinPartitions("a", "b", "i", "j")
    links = saved(work.select("a", "b", "i", "j", "row", "block", "copies", "text").mapInArrow(link, "a bigint, b bigint, links bigint"), "links")
    reached = components(links.select("a", "b")).toDF("row", "component")
    counts = links.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
    rows = rows.join(reached, "row", "left").join(counts, "row", "left").withColumn("component", F.coalesce("component", "row"))
    least = rows.groupBy("component").agg(F.min("first").alias("component_id"))
    rows = saved(rows.join(least, "component").select("row", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "components")
    joined = members.join(rows, "row", "left")
    alone = F.col("row").isNull()
    return joined.select(F.col("id").alias(id_col), "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
