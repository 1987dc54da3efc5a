"""A Merkle manifest of a table: one digest for all rows, one per group, and a proof for every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.joins import join_keys_null_safe
from stratus.session import saved

WIDTH = 64  # characters of a digest
FAN = 16  # nodes under one parent
BLOCK = FAN * FAN  # nodes of a block: two levels of parents lie inside it
PATH = "array<struct<left:string,right:string>>"


def leaf(*values: Column | str) -> Column:
    """SHA-256, in lowercase hex, of the values of a row.

    Each value is written as its number of UTF-8 bytes, a colon and its text, and
    a null as ``-``, so that no two rows of different values are written alike.
    """
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf and its path; any other leaf than the original gives another root."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda below, side: F.sha2(F.concat(side["left"], below, side["right"]), 256))


def siblings(path: Column | str = "path") -> Column:
    """All digests of a path, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), "")


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``grp``, and ``size``, the rows of the group.

    Rows are dealt to tasks by ranges of group and order, and each range is counted
    once; a group of any size is shared out among many tasks.
    """
    dealt = rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    dealt = saved(dealt.withColumn("row", F.monotonically_increasing_id()), "ordered").withColumn("task", F.shiftright("row", 33))
    group = Window.partitionBy("grp")
    ranges = dealt.groupBy("grp", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(group.orderBy("task")) - F.col("n")
    ranges = ranges.select("grp", "task", (F.col("first") - before).alias("zero"), F.sum("n").over(group).alias("size"))
    return join_keys_null_safe(dealt, ranges, ["grp", "task"]).withColumn("place", F.col("row") - F.col("zero")).drop("row", "task", "zero")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of 256 neighbouring nodes, each with its levels as strings of digests, and its top.

    A group of one node has nothing above it, and one of up to 16 nodes a single level.
    """
    items = F.array_sort(F.collect_list(F.struct("place", "digest", "carried")))
    block = nodes.groupBy("grp", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(items.alias("items"))
    block = block.withColumn("nodes", F.array_join(F.col("items.digest"), ""))
    runs = F.sequence(F.lit(0), F.ceil(F.size("items") / FAN).cast("int") - 1)
    parent = lambda i: F.sha2(F.substring("nodes", i * (FAN * WIDTH) + 1, F.lit(FAN * WIDTH)), 256)
    block = block.withColumn("parents", F.array_join(F.transform(runs, parent), ""))
    top = F.when(F.col("size") == 1, F.col("nodes")).when(F.col("size") <= FAN, F.col("parents")).otherwise(F.sha2("parents", 256))
    return saved(block.withColumn("top", top), "blocks")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every height, and (grp, digest) with the root of each group."""
    tiers = []
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while not tiers or largest > 1:
        tiers.append(_blocks(nodes))
        nodes = tiers[-1].select("grp", F.col("block").alias("place"), F.col("top").alias("digest"), F.ceil(F.col("size") / BLOCK).alias("size"), F.lit(None).cast("string").alias("carried"))
        largest = -(-largest // BLOCK)
    return tiers, nodes.select("grp", "digest")


def _descend(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every lowest node with its path; ``roots`` has the path above each group's root and other columns to hand down."""
    above = roots.withColumn("block", F.lit(0).cast("bigint"))
    down = [c for c in roots.columns if c not in ("grp", "path")]
    side = lambda level, i: F.struct(
        F.substring(level, F.floor(i / FAN) * (FAN * WIDTH) + 1, i % FAN * WIDTH).alias("left"), F.substring(level, (i + 1) * WIDTH + 1, (FAN - 1 - i % FAN) * WIDTH).alias("right")
    )
    for blocks in reversed(tiers):
        met = join_keys_null_safe(blocks.drop("top"), above.withColumnRenamed("path", "upper"), ["grp", "block"])
        each = met.select("grp", "size", "nodes", "parents", "upper", *down, F.posexplode("items").alias("i", "item"))
        own = F.when(F.col("size") == 1, F.array().cast(PATH)).when(F.col("size") <= FAN, F.array(side("nodes", F.col("i"))))
        own = own.otherwise(F.array(side("nodes", F.col("i")), side("parents", F.floor(F.col("i") / FAN).cast("int"))))
        above = each.select("grp", F.col("item.place").alias("block"), F.col("item.digest").alias("digest"), F.col("item.carried").alias("carried"), F.concat(own, "upper").alias("path"), *down)
        above = above if blocks is tiers[0] else above.drop("digest", "carried")
    return above


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id", group_col: str = "source", carry: Sequence[str] = ()) -> DataFrame:
    """(id, leaf, subroot, root, path, and the columns to ``carry``) of every row.

    ``leaf`` is the digest of the row's ``columns``.  The leaves of a group, in order
    of their ids, are hashed by sixteens, the last run being shorter, and so are the
    results until one digest is left, the group's ``subroot``; the subroots, in order
    of the groups, give ``root`` in the same way.  ``path`` holds, for each level, the
    digests to the left and right of the row's own: with them, :func:`folded` leads
    from a leaf to the root, so that a single row can be checked without the others.

    Blocks of 256 neighbouring nodes keep each of their levels as one string of
    digests, in which parents and siblings are plain substrings.  The tops of the
    blocks are the nodes of the next round.

    A null group is a group of its own and comes first, as does a null id.  Rows
    that repeat an id are ordered by their digest.  A table without rows gives none.
    ``carry`` can't name a column like those of the result.
    """
    carried = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carry])
    leaves = docs.select(F.col(group_col).alias("grp"), F.col(id_col).alias("id"), leaf(*columns).alias("digest"), carried.alias("extra"))
    leaves = _placed(saved(leaves, "leaves"), ["id", "digest"]).withColumn("carried", F.struct("id", "extra"))
    tiers, subroots = _climb(leaves)
    whole = subroots.select(F.lit(0).alias("grp"), F.col("grp").alias("name"), "digest")
    upper, root = _climb(_placed(whole, ["name"]).withColumn("carried", F.struct("name")))
    above = _descend(upper, root.select("grp", F.array().cast(PATH).alias("path"), F.col("digest").alias("root")))
    rows = _descend(tiers, above.select(F.col("carried.name").alias("grp"), "path", F.col("digest").alias("subroot"), "root"))
    return rows.select(F.col("carried.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col("carried.extra")[c].alias(c) for c in carry])
