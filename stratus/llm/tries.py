"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratus.session import saved

CODE = 20  # bytes of an encoded turn: 16 of its digest, 4 for its length
COUNTS = "conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
# Nodes of a shard.  `place` numbers those that other shards may share; `above` is the parent's number, if it has one.
SHARD_NODES = f"{COUNTS}, parent_conv_id bigint, ends string, shard int, above int, place int, code binary"
WHOLE_NODES = f"{COUNTS}, ends string, shard int, above int, parts array<struct<shard:int,place:int>>"


def _medians(n: int) -> Iterator[int]:
    """0 .. n - 1, the middle first, then the middles of both halves, and so on."""
    todo = [(0, n)]
    while todo:
        low, high = todo.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += [(low, middle), (middle + 1, high)]


class Tree:
    """A ternary search tree over sequences of turn ids; node 0 stands for the empty sequence."""

    def __init__(self) -> None:
        self.key, self.low, self.high, self.first, self.parent, self.depth = [-1], [-1], [-1], [-1], [-1], [0]

    def _new(self, key: int, parent: int) -> int:
        for column, value in ((self.key, key), (self.low, -1), (self.high, -1), (self.first, -1), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.key) - 1

    def walk(self, sequence: list[int]) -> list[int]:
        """The nodes of a sequence, from the root down; missing ones are added."""
        nodes = [0]
        for key in sequence:
            side, at, node = self.first, nodes[-1], self.first[nodes[-1]]
            while node >= 0 and self.key[node] != key:
                side, at = self.low if key < self.key[node] else self.high, node
                node = side[node]
            if node < 0:
                node = side[at] = self._new(key, nodes[-1])
            nodes.append(node)
        return nodes


def _shard(shard: int, rows: list[tuple[bytes, int]]) -> Iterator[tuple]:
    """The nodes of one shard's conversations, which come in order of their turns and then of their ids."""
    groups = [(path, [i for _, i in same]) for path, same in groupby(rows, key=itemgetter(0))]
    split = lambda path: [path[i : i + CODE] for i in range(0, len(path), CODE)]
    codes = sorted({code for path, _ in groups for code in split(path)})
    ids = {code: i for i, code in enumerate(codes)}
    tree, ends = Tree(), {}
    for i in _medians(len(groups)):
        ends[tree.walk([ids[c] for c in split(groups[i][0])])[-1]] = groups[i][1]
    # Only nodes above the first and the last conversation can go on in other shards.
    edges = [tree.walk([ids[c] for c in split(groups[i][0])]) for i in (0, -1)]
    place = {node: i for i, node in enumerate(dict.fromkeys(edges[0] + edges[1]))}

    size = len(tree.key)
    least, members, children, leaves, tokens = [None] * size, [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):  # a node is younger than its parent
        own, up = ends.get(node, ()), tree.parent[node]
        members[node] += len(own)
        least[node] = min(x for x in (least[node], *own[:1]) if x is not None)
        if node not in place:
            leaves[node] += not children[node]
            tokens[node] += (members[node] - 1) * int.from_bytes(codes[tree.key[node]][-4:], "big")
            children[up], leaves[up], tokens[up] = children[up] + 1, leaves[up] + leaves[node], tokens[up] + tokens[node]
        if up >= 0:
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
    for node in sorted(range(size), key=lambda n: place.get(n, -1)):
        up, text = tree.parent[node], ",".join(map(str, ends.get(node, ())))
        inner = node not in place
        yield (
            least[node], tree.depth[node], members[node], children[node], leaves[node], tokens[node],
            least[up] if up >= 0 and up not in place else None, hashlib.sha256(text.encode()).hexdigest() if inner else text,
            shard, place.get(up), place.get(node), None if inner or not node else codes[tree.key[node]],
        )


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of bounded size."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


class _Shared:
    """A node put together from its parts in several shards."""

    def __init__(self, row: dict):
        self.row, self.hash, self.some, self.parts = row | {"n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}, hashlib.sha256(), False, []

    def add(self, row: dict) -> None:
        self.row["conv_id"] = min(self.row["conv_id"], row["conv_id"])
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            self.row[name] += row[name]
        self.parts.append({"shard": row["shard"], "place": row["place"]})
        if row["ends"]:
            self.hash.update(("," * self.some + row["ends"]).encode())
            self.some = True

    def close(self, up: _Shared | None) -> tuple:
        row = self.row
        row["n_leaves"] += not row["n_children"]
        row["saved_tokens"] += (row["n_convs"] - 1) * int.from_bytes((row["code"] or b"")[-4:], "big")
        if up:
            up.row["n_children"] += 1
            up.row["n_leaves"] += row["n_leaves"]
            up.row["saved_tokens"] += row["saved_tokens"]
        return *(row[c.split()[0]] for c in COUNTS.split(", ")), self.hash.hexdigest(), row["shard"], row["above"], self.parts


def _merged(rows: Iterator[dict]) -> Iterator[tuple]:
    """Whole nodes from the parts of all shards, in order; only one path of the trie is held at a time."""
    path: list[_Shared] = []
    for row in rows:
        depth = row["depth"]
        if depth >= len(path) or path[depth].row["code"] != row["code"]:
            while len(path) > depth:
                node = path.pop()
                yield node.close(path[-1] if path else None)
            path.append(_Shared(row))
        path[depth].add(row)
    while path:
        node = path.pop()
        yield node.close(path[-1] if path else None)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 500_000) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns (role and text) of its members:
    ``conv_id`` is the smallest member and ``n_convs`` their number; ``parent_conv_id``
    is the smallest member of the opening one turn shorter, null for the root, which
    all conversations share.  ``n_children`` counts the openings one turn longer,
    ``n_leaves`` the nodes without children from here down, and ``saved_tokens`` the
    characters that needn't be stored or computed again from here down when every
    opening is kept once.  ``ends_sha256`` is a digest of the ids, joined by commas,
    of the conversations that end here.

    Every turn becomes a short code, and conversations are sorted by their codes into
    shards of about ``shard_turns`` turns, so that even the copies of one conversation
    are dealt to many tasks.  A shard numbers its distinct codes and inserts the
    conversations, the median first, into a ternary search tree.  Only the nodes above
    its first and last conversation can be shared with other shards; one task puts
    these together, a few for each shard, reading them in order.

    A turn without a number comes first; turns of equal number have an order that
    doesn't change from run to run.  A null role or text is an empty one.
    ``conversations`` (conv_id) adds conversations that may have no turn.  Rows without
    a conv_id belong to no conversation.  Without conversations there is no node.  The
    turn codes of one conversation must fit a row (100 million turns).
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * CODE - 8)
    coded = turns.select("conv_id", F.struct("turn", F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0")).alias("code")).alias("coded"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = coded.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("coded")).alias("coded"))
    paths = saved(paths.select(F.col("conv_id").cast("bigint"), F.unhex(F.array_join("coded.code", "")).alias("path")), "paths")

    total = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    spread = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = paths.repartitionByRange(max(spread, -(-total // (CODE * shard_turns))), "path", "conv_id").sortWithinPartitions("path", "conv_id")

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, shard = [], 0
        for batch in batches:
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            shard = batch.column(2)[0].as_py() if len(batch) else shard
        if rows:
            yield from _batches(_shard(shard, rows), shard_schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_merged(row for batch in batches for row in batch.to_pylist()), whole_schema)

    shard_schema, whole_schema = (to_arrow_schema(StructType.fromDDL(s)) for s in (SHARD_NODES, WHOLE_NODES))
    nodes = saved(dealt.select("path", "conv_id", F.spark_partition_id().alias("shard")).mapInArrow(plant, SHARD_NODES), "nodes")
    shared = nodes.where("place is not null").repartition(1).sortWithinPartitions("shard", "place")
    shared = saved(shared.mapInArrow(merge, WHOLE_NODES), "shared")

    names = shared.select(F.explode("parts").alias("part"), F.col("conv_id").alias("up")).select(F.col("part.shard").alias("shard"), F.col("part.place").alias("above"), "up")
    every = nodes.where("place is null").drop("place", "code").unionByName(shared.drop("parts"), allowMissingColumns=True)
    every = every.join(names, ["shard", "above"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "up"))
    return every.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
