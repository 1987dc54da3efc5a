"""Removal of byte strings that also stand in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.texts import _BASE, _BYTE, _INVERSE, _power, mix, runs
from stratus.session import saved

PARTS = "bucket bigint, shared boolean, groups binary, keys binary, ids binary, places binary"
FOUND = "of bigint, shared boolean, places binary"


def _windows(text: np.ndarray, length: int, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of every ``length`` bytes in a row."""
    out = np.zeros(max(len(text) - length + 1, 0), np.uint64)
    for low in range(0, len(out), block):
        part = text[low : low + block + length - 1]
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE[part] * _power(_BASE, len(part)), dtype=np.uint64)]
        n = len(part) - length + 1
        out[low : low + n] = (sums[length:] - sums[:-length]) * _power(_INVERSE, len(part))[:n]
    return mix(out)


def _stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchors, edges): the windows of ``length`` bytes in stretches that share an anchor.

    A window's anchor is the smallest hash of the shorter strings in it, so equal
    windows have equal anchors wherever they stand.  Stretch ``i`` holds the windows
    that start from ``edges[i]`` up to ``edges[i + 1]``.
    """
    gram = length // 2 + 1
    least, covered, wanted = _windows(text, gram), 1, length - gram + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]]) if len(least) else np.zeros(0, np.int64)
    return least[starts], np.r_[starts, len(least)]


def _pack(values: np.ndarray) -> bytes:
    """First bytes of all values, then second bytes, and so on: small and repeated numbers then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column.to_pylist())])


def _compare(groups: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each entry: whether a smaller id has its key too, the key's number within its group, and the group's highest number."""
    order = np.lexsort((ids, keys, groups))
    groups, keys, ids = groups[order], keys[order], ids[order]
    group = np.r_[True, groups[1:] != groups[:-1]]
    key = group | np.r_[True, keys[1:] != keys[:-1]]
    number, heads = np.cumsum(key), np.flatnonzero(group)
    sizes = np.diff(np.r_[heads, len(keys)])
    base = np.repeat(number[heads], sizes)
    out = ids > ids[np.flatnonzero(key)][number - 1], number - base, np.repeat(number[heads + sizes - 1], sizes) - base
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return tuple(x[back] for x in out)


def _deal(anchors: np.ndarray | None, keys: np.ndarray, ids: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Entries packed by bucket; those that can be settled among themselves go to buckets below zero with the answer.

    Without anchors every key is a group of its own.
    """
    groups = keys if anchors is None else anchors
    again, number, _ = _compare(groups, keys, ids)
    known = again | (number > 1)  # two keys are enough to tell others that the group has several
    bucket = ((groups & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
    bucket[known] = -2 * int(keys[0] % np.uint64(buckets)) - 1 - again[known]
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
    parts = np.split(order, starts[1:])
    names = bucket[order[starts]]
    high = (groups >> np.uint64(32)).astype(np.uint32)
    pack = lambda values, all_rows: pa.array([_pack(values[p]) if all_rows or b >= 0 else None for b, p in zip(names, parts, strict=True)], pa.binary())
    shared = pa.array([None if b >= 0 else bool(b % 2) for b in names], pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(names), shared, pa.nulls(len(names), pa.binary()) if anchors is None else pack(high, False), pack(keys, False), pack(ids, True), pack(places.astype(np.uint32), True)], ["bucket", "shared", "groups", "keys", "ids", "places"])


def _settle(key: tuple, table: pa.Table) -> pa.Table:
    """(of, shared, places) of the entries of a bucket that a smaller id has too, or (``shared``) whose group has other keys."""
    ids, places = _unpack(table.column("ids"), np.int64), _unpack(table.column("places"), np.uint32)
    if key[0].as_py() < 0:
        shared = np.full(len(ids), table.column("shared")[0].as_py())
    else:
        keys = _unpack(table.column("keys"), np.uint64)
        groups = _unpack(table.column("groups"), np.uint32) if table.column("groups").null_count == 0 else keys
        again, _, most = _compare(groups, keys, ids)
        told = again | (most > 0)
        ids, places, shared = ids[told], places[told], ~again[told]
    order = np.lexsort((places, shared, ids))
    ids, places, shared = ids[order], places[order], shared[order]
    starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (shared[1:] != shared[:-1])]) if len(ids) else np.zeros(0, np.int64)
    lists = [_pack(p) for p in np.split(places, starts[1:])] if len(ids) else []
    return pa.table({"of": ids[starts], "shared": pa.array(shared[starts], pa.bool_()), "places": pa.array(lists, pa.binary())})


def _positions(lists: list[bytes] | None) -> np.ndarray:
    return _unpack(pa.chunked_array([pa.array(lists or [], pa.binary())]), np.uint32).astype(np.int64)


def without_earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, bucket_size: int = 250_000) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every document, whose ids are integers.

    Every byte goes that lies in a string of ``length`` bytes which also starts in a
    document with a smaller id; ``kept`` joins the bytes that are left.  Strings are
    judged on the texts as they came, and none runs from one text into another.

    The windows of ``length`` bytes are handled in stretches with a common anchor
    (:func:`_stretches`), about thirteen bytes of text to each.  A stretch that an
    earlier document has as well is removed as a whole.  Where an anchor has
    different stretches, as at the ends of a copied passage, their windows are
    compared one by one.  All other text is unique and is sent nowhere.

    Both comparisons deal hashes into buckets of about ``bucket_size`` and sort them
    there.  A task first settles what it can among its own texts, so that a passage
    in very many documents adds at most a few entries for each run of texts.

    A null text is empty.  A row without an id keeps its whole text; rows that
    repeat an id are one document, and should have the same text.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (length // 4 + 1) // bucket_size + 1

    def deal_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in runs(batch.column(1), 4 << 20):
                anchors, keys, counts = [], [], []
                for i, j in zip(offsets[:-1], offsets[1:], strict=True):
                    anchor, edges = _stretches(data[i:j], length)
                    sums = np.r_[np.uint64(0), np.cumsum(_windows(data[i:j], length), dtype=np.uint64)]
                    anchors.append(anchor)
                    keys.append(mix(sums[edges[1:]] - sums[edges[:-1]]))
                    counts.append(len(anchor))
                if sum(counts):
                    places = np.concatenate([np.arange(n) for n in counts])
                    yield _deal(np.concatenate(anchors), np.concatenate(keys), np.repeat(ids[row : row + len(counts)], counts), places, buckets)

    def gathered(found: DataFrame) -> DataFrame:
        lists = [F.collect_list(F.when(F.col("shared") == said, F.col("places"))).alias(name) for name, said in (("again", False), ("shared", True))]
        return found.groupBy("of").agg(*lists)

    stretches = rows.where("id is not null").mapInArrow(deal_stretches, PARTS).groupBy("bucket").applyInArrow(_settle, FOUND)
    stretches = saved(gathered(stretches), "stretches")
    shared = stretches.agg(F.sum(F.aggregate("shared", F.lit(0).cast("bigint"), lambda n, x: n + F.octet_length(x)))).first()[0] or 0
    window_buckets = shared // 4 * (length // 2) // bucket_size + 1

    def deal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places, waiting = [], [], [], 0
            for i, text, lists in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if lists:
                    data, chosen = np.frombuffer(text.encode(), np.uint8), _positions(lists)
                    _, edges = _stretches(data, length)
                    inside = np.zeros(len(edges) - 1, bool)
                    inside[chosen] = True
                    at = np.flatnonzero(np.repeat(inside, np.diff(edges)))
                    keys.append(_windows(data, length)[at])
                    ids.append(np.full(len(at), i, np.int64))
                    places.append(at)
                    waiting += len(at)
                if waiting > 1 << 20:
                    yield _deal(None, *map(np.concatenate, (keys, ids, places)), window_buckets)
                    keys, ids, places, waiting = [], [], [], 0
            if waiting:
                yield _deal(None, *map(np.concatenate, (keys, ids, places)), window_buckets)

    beside = rows.join(stretches, F.col("id") == F.col("of"), "left")
    windows = beside.select("id", "text", "shared").mapInArrow(deal_windows, PARTS).groupBy("bucket").applyInArrow(_settle, FOUND)
    windows = gathered(windows).select(F.col("of").alias("in"), F.col("again").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, again, single in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                step = np.zeros(len(data) + 1, np.int64)
                if again:
                    chosen, (_, edges) = _positions(again), _stretches(data, length)
                    np.add.at(step, edges[chosen], 1)
                    np.add.at(step, edges[chosen + 1] - 1 + length, -1)
                at = _positions(single)
                np.add.at(step, at, 1)
                np.add.at(step, at + length, -1)
                gone = np.cumsum(step[:-1]) > 0
                for name, value in zip(out, (len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), data[~gone].tobytes()), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(out[c], t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))], ["id", *out])

    lists = stretches.select("of", "again").join(windows, F.col("of") == F.col("in"), "left")
    joined = rows.join(lists, F.col("id") == F.col("of"), "left").select("id", "text", "again", "windows")
    return joined.mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)
