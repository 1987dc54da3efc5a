"""Zip archives of station files: reading dropped archives and writing new ones.

Spark has no zip reader, so the bytes are handled in Arrow-batched Python on
executors (``mapInArrow``); everything before and after is DataFrame work.
Readers stream one member at a time and emit bounded batches of lines, so an
archive never has to fit in memory as text.  Writers receive the places of one
archive's compressed parts on shared storage, sorted by member and position, and
stream the parts into the zip, then publish it with an atomic rename, so a reader never sees a partial archive and
a retried task simply publishes again.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from stratus.functions.values import WHITE_SPACE
from stratus.schema import STANDARD_HEADER
from stratus.session import work_dir

# Rows per Arrow batch emitted by the readers.
BATCH_ROWS = 8192

# Characters of text in a compressed part of a file, and parts in an Arrow batch.
PART_CHARS = 64 * 1024
PARTS_PER_BATCH = 256

# Lines of a file that stay together when it is dealt to tasks.
CHUNK_LINES = 16 * 1024

# Lines that one task sorts and packs on average.
TASK_LINES = 128 * 1024

# Bytes of a member's text that are split into lines at a time.
PIECE_BYTES = 4 * 1024 * 1024

# Bytes that a writer reads at a time from parts lying side by side.
READ_AHEAD = 1024 * 1024

# Level 3 packs report lines 2.5 times as fast as the usual 6, into 18 % more bytes.
ZIP_LEVEL = 3

LINE_SCHEMA = "archive_id bigint, member string, line_no int, line string, header_ok boolean"
MEMBER_SCHEMA = "archive_id bigint, member string, is_dir boolean, n_lines bigint, first_line string, n_blank bigint, n_header bigint"
STATUS_SCHEMA = "archive_id bigint, readable boolean, error string"


def member_kind(name: F.Column) -> F.Column:
    """``data`` for a top-level ``.csv`` member, ``nested`` for a ``.csv`` inside a folder, else ``other``."""
    is_csv = name.endswith(".csv")
    return (
        F.when(is_csv & ~name.contains("/"), F.lit("data"))
        .when(is_csv, F.lit("nested"))
        .otherwise(F.lit("other"))
    )


def _is_data_member(name: str) -> bool:
    return name.endswith(".csv") and "/" not in name


def _split_lines(data: bytes) -> list[str]:
    """Member text split at line feeds, one trailing carriage return removed per line."""
    text = data.decode("utf-8", errors="replace")
    if not text:
        return []
    pieces = text.split("\n")
    if pieces[-1] == "":
        pieces.pop()
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def check_archive(content: bytes) -> str | None:
    """NULL when the bytes are a complete zip whose members all decompress and match their checksums."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            bad = zf.testzip()
            if bad is not None:
                return f"checksum mismatch in {bad}"
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError) as exc:
        return f"{type(exc).__name__}: {exc}"
    return None


def _archive_status(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("archive_id").to_pylist()
        contents = batch.column("content").to_pylist()
        errors = [check_archive(c) if c is not None else "no content" for c in contents]
        yield pa.RecordBatch.from_pydict(
            {"archive_id": ids, "readable": [e is None for e in errors], "error": errors},
            schema=pa.schema([("archive_id", pa.int64()), ("readable", pa.bool_()), ("error", pa.string())]),
        )


def archive_status(archives: DataFrame) -> DataFrame:
    """``(archive_id, readable, error)`` for every archive row."""
    return archives.select("archive_id", "content").mapInArrow(_archive_status, STATUS_SCHEMA)


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive_id", "member", "line_no", "line", "header_ok"]
    for batch in batches:
        for archive_id, content in zip(batch.column("archive_id"), batch.column("content"), strict=True):
            content = content.as_py()
            if content is None or check_archive(content) is not None:
                continue
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or not _is_data_member(info.filename):
                        continue
                    lines = _split_lines(zf.read(info))
                    member, header_ok = pa.scalar(info.filename, pa.string()), pa.scalar(lines[:1] == [STANDARD_HEADER])
                    for start in range(0, len(lines), BATCH_ROWS):
                        some = pa.array(lines[start : start + BATCH_ROWS], pa.string())
                        numbers = pa.array(range(start + 1, start + 1 + len(some)), pa.int32())
                        columns = [pa.repeat(archive_id, len(some)), pa.repeat(member, len(some)), numbers, some, pa.repeat(header_ok, len(some))]
                        yield pa.RecordBatch.from_arrays(columns, names)


def member_lines(archives: DataFrame) -> DataFrame:
    """Lines of the top-level ``.csv`` members of every readable archive.

    ``header_ok`` says whether the first line of a line's member is the standard header.

    Unreadable archives yield nothing here; :func:`archive_status` names them.
    Filter the archive table first (year, version, id): Spark cannot push a
    predicate through the Python step.
    """
    return archives.select("archive_id", "content").mapInArrow(_line_batches, LINE_SCHEMA)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """``(archive_id, member, line_no, line)`` of the top-level ``.csv`` members of every readable archive."""
    return member_lines(archives).drop("header_ok")


def _stored_bytes(content: bytes, info: zipfile.ZipInfo) -> bytes:
    """A member's bytes as they are stored: they follow its local header of 30 bytes, its name and its extra field."""
    at = info.header_offset + 30 + sum(struct.unpack_from("<HH", content, info.header_offset + 26))
    return content[at : at + info.compress_size]


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, content in zip(batch.column("archive_id"), batch.column("content"), strict=True):
            content, found = content.as_py(), []
            if content is not None and check_archive(content) is None:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    found = [
                        (at, f"{info.compress_type}-{hashlib.sha256(_stored_bytes(content, info)).hexdigest()}")
                        for at, info in enumerate(zf.infolist()) if not info.is_dir()
                    ]
            ids = pa.array([archive_id.as_py()] * len(found), pa.int64())
            columns = [ids, pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["archive_id", "at", "digest"])


def member_digests(archives: DataFrame) -> DataFrame:
    """``(archive_id, at, digest)`` of every member, at its position in its archive, of every readable archive.

    Members of one digest are stored as the same bytes, so they hold the same text.
    """
    return archives.select("archive_id", "content").mapInArrow(_member_digests, "archive_id bigint, at int, digest string")


def _lines_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, members in zip(batch.column("content"), batch.column("members"), strict=True):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                infos = zf.infolist()
                for member in members.as_py():
                    lines = _split_lines(zf.read(infos[member["at"]]))
                    if not lines or lines[0] != STANDARD_HEADER:
                        continue
                    for start in range(0, len(lines), BATCH_ROWS):
                        some = lines[start : start + BATCH_ROWS]
                        numbers = pa.array(range(start + 1, start + 1 + len(some)), pa.int32())
                        columns = [pa.array([member["digest"]] * len(some), pa.string()), numbers, pa.array(some, pa.string())]
                        yield pa.RecordBatch.from_arrays(columns, ["digest", "line_no", "line"])


def distinct_member_lines(archives: DataFrame, digests: DataFrame) -> DataFrame:
    """``(digest, line_no, line)`` of the well-headed members, those of one digest unpacked once, in whichever archives they are.

    ``digests`` is what :func:`member_digests` gives for ``archives``.
    """
    first = digests.groupBy("digest").agg(F.min(F.struct("archive_id", "at")).alias("m")).select("m.*", "digest")
    chosen = first.groupBy("archive_id").agg(F.collect_list(F.struct("at", "digest")).alias("members"))
    # Positions go to every task, so that the archives stay where they are read.
    return archives.join(F.broadcast(chosen), "archive_id").select("content", "members").mapInArrow(_lines_at, "digest string, line_no int, line string")


def _packed_members(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The members of each readable archive as they are stored, without unpacking them again after the check."""
    kind = pa.list_(pa.struct([("member", pa.string()), ("deflated", pa.bool_()), ("data", pa.binary())]))
    for column in contents:
        for value in column:
            content, found = value.as_py(), []
            if content is not None and check_archive(content) is None:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        deflated = info.compress_type == zipfile.ZIP_DEFLATED
                        data = _stored_bytes(content, info) if deflated else zf.read(info)
                        found.append({"member": info.filename, "deflated": deflated, "data": data})
            yield pa.array([found], kind)


def _text_pieces(content: bytes, deflated: bool) -> list[dict]:
    """A member's text, cut after line feeds into packed pieces; none if it doesn't start with the standard header."""
    found, rest, first = [], b"", 1
    unpacker = zlib.decompressobj(-zlib.MAX_WBITS) if deflated else None
    at = 0
    while True:
        if unpacker:
            text = unpacker.decompress(content, PIECE_BYTES)
            content = unpacker.unconsumed_tail
        else:
            text, at = content[at : at + PIECE_BYTES], at + PIECE_BYTES
        text, last = rest + text, not text
        cut = len(text) if last else text.rfind(b"\n") + 1
        piece, rest = text[:cut], text[cut:]
        if piece:
            if not found and _split_lines(piece[: piece.find(b"\n") + 1] or piece) != [STANDARD_HEADER]:
                return []
            found.append({"first": first, "data": zlib.compress(piece, 1)})
            first += piece.count(b"\n")
        if last:
            return found


def _packed_pieces(members: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("data", pa.binary())]))
    for deflated, data in members:
        for packed, content in zip(deflated, data, strict=True):
            yield pa.array([_text_pieces(content.as_py(), packed.as_py())], kind)


def _station_lines(pieces: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The lines of each piece of text, one piece at a time."""
    for column in pieces:
        for data in column:
            yield pa.array([_split_lines(zlib.decompress(data.as_py()))], pa.list_(pa.string()))


def filterable_lines(archives: DataFrame) -> DataFrame:
    """Lines of the well-headed data members of all readable archives, with every column of ``archives`` but ``content``.

    Later filters on archive columns reach the scan of ``archives``, and those on
    ``member`` apply before members are unpacked into lines.  An archive that is read is
    checked whole, since one damaged member makes it unreadable.  Long members are split
    into lines piece by piece, so that no task holds one as text.
    """
    members = F.arrow_udf(_packed_members, "array<struct<member:string,deflated:boolean,data:binary>>")
    pieces = F.arrow_udf(_packed_pieces, "array<struct<first:int,data:binary>>")
    lines = F.arrow_udf(_station_lines, "array<string>")
    columns = [c for c in archives.columns if c != "content"]
    # Outer generators keep Spark from calling the functions a second time in a filter for empty lists.
    packed = archives.select(*columns, F.explode_outer(members("content")).alias("m")).select(*columns, "m.*")
    packed = packed.where(member_kind(F.col("member")) == "data")
    cut = packed.select(*columns, "member", F.explode_outer(pieces("deflated", "data")).alias("p")).select(*columns, "member", "p.*")
    cut = cut.where("data is not null")
    numbered = cut.select(*columns, "member", "first", F.posexplode_outer(lines("data")).alias("at", "line"))
    return numbered.where("line is not null").select(*columns, "member", (F.col("first") + F.col("at")).alias("line_no"), "line")


def _member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols = ["archive_id", "member", "is_dir", "n_lines", "first_line", "n_blank", "n_header"]
    schema = pa.schema(
        [
            ("archive_id", pa.int64()),
            ("member", pa.string()),
            ("is_dir", pa.bool_()),
            ("n_lines", pa.int64()),
            ("first_line", pa.string()),
            ("n_blank", pa.int64()),
            ("n_header", pa.int64()),
        ]
    )
    for batch in batches:
        out: dict[str, list] = {c: [] for c in cols}
        for archive_id, content in zip(batch.column("archive_id").to_pylist(), batch.column("content").to_pylist()):
            if content is None or check_archive(content) is not None:
                continue
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    lines = [] if info.is_dir() else _split_lines(zf.read(info))
                    out["archive_id"].append(archive_id)
                    out["member"].append(info.filename)
                    out["is_dir"].append(info.is_dir())
                    out["n_lines"].append(len(lines))
                    out["first_line"].append(lines[0] if lines else None)
                    out["n_blank"].append(sum(1 for x in lines if not x.strip(WHITE_SPACE)))
                    out["n_header"].append(
                        sum(1 for x in lines if x.startswith('"STATION",') or x.startswith("STATION,") or x in ('"STATION"', "STATION"))
                    )
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def archive_members(archives: DataFrame) -> DataFrame:
    """Inventory of each member of each readable archive: kind, line count, header check, data lines."""
    raw = archives.select("archive_id", "content").mapInArrow(_member_batches, MEMBER_SCHEMA)
    kind = member_kind(F.col("member"))
    is_data = kind == "data"
    header_ok = F.coalesce(F.col("first_line") == F.lit(STANDARD_HEADER), F.lit(False))
    # Data lines are those that are neither blank nor an (embedded) header.
    n_data = F.col("n_lines") - F.col("n_blank") - F.col("n_header")
    return raw.where(~F.col("is_dir")).select(
        "archive_id",
        "member",
        kind.alias("kind"),
        "n_lines",
        F.when(is_data, header_ok).alias("header_ok"),
        F.when(is_data, n_data).alias("n_data"),
    )


def tasks_for_lines(lines: DataFrame) -> int:
    """Tasks to deal ``lines`` to, so that the share of one doesn't grow with the table."""
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // TASK_LINES))


def line_chunk() -> F.Column:
    """The chunk of its file that a line belongs to."""
    return F.coalesce(F.floor(F.col("line_no") / CHUNK_LINES), F.lit(-1))


def packed_text(lines: DataFrame, *keys: str) -> DataFrame:
    """The text of each file, named by ``keys``, as small compressed parts in order: ``(*keys, part, data)``.

    ``lines`` has ``line_no`` and ``line``.  Each line ends in a line feed, and copies of
    a line at its position count once.  A file whose only line is NULL has one part
    without data.  A long file is dealt to tasks in chunks of its lines, so that none
    sorts it whole, and what is passed on to a writer is a small share of the text.
    The lines are counted first: there are as many tasks as they need, so that a task's
    share, which it sorts in memory, doesn't grow with the table.
    """
    ordered = (
        lines.select(*keys, line_chunk().alias("chunk"), "line_no", "line")
        .repartition(tasks_for_lines(lines), *keys, "chunk")
        .sortWithinPartitions(*keys, "chunk", F.col("line_no").asc_nulls_first(), "line")
    )
    schema = StructType([*(lines.schema[k] for k in keys), StructField("part", LongType()), StructField("data", BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, kinds = [], []
        name, last, text, size, part = None, None, [], 0, 0

        def close_part() -> None:
            nonlocal text, size, part
            if name is not None and (text or part == 0):
                *file, chunk = name
                out.append((*file, (chunk << 32) + part, zlib.compress("".join(text).encode("utf-8"), 1) if text else None))
                text, size, part = [], 0, part + 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [*kinds, pa.int64(), pa.binary()], strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            kinds = batch.schema.types[:-3]
            for *key, line_no, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != name:
                    close_part()
                    name, last, part = key, None, 0
                if line is None or (line_no, line) == last:
                    continue
                last = (line_no, line)
                text += (line, "\n")
                size += len(line) + 1
                if size >= PART_CHARS:
                    close_part()
            if len(out) >= PARTS_PER_BATCH:
                yield flush()
        close_part()
        if out:
            yield flush()

    return ordered.mapInArrow(pack, schema)


def whole_texts(parts: DataFrame, *keys: str) -> DataFrame:
    """One row per file, named by ``keys``, with its whole text as ``content``; NULL for a file without lines.

    ``parts`` has the columns of :func:`packed_text` and any others, which stay.  Parts
    are put together one file at a time, after everything that moves rows is done.
    """
    kept = parts.drop("part", "data").schema
    at = [kept.names.index(k) for k in keys]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, name, found = None, None, []

        def whole() -> pa.RecordBatch:
            text = pa.array([b"".join(found) if found else None], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([*row, text], [*kept.names, "content"])

        for batch in batches:
            names = zip(*(batch.column(i).to_pylist() for i in at), strict=True)
            for i, (key, data) in enumerate(zip(names, batch.column(len(kept)), strict=True)):
                if key != name:
                    if row is not None:
                        yield whole()
                    row, name, found = [batch.column(c).slice(i, 1) for c in range(len(kept))], key, []
                if data.is_valid:
                    found.append(zlib.decompress(data.as_py()))
        if row is not None:
            yield whole()

    ordered = parts.repartition(*keys).sortWithinPartitions(*keys, "part").select(*kept.names, "data")
    return ordered.mapInArrow(unpack, StructType([*kept, StructField("content", StringType())]))


# Where a compressed part lies: file below the folder of parts, first byte and number of bytes.
PLACE = ["place", "at", "size"]


def set_aside(parts: DataFrame) -> DataFrame:
    """``parts`` with the place of their ``data`` on shared storage instead of the bytes; NULL where there are none.

    Each task appends its parts to one file beside the session's checkpoints.  Joins and
    sorts then move a few bytes per part, however much text a file or an archive has.
    """
    folder = work_dir(parts.sparkSession, "parts")
    kept = parts.drop("data").schema
    schema = StructType([*kept, StructField("place", StringType()), StructField("at", LongType()), StructField("size", LongType())])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        place, end = f"{base}/{uuid.uuid4().hex}", 0
        with files.open_output_stream(place) as out:
            for batch in batches:
                places = []
                for data in batch.column(len(kept)):
                    if not data.is_valid:
                        places.append((None, None, None))
                        continue
                    out.write(data.as_buffer())
                    size = len(data.as_buffer())
                    places.append((f"{folder}/{place.rpartition('/')[2]}", end, size))
                    end += size
                where = [pa.array([p[i] for p in places], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *where], schema.names)

    return parts.select(*kept.names, "data").mapInArrow(store, schema)


class _Parts:
    """Reads parts that were set aside; those that lie side by side are read ahead together."""

    def __init__(self):
        self.place, self.file = None, None

    def read(self, place: str, at: int, size: int) -> bytes:
        if place != self.place:
            self.close()
            files, path = fs.FileSystem.from_uri(place)
            self.place, self.file = place, io.BufferedReader(files.open_input_file(path), READ_AHEAD)
        self.file.seek(at)
        return self.file.read(size)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def _zip_writer(root: str):
    """Arrow-batch function writing sorted ``(archive, member, part, place, at, size)`` rows as zip archives."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        parts = _Parts()
        written: dict[str, list] = {"archive": [], "n_members": [], "n_bytes": []}
        state: dict = {"archive": None, "zip": None, "out": None, "tmp": None, "member": None, "handle": None, "members": 0, "bytes": 0}

        def close_member() -> None:
            if state["handle"] is not None:
                state["handle"].close()
                state["handle"] = None

        def publish() -> None:
            close_member()
            if state["zip"] is None:
                return
            state["zip"].close()
            state["out"].close()
            files.move(state["tmp"], f"{base}/{state['archive']}")
            written["archive"].append(state["archive"])
            written["n_members"].append(state["members"])
            written["n_bytes"].append(state["bytes"])
            state.update(archive=None, zip=None, tmp=None, member=None, members=0, bytes=0)

        for batch in batches:
            for archive, member, *where in zip(*(batch.column(c).to_pylist() for c in ("archive", "member", *PLACE)), strict=True):
                if archive != state["archive"]:
                    publish()
                    folder, _, name = f"{base}/{archive}".rpartition("/")
                    files.create_dir(folder)
                    state["tmp"] = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                    state["out"] = files.open_output_stream(state["tmp"])
                    state["zip"] = zipfile.ZipFile(state["out"], "w", compression=zipfile.ZIP_DEFLATED, compresslevel=ZIP_LEVEL)
                    state["archive"] = archive
                    state["member"] = None
                if member != state["member"]:
                    close_member()
                    state["handle"] = state["zip"].open(member, "w", force_zip64=True)
                    state["member"] = member
                    state["members"] += 1
                if where[0] is not None:
                    data = zlib.decompress(parts.read(*where))
                    state["handle"].write(data)
                    state["bytes"] += len(data)
        publish()
        parts.close()
        yield pa.RecordBatch.from_pydict(
            written,
            schema=pa.schema([("archive", pa.string()), ("n_members", pa.int64()), ("n_bytes", pa.int64())]),
        )

    return write


def write_zip_archives(parts: DataFrame, root: str) -> DataFrame:
    """Write ``(archive, member, part)`` rows with their ``data`` as zip files under ``root``; returns what was published.

    ``root`` is a folder or an address that every executor can reach, and
    ``archive`` a path relative to it.  Members come as :func:`packed_text` gives
    them, or as :func:`set_aside` does, which spares joins before this step the text;
    a row with NULL ``data`` creates its member without content (an empty file).
    The places of all parts of an archive go to one task, sorted by member and position,
    which streams the parts into the zip, so its memory doesn't grow with the text.  Each
    archive is written to a hidden temporary name in its final folder and renamed into
    place, so readers see either the old or the new archive, never a partial
    one.  The returned DataFrame is computed once per call of an action on it.
    """
    if "data" in parts.columns:
        parts = set_aside(parts.select("archive", "member", "part", "data"))
    # Places are few bytes for much work, so the number of tasks is set rather than left to their size.
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = parts.select("archive", "member", "part", *PLACE).repartition(tasks, "archive").sortWithinPartitions("archive", "member", "part")
    return ordered.mapInArrow(_zip_writer(root), "archive string, n_members bigint, n_bytes bigint")


def read_zip_archives(published: DataFrame, root: str) -> DataFrame:
    """``published`` rows with the ``content`` of their ``archive`` below ``root``; NULL if it can't be read.

    The rows are dealt to as many tasks as a shuffle has, since each stands for a whole archive.
    """
    columns = published.schema
    published = published.repartition(int(published.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for i, archive in enumerate(batch.column("archive").to_pylist()):
                try:
                    with files.open_input_stream(f"{base}/{archive}") as f:
                        content = f.read()
                except OSError:
                    content = None
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([content], pa.binary())], [*batch.schema.names, "content"])

    return published.mapInArrow(read, StructType([*columns, StructField("content", BinaryType())]))
