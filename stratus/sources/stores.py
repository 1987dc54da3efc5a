"""Writing files to any storage address from executors."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def store_files(files: DataFrame, root: str) -> DataFrame:
    """Store each ``content`` under its ``path`` below ``root``; returns the other columns with ``n_bytes`` and ``sha256``.

    A file appears under its name only when it is whole, and replaces one that was
    there; a repeated task stores the same again.  Rows without a path store nothing.
    """
    kept = files.drop("content").schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for i, (path, content) in enumerate(zip(batch.column("path"), batch.column("content"), strict=True)):
                path, size, digest = path.as_py(), None, None
                if path is not None:
                    content = content.as_py()
                    folder, _, name = f"{base}/{path}".rpartition("/")
                    part = f"{folder}/.{uuid.uuid4().hex}.tmp"
                    storage.create_dir(folder)
                    with storage.open_output_stream(part) as out:
                        out.write(content)
                    storage.move(part, f"{folder}/{name}")
                    size, digest = len(content), hashlib.sha256(content).hexdigest()
                columns = [batch.column(c).slice(i, 1) for c in kept.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([size], pa.int64()), pa.array([digest], pa.string())], [*kept.names, "n_bytes", "sha256"])

    rows = files.select(*kept.names, F.col("content").cast("binary"))
    return rows.mapInArrow(write, StructType([*kept, StructField("n_bytes", LongType()), StructField("sha256", StringType())]))


def store_objects(objects: DataFrame, root: str) -> DataFrame:
    """Store each ``content`` as the object ``name`` below ``root``; returns ``(name, stored)``.

    An object that is already there whole is left alone (``stored`` is false).  Objects
    are written under their own name and never renamed, so that any storage will do;
    one cut short by a stop is shorter than its content and written again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(root)
        storage.create_dir(base)
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                missing = storage.get_file_info(f"{base}/{name}").size != len(content)
                if missing:
                    with storage.open_output_stream(f"{base}/{name}") as out:
                        out.write(content)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([missing])], ["name", "stored"])

    return objects.select("name", "content").mapInArrow(write, "name string, stored boolean")


def finished_tables(root: str) -> list[str]:
    """Names of the tables below ``root`` whose writing came to its end, oldest first by name."""
    storage, base = fs.FileSystem.from_uri(root)
    found = storage.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
    return sorted(i.path.split("/")[-2] for i in found if i.path.endswith("/_SUCCESS"))
