"""Files of any length are passed on in small parts; all texts are made up for the tests."""

import hashlib
import os
import zipfile
import zlib

from pyspark.sql import functions as F

from builders import FILE_LINES_SCHEMA, STATION_FILES_SCHEMA
from stratus.plans import acquire, folders
from stratus.schema import STANDARD_HEADER
from stratus.sources import archives, results, stores

LONG = [(1, n, f"line {n} " + "x" * 90) for n in range(1, 3001)]


def test_a_long_file_is_whole_again(spark):
    lines = spark.createDataFrame([*LONG, *LONG[500:900], (2, 1, "short"), (3, 1, None)], FILE_LINES_SCHEMA)
    parts = archives.packed_text(lines, "file_id")
    assert parts.where("file_id = 1").count() > 3
    got = {r["file_id"]: r["content"] for r in archives.whole_texts(parts.withColumn("more", F.lit(1)), "file_id").collect()}
    assert got == {1: "".join(f"{line}\n" for _, _, line in LONG), 2: "short\n", 3: None}


def test_a_long_file_is_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_LINES", 100)
    parts = archives.packed_text(spark.createDataFrame([*LONG, *LONG[500:900]], FILE_LINES_SCHEMA).repartition(4), "file_id")
    assert parts.count() == 31
    assert archives.whole_texts(parts, "file_id").first()["content"] == "".join(f"{line}\n" for _, _, line in LONG)


def test_a_long_member_is_split_piece_by_piece(monkeypatch):
    monkeypatch.setattr(archives, "PIECE_BYTES", 3000)
    lines = [STANDARD_HEADER, *(f"é{n}" * (n % 50) for n in range(2000)), "last"]
    text = "\r\n".join(lines).encode()
    packer = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    for content, deflated in ((text, False), (packer.compress(text) + packer.flush(), True)):
        pieces = archives._text_pieces(content, deflated)
        assert len(pieces) > 10 and max(len(zlib.decompress(p["data"])) for p in pieces) < 7000
        got = [(p["first"] + i, line) for p in pieces for i, line in enumerate(archives._split_lines(zlib.decompress(p["data"])))]
        assert got == list(enumerate(lines, 1))
    assert archives._text_pieces(b"a,b\n1,2\n", False) == archives._text_pieces(b"", False) == []


def test_archives_are_written_from_compressed_parts(spark, tmp_path):
    parts = archives.packed_text(spark.createDataFrame(LONG, FILE_LINES_SCHEMA), "file_id")
    members = parts.select(F.lit("a.zip").alias("archive"), F.lit("long.csv").alias("member"), "part", "data")
    archives.write_zip_archives(members, str(tmp_path)).collect()
    with zipfile.ZipFile(tmp_path / "a.zip") as z:
        assert z.read("long.csv").decode() == "".join(f"{line}\n" for _, _, line in LONG)


def test_text_is_set_aside_before_archives_are_sorted(spark, tmp_path):
    lines = spark.createDataFrame([*LONG, (2, 1, "short"), (3, 1, None)], FILE_LINES_SCHEMA)
    parts = archives.set_aside(archives.packed_text(lines, "file_id"))
    assert [f.name for f in parts.schema] == ["file_id", "part", "place", "at", "size"]
    members = parts.withColumns({"archive": F.lit("a.zip"), "member": F.concat("file_id", F.lit(".csv"))})
    archives.write_zip_archives(members, str(tmp_path)).collect()
    with zipfile.ZipFile(tmp_path / "a.zip") as z:
        got = {name: z.read(name).decode() for name in z.namelist()}
    assert got == {"1.csv": "".join(f"{line}\n" for _, _, line in LONG), "2.csv": "short\n", "3.csv": ""}


def test_sizes_are_counted_without_moving_text(spark):
    files = spark.createDataFrame([], STATION_FILES_SCHEMA)
    plan = acquire.pack_plan(files, spark.createDataFrame(LONG[:1], FILE_LINES_SCHEMA).repartition(1))
    aggregates = [x for x in plan._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [file_id" in x]
    assert not any("line#" in x.split("], [")[0] for x in aggregates)


def test_storing_files_keeps_the_record_of_each(spark, tmp_path):
    rows = [("a/b.csv", True, "text"), (None, False, None)]
    stored = stores.store_files(spark.createDataFrame(rows, "path string, ok boolean, content string"), str(tmp_path))
    got = {tuple(r) for r in stored.select("path", "ok", "n_bytes", "sha256").collect()}
    assert got == {("a/b.csv", True, 4, hashlib.sha256(b"text").hexdigest()), (None, False, None, None)}
    assert (tmp_path / "a" / "b.csv").read_text() == "text"


def test_a_folder_file_is_split_once(spark, tmp_path):
    os.makedirs(tmp_path / "2002")
    (tmp_path / "2002" / "a.csv").write_text("x\ny\n")
    lines = folders.read_year_folders(spark, str(tmp_path))
    assert [(r["line_no"], r["line"], r["header_ok"]) for r in lines.collect()] == [(1, "x", False), (2, "y", False), (3, "", False)]
    assert lines.where("not header_ok")._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1


def test_results_are_computed_once_to_be_checked(spark, tmp_path):
    rows = spark.range(50).select("id", F.expr("uuid()").alias("u"), F.array(F.lit(None), F.col("id")).alias("list"))
    assert results.write_checked(rows, str(tmp_path / "r")).count() == 50
