"""A mirror that resumes after a stop, and a catalogue that readers never see half done; all files are made up."""

import datetime as dt
import hashlib
import os

import pytest
from builders import BASE, archive_rows, obs, station_file_text, station_tables, zip_bytes
from pyspark.sql import functions as F

from stratus.plans import catalogue, mirror
from test_acquire import PAGES_SCHEMA

T = dt.datetime(2024, 1, 1)


def test_a_stopped_mirror_goes_on_where_it_ended(spark, tmp_path):
    names = [f"{i}.csv" for i in range(12)] + ["..%2Fup.csv", "gone.csv"]
    html = "".join(f'<a href="{n}">x</a>' for n in names)
    pages = spark.createDataFrame([(1, 2002, "p", T, html), (2, 2003, "q", T, html)], PAGES_SCHEMA)
    lines = [obs("A", "2002-01-01T00:00:00", "1", "2")]
    files = {100 * (y - 2001) + i: (f"{BASE}/{y}/{n}", 200 if n != "5.csv" else 503, lines) for y in (2002, 2003) for i, n in enumerate(names[:-1])}
    host = mirror.served_by(*station_tables(spark, files))
    asked = []

    def failing(wanted):
        if len(asked) == 2:
            raise KeyboardInterrupt
        asked.append({r["url"] for r in wanted.collect()})
        return host(wanted)

    root = f"file://{tmp_path}/mirror"
    with pytest.raises(KeyboardInterrupt):
        mirror.mirror_files(pages, failing, root, portion=7)
    before = asked.copy()
    asked.clear()

    def counting(wanted):
        asked.append({r["url"] for r in wanted.collect()})
        return host(wanted)

    got = {r["url"]: r for r in mirror.mirror_files(pages, counting, root, portion=100).collect()}
    kept = {u for u in set.union(*before) if got[u]["ok"]}
    assert len(got) == 28 and kept and asked == [set(got) - kept]
    whole = station_file_text(lines).encode()
    for url, r in got.items():
        error = {"5.csv": "http 503", "gone.csv": "http 404", "..%2Fup.csv": "bad file name"}.get(url.rsplit("/", 1)[1])
        want = (None, None) if error else (len(whole), hashlib.sha256(whole).hexdigest())
        assert (r["ok"], r["error"], r["n_bytes"], r["sha256"]) == (error is None, error, *want)
    stored = [os.path.join(d, f) for d, _, fs in os.walk(tmp_path / "mirror" / "files") for f in fs if not f.endswith(".crc")]
    assert len(stored) == 22 and {open(p, "rb").read() for p in stored} == {whole}


def test_catalogue_editions(spark, tmp_path):
    root = f"file://{tmp_path}/store"
    a, b, c = (zip_bytes({"x.csv": text}) for text in "abc")
    name = lambda content: hashlib.sha256(content).hexdigest() + ".zip"
    first = archive_rows(spark, [(1, "1", 2002, 1, 0, T, a), (2, "2", 2002, 1, 1, T, a), (3, "3", 2003, 1, None, T, b), (4, "4", 2003, 1, 2, T, b"broken"), (5, "5", None, 1, 0, T, c)])
    read = lambda: {tuple(r) for r in catalogue.read_catalogue(spark, root).collect()}
    assert read() == set()
    catalogue.publish_catalogue(first, root)
    old = {(2002, 0, 1, name(a), len(a)), (2002, 1, 1, name(a), len(a)), (2003, None, 1, name(b), len(b))}
    assert read() == old
    objects = tmp_path / "store" / "objects"
    times = {f: os.stat(objects / f).st_mtime_ns for f in os.listdir(objects)}
    assert set(times) == {name(a), name(b)} and (objects / name(a)).read_bytes() == a

    catalogue.publish_catalogue(first, root)
    assert len(os.listdir(tmp_path / "store" / "catalogue")) == 1
    # A newer version comes in; an edition that was cut short is not read.
    os.makedirs(tmp_path / "store" / "catalogue" / "00000001")
    (objects / name(c)).write_bytes(c[:10])
    assert read() == old
    newer = first.union(archive_rows(spark, [(6, "6", 2002, 2, 0, T, c)]))
    catalogue.publish_catalogue(newer.where(F.col("year") == 2002), root)
    assert read() == {(2002, 0, 2, name(c), len(c)), (2003, None, 1, name(b), len(b))}
    catalogue.publish_catalogue(first, root)  # an older version changes nothing
    assert read() == {(2002, 0, 2, name(c), len(c)), (2003, None, 1, name(b), len(b))}
    assert (objects / name(c)).read_bytes() == c and all(os.stat(objects / f).st_mtime_ns == t for f, t in times.items())
