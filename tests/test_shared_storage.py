"""Results must not depend on how a folder is addressed, on the size of the input, or on an odd archive."""

import datetime as dt
import io
import zipfile

import pytest

from builders import archive_rows, obs, station_file_text, zip_bytes
from stratus.operators.components import components
from stratus.sources import archives, listings
from stratus.streaming import archives as stream


@pytest.mark.parametrize("n", [2, 300])
def test_a_chain_of_any_length_is_one_component(spark, n):
    links = spark.createDataFrame([(i, i + 1) for i in range(n)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, n + 1)}


ANCHORS = {  # made up for the test
    '<a title="a>b" href="gt.csv">x</a>': ["gt.csv"],
    '<a title="see href=fake.csv" href="real.csv">x</a>': ["real.csv"],
    '<a class="x"href="y.csv">x</a>': ["y.csv"],
    "<a href>x</a>": [""],
    "<A HREF='q.csv' download>x</A><a name=n>x</a><a data-href=no.csv>x</a>": ["q.csv"],
    "<abbr href=no.csv>x</abbr><a/href=s.csv>x</a>": ["s.csv"],
}


def test_links_as_an_html_parser_sees_them(spark):
    pages = spark.createDataFrame([(i, 2002, html) for i, html in enumerate(ANCHORS)], "page_id bigint, year int, html string")
    got = {i: [] for i in range(len(ANCHORS))}
    for r in listings.listing_page_links(pages).orderBy("page_id", "pos").collect():
        got[r["page_id"]].append(r["href"])
    assert list(got.values()) == list(ANCHORS.values())


def test_an_encrypted_archive_is_reported_not_fatal():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("a.csv", "x")
    raw = bytearray(buffer.getvalue())
    raw[6] |= 1  # the flag for encryption, in the member's header and in the directory
    raw[raw.index(b"PK\x01\x02") + 8] |= 1
    assert "RuntimeError" in archives.check_archive(bytes(raw))


def test_stream_into_a_uri_keeps_its_results(spark, tmp_path):
    line = obs("S", "2002-01-01T00:00:00", "1.0", "2.0", dry="10")
    drop = archive_rows(spark, [(1, "lcd/2002/2002-v1-b0000.zip", 2002, 1, 0, dt.datetime(2024, 1, 1), zip_bytes({"A.csv": station_file_text([line])}))])
    drop.write.parquet(str(tmp_path / "drop"))
    for out in (str(tmp_path / "plain"), f"file://{tmp_path}/uri"):  # each with its own default checkpoint
        stream.run_archive_stream(stream.drop_table_stream(spark, str(tmp_path / "drop")), out).awaitTermination()
        assert [r["DryBulbTemperature"] for r in stream.current_monthly(spark, out).collect()] == [10.0]
        assert stream.read_table(spark, out, "redeliveries").count() == 0
