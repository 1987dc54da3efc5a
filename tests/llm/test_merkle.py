"""The manifest against a plain-Python tree, on small made-up rows with odd ones among them."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stratus.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, Leaf string, size int"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def around(levels, i):
    out = ""
    for level in levels[:-1]:
        run = i // 16 * 16
        out += "".join(level[run:i] + level[i + 1 : run + 16])
        i //= 16
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: one source holds most, one fits a run exactly, others have a row each; values can be null or empty."""
    r = random.Random(3)
    sources = ["hot"] * 700 + ["run"] * 16 + ["more"] * 17 + [None] * 3 + [f"s{i}" for i in range(20)] + ["ü", "", "Z"]
    r.shuffle(sources)
    texts = ["Some text", "", None, "Ünï", "long " * 3000]
    return [(i * 3, s, r.choice(["en", None]), r.choice([1, None]), r.choice(texts), "extra", 5) for i, s in enumerate(sources)]


def test_manifest_equals_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = merkle.manifest(docs, carry=["lang"]).withColumn("folded", merkle.folded("leaf")).withColumn("siblings", merkle.siblings())
    got = {r["doc_id"]: r for r in result.collect()}
    assert len(got) == len(rows)
    leaves = {r[0]: digest(*map(written, r[:5])) for r in rows}
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ids = {name: sorted(r[0] for r in rows if r[1] == name) for name in names}
    trees = {name: climb([leaves[i] for i in ids[name]]) for name in names}
    top = climb([trees[name][-1][0] for name in names])
    for g, name in enumerate(names):
        for k, i in enumerate(ids[name]):
            want = (leaves[i], trees[name][-1][0], top[-1][0], top[-1][0], around(trees[name], k) + around(top, g))
            assert tuple(got[i][c] for c in ("leaf", "subroot", "root", "folded", "siblings")) == want
    assert {i: got[i]["lang"] for i in got} == {r[0]: r[2] for r in rows}


def test_changed_rows_lead_to_another_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.when(F.col("doc_id") % 2 == 0, merkle.leaf("doc_id", F.upper("text"))).otherwise(merkle.leaf("doc_id", "text")))
    checked = merkle.manifest(docs, columns=["doc_id", "text"], carry=["received"])
    agree = {r[0]: r[1] for r in checked.select("doc_id", merkle.folded("received") == F.col("root")).collect()}
    assert agree == {r[0]: r[0] % 2 != 0 or (r[4] or "").upper() == (r[4] or "") for r in rows}


def test_repeated_null_and_no_rows(spark):
    odd = spark.createDataFrame([(None, None, None, None, None, None, None), (1, "a", "en", 1, "x", "", 1), (1, "a", "en", 1, "x", "", 1), (1, "a", "en", 1, "y", "", 1)], SCHEMA)
    got = merkle.manifest(odd).withColumn("folded", merkle.folded("leaf")).collect()
    assert len(got) == 4 and len({r["root"] for r in got} | {r["folded"] for r in got}) == 1 and len({r["leaf"] for r in got}) == 3
    assert merkle.manifest(odd.limit(0)).collect() == []
