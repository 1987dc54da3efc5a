"""Toxicity scores on texts held out from training, and the label model on votes of known quality."""

import random

import numpy as np
import pytest

from stratus.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of made-up words; the invented insults begin with "zorgl" or are one of three words."""
    r = random.Random(6)
    word = lambda: "".join(r.choices("abdeinorst", k=r.randint(2, 8)))
    insult = lambda: r.choice(["Grumpf!", "blarg", "snozz", "zorgl" + word()])
    out = []
    for i in range(1500):
        words, toxic = [word() for _ in range(r.choice([10, 60, 200]))], int(i % 7 == 0)
        for _ in range(3 * toxic):
            words[r.randrange(len(words))] = insult()
        out.append((i, " ".join(words), toxic))
    return out


def test_held_out_texts(spark, rows):
    odd = [(2000, None, None), (2001, "", None), (2002, " 12 !\n", 1), (None, "zorglab blarg", 1), (5, "a second text of this id", None), (2003, "blarg snozz " + "word " * 200_000, None)]
    docs = spark.createDataFrame([(i, t, "extra", 1.0) for i, t, _ in rows + odd], "doc_id bigint, text string, votes string, Score double").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows + odd if i is None or i % 3], "doc_id bigint, toxic int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    found = {r["doc_id"]: r["predicted"] for r in got if r["doc_id"] != 5}
    unseen = [(found[i], y) for i, _, y in rows if i % 3 == 0]
    assert sum(p == y for p, y in unseen) >= 0.98 * len(unseen)
    assert found[2000] == found[2001] == 0 and found[2003] == 1


def test_one_kind_of_label_teaches_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    assert {tuple(r)[1:] for r in toxicity.toxicity_scores(docs, docs.where("toxic = 0").select("doc_id", "toxic")).collect()} == {(0.0, 0)}
    assert toxicity.toxicity_scores(docs.limit(0), docs.select("doc_id", "toxic")).collect() == []


def test_voters_who_repeat_each_other_count_once():
    """Made-up votes: three good independent voters, and five copies of a poor one."""
    r = np.random.default_rng(0)
    truth = r.random(20_000) < 0.3
    vote = lambda right: np.where(r.random(len(truth)) < right, truth, ~truth)
    poor = vote(0.6)
    votes = np.stack([*(vote(0.85) for _ in range(3)), *([poor] * 5)], 1).astype(int)
    labels = np.where(np.arange(len(truth)) < 1000, truth, -1)
    patterns, at, counts = np.unique(np.c_[votes, labels], axis=0, return_inverse=True, return_counts=True)
    p = toxicity.posteriors(patterns[:, :-1], patterns[:, -1], counts)[at.ravel()]
    majority = votes[:, :3].sum(1) >= 2
    assert ((p >= 0.5) == truth)[1000:].mean() >= (majority == truth)[1000:].mean() - 0.01
