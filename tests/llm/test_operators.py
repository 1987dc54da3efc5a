"""Each operator against a plain-Python version, on small made-up texts with odd rows among them."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import bpe, context_tree, exact, language, lines, mixing, near, rules, substrings, weak_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, Kept_ID string"


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, exact and near copies, a shared passage, junk, null, empty and one-word texts."""
    r = random.Random(5)
    syllables = {"en": ["th", "er", "on", "an", "sh"], "de": ["sch", "ein", "ü", "ung", "ach"]}
    text = lambda lang, n: " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 4))) for _ in range(n))
    out = []
    for i in range(120):
        lang = "de" if i % 3 == 0 else "en"
        out.append([i, text(lang, r.choice([5, 60, 90, 150])) + ".\n" + text(lang, 20), lang, r.choice(["a", "b", None])])
    passage = text("en", 60)
    for i in (7, 20, 33, 90):
        out[i][1] += "\n" + passage + "\nend " + str(i)
    for i in range(40, 52):
        words = out[40][1].split(" ")
        words[r.randrange(len(words))] = "edited"
        out[i][1] = " ".join(words) if i % 2 else out[40][1].upper()
    odd = [[200, None, None, None], [201, "", "en", "a"], [202, " \n\t ", "de", "b"], [203, "one", "en", "a"], [204, "x" * 5000, "en", "a"], [205, "42 !!", None, "b"], [None, "no id at all", "en", None]]
    return [(*x, "extra") for x in out + odd]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_exact_copies(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(small(text), []).append(i)
    want = {i: (max(g, key=lambda x: -1 if x is None else x), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact.exact_copies(docs)
    assert by_id(got, "keep_id", "group_size", "text_sha256") == want
    assert got.where("kept").count() == len(groups)


def test_earlier_strings(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in sorted((r for r in rows if r[0] is not None)):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + d for k, w in enumerate(windows) if w in seen for d in range(50)}
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
        seen.update(windows)
    got = by_id(substrings.without_earlier_strings(docs, bucket_size=700), "n_bytes", "n_removed", "n_spans", "kept")
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items() if k is not None} == want
    assert sum(v[1] for v in want.values()) > 5000


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_groups(docs, rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(small(text))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    ids = [i for i in sets if i is not None and sets[i]]
    link = {i: [j for j in ids if i != j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in ids}
    want = {}
    for i in sorted(sets, key=lambda x: (x is None, x)):
        todo = [] if i in want else [i]
        while todo:
            j = todo.pop()
            if j not in want:
                want[j] = (len(sets[j]), i, len(link.get(j, [])))
                todo += link.get(j, [])
    got = by_id(near.near_groups(docs, width=width, percent=percent), "n_shingles", "component_id", "n_links")
    assert {k: v for k, v in got.items() if k is not None} == {k: v for k, v in want.items() if k is not None}


def test_near_groups_tells_rows_of_one_id_apart(spark):
    """Made-up texts: x links with b, but not with a, which shares an id with b."""
    words = [f"w{i}" for i in range(100)]
    x, b, a = " ".join(words), " ".join([*words[:-1], "end"]), " ".join([*"1234567", *words[7:]])
    data = [(0, b), (1, b), (1, a), (1, a), (2, x), (None, x)]
    got = near.near_groups(spark.createDataFrame(data, "doc_id bigint, text string"), width=3, percent=90)
    assert sorted(map(tuple, got.select("doc_id", "component_id", "n_links").collect()), key=str) == sorted(
        [(0, 0, 3), (1, 0, 3), (1, 1, 1), (1, 1, 1), (2, 0, 3), (None, 0, 3)], key=str
    )


def test_unlike_texts_with_common_phrases_are_not_compared(spark):
    """Made-up texts of 400 words: any two have several phrases in common, and only the last is a near copy of another."""
    draw = random.Random(5)
    texts = []
    for i in range(300):
        parts = [[f"phrase{k}word{j}" for j in range(6)] for k in draw.sample(range(120), 40)]
        texts.append([w for n, part in enumerate(parts) for w in [*part, *(f"own{i}x{n}x{j}" for j in range(4))]])
    texts.append([*texts[7][:-3], "another", "end"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    pairs = near._candidates(docs, "text", 5, near.Columns(80, np.zeros(0, np.uint64)), 8).where("not many").count()
    assert 1 <= pairs < len(texts) // 3
    linked = near.near_groups(docs, width=5, percent=80).where("n_links > 0").select("doc_id", "component_id").collect()
    assert sorted(map(tuple, linked)) == [(7, 7), (300, 7)]


def test_rows_are_tied_through_others_and_unlike_ones_stay_apart():
    """Made-up n-gram sets: a chain of four, of which only neighbours are similar, a longer relative, and a stranger."""
    draw = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [draw[0:500], draw[40:540], draw[2000:2500], draw[80:580], draw[120:620], draw[80:690]]
    size = np.array([len(s) for s in sets])
    assert near.kin([near.parities(s) for s in sets], size, 80).tolist() == [0, 0, 2, 0, 0, 0]


def test_mix_follows_weights(docs, spark, rows):
    weights = spark.createDataFrame([("a", 5), ("b", 1), (None, 2)], "source string, weight int")
    got = mixing.mix(docs, weights, share=1.5, most_passes=2).collect()
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in got} == sizes and {r["passes"] for r in got} <= {0, 1, 2}
    targets = {(r["source_size"], r["target"]) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(sizes.values()))
    for size, target in targets:
        taken = sum(r["size"] * r["passes"] for r in got if r["source_size"] == size)
        assert target <= 2 * size and abs(taken - target) <= max(sizes.values())
    mixed = mixing.mixed_documents(docs, weights, share=1.5, most_passes=2)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: r["passes"] for r in got if r["passes"]})


def test_quality_measures(docs, rows):
    def measure(text):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        full = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(again)

    labels = docs.select("doc_id", F.lit(True)).where("doc_id < 0")
    got = by_id(rules.quality_verdicts(docs, labels), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text, *_ in rows:
        want = measure(text)
        failed = want[0] < 50 or 2 * want[4] > want[0]
        assert got[i] == (*want, failed, not failed)


def test_binomial_tail(spark):
    cases = [(0, 10, 0.1), (3, 100, 0.1), (7, 1000, 0.02), (150, 10_000, 0.02), (5, 20, 0.1)]
    for k, n, p in cases:
        exact_tail = 1.0 if k >= n * p else sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if n < 5000 else None
        got = spark.range(1).select(rules.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert got == pytest.approx(exact_tail, rel=1e-8) if exact_tail is not None else 0 < got < 0.001


def test_cutoffs_reject_junk_and_few_good(spark):
    r = random.Random(1)
    word = lambda: "".join(r.choices("abcdefg", k=6))
    data = [(i, " ".join(word() + ("###" if i % 5 == 0 else "") for _ in range(60)), "en", i % 5 != 0) for i in range(1500)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, lang string, good boolean")
    got = rules.quality_verdicts(docs, docs.select("doc_id", "good")).join(docs, "doc_id").groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, got)) == {True: 1.0, False: 0.0}


def test_all_rules_together_keep_the_promised_risk(spark):
    """Made-up measures: four separate groups of good documents, each high on one rule, and few bad ones."""
    r = random.Random(2)
    names = ["n_symbols", "n_capitals", "n_repeat_words", "n_dup_lines"]
    data = []
    for i in range(40_000):
        bad, odd = r.random() < 0.1, r.random()
        high = names if bad else [names[int(odd / 0.015)]] if odd < 0.06 else []
        data.append((i, "en", 1000, 1000, *(900 if n in high else 1 for n in names), not bad))
    measured = spark.createDataFrame(data, "id bigint, stratum string, n_words bigint, word_chars bigint, " + ", ".join(f"{n} bigint" for n in names) + ", good boolean")
    labels, rest = measured.where("id < 20000").select("id", "good"), measured.where("id >= 20000 and good")
    for risk, share in ((0.02, 0.0), (0.3, 0.06)):
        cutoffs = {c["rule"]: c["cutoff"] for c in rules.certified_cutoffs(measured.drop("good"), labels, risk=risk).collect()}
        above = F.exists(rules._scores(), lambda x: F.coalesce(x["score"] > F.create_map(*(F.lit(v) for kv in (cutoffs or {"": 0.0}).items() for v in kv))[x["rule"]], F.lit(False)))
        rejected = rest.where(above).count() / rest.count()
        assert rejected <= risk and rejected == pytest.approx(share, abs=0.01)


def test_a_text_of_equal_lines(spark):
    texts = [(1, "same line\n" * 100_000), (2, "x\nsame line\nsame line\ny")]
    got = by_id(lines.without_repeated_runs(spark.createDataFrame(texts, "doc_id bigint, text string"), count_as="gone"), "text", "gone")
    assert got[1] == ("same line\n", 99_999) and got[2][0].split("\n")[0] == "x"


def test_repeated_runs_of_lines(spark, docs, rows):
    got = by_id(lines.without_repeated_runs(docs), "text")
    seen = set()
    for i, text, *_ in sorted((r for r in rows if r[0] is not None)):
        assert (got[i] is None) == (text is None)
        for line in text.split("\n") if text is not None else []:
            assert line in seen or line in got[i].split("\n")  # a first copy stays
            if len(line.split()) >= 50 and line in seen:
                assert line not in got[i].split("\n")
        seen.update((text or "").split("\n"))
    assert got[None] == "no id at all"


def test_long_runs_go_whole_whatever_their_lines_match(spark):
    """Made-up lines; a common line inside a repeated passage has its first copy elsewhere."""
    r = random.Random(9)
    line = lambda n: " ".join("".join(r.choices("abcdefgh", k=7)) for _ in range(n))
    data, want, stay = [], {}, {}
    for case in range(0, 400, 4):
        x, b, y = (line(n) for n in r.choice([(20, 30, 20), (30, 10, 30), (5, 40, 12), (45, 30, 4)]))
        texts = [[line(9), b, line(9)], [line(9), x, b, y, line(9)], [line(9), x, b, y, line(9)]]
        data += [(case + i, "\n".join(t)) for i, t in enumerate(texts)]
        want[case], want[case + 2], stay[case + 1] = data[-3][1], texts[2][0] + "\n" + texts[2][-1], (x, y)
    got = by_id(lines.without_repeated_runs(spark.createDataFrame(data, "doc_id bigint, text string")), "text")
    assert {i: got[i] for i in want} == want
    assert all(x in got[i] and y in got[i] for i, (x, y) in stay.items())


def test_tokens_are_those_of_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    got = by_id(bpe.encode_documents(docs, path), "ids", "decoded")
    with open(path) as f:
        tree = bpe.Encoder(f.read(), leaf=16, window=2)
    for i, text, *_ in rows:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i][0], "<u4").tolist() == want == np.frombuffer(tree.encode((text or "").encode()), "<u4").tolist()
        assert got[i][1] == whole.decode(want, skip_special_tokens=False)


def test_languages_of_unseen_texts(docs, rows):
    got = by_id(language.identify(docs, language.train(docs.where("doc_id % 2 = 0"))), "lang_pred", "score")
    assert all(got[i][0] == lang for i, _, lang, *_ in rows if i is not None and i < 120 and i % 2 and not 40 <= i < 52)
    assert [got[i] for i in (200, 201, 202, 205)] == [("und", 0.0)] * 4
    assert {v for v, _ in by_id(language.identify(docs, language.train(docs.where("false"))), "lang_pred", "score").values()} == {"und"}


def test_more_than_64_languages(spark):
    """Made-up languages, each with syllables of its own."""
    r = random.Random(4)
    syllables = {f"l{k:02}": ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)] for k in range(70)}
    data = [(i, " ".join("".join(r.choices(syllables[lang], k=2)) for _ in range(80)), lang) for i, lang in enumerate([*syllables] * 4)]
    made_up = spark.createDataFrame(data, "doc_id bigint, text string, lang string")
    got = by_id(language.identify(made_up, language.train(made_up.where("doc_id < 210"))), "lang_pred")
    assert got == {i: lang for i, _, lang in data}


def test_language_model_scores(docs, rows):
    training = [small(t) for i, t, *_ in rows if i is not None and i % 5]
    counts = Counter(w for t in training for w in [*WORD.findall(t), None])
    n, v = sum(counts.values()), len(counts)
    scored = context_tree.score_documents(docs, docs.where("doc_id % 5 > 0"), common_word=0.01, buckets=3)
    got = by_id(scored, "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, text, *_ in rows:
        tokens = [*WORD.findall(small(text)), None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert got[i][:3] == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert got[i][3] == pytest.approx(base) and got[i][4] < 0


def test_scores_use_every_context_of_the_corpus(docs, rows):
    def keys(texts):
        data = "".join(texts).encode()
        return context_tree._keys(np.frombuffer(data, np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)]))[0]

    names, n = np.unique(keys([small(t) for i, t, *_ in rows if i is not None and i % 5]), return_counts=True)
    tree = context_tree.ContextTree(names, n)
    want = {i: tree.score(keys([small(t)])).sum() for i, t, *_ in rows}
    for most, buckets in ((64, 3), (1 << 20, 8)):
        got = by_id(context_tree.score_documents(docs, docs.where("doc_id % 5 > 0"), most_contexts=most, buckets=buckets), "score")
        assert got == pytest.approx(want, rel=1e-5)


def test_next_byte_probabilities_add_up():
    data = np.frombuffer(b"the cat sat on the mat and the rat sat on the cat", np.uint8)
    keys, _ = context_tree._keys(data, np.array([0, len(data)]))
    names, n = np.unique(keys, return_counts=True)
    tree = context_tree.ContextTree(names, n.astype(float))
    contexts = (names >> np.uint64(8))[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)
    assert (10 ** tree.score(contexts.ravel())).reshape(-1, 256).sum(1) == pytest.approx(1, abs=0.01)


def test_weak_labels_find_faults(spark):
    r = random.Random(3)
    word = lambda: "".join(r.choices(["th", "er", "on", "an", "sh", "ti"], k=r.randint(1, 4)))
    faults = [lambda t: t, lambda t: t, lambda t: t, lambda t: t, lambda t: t.replace(" ", "### "), lambda t: t.upper().replace(" ", "!! ")]
    data = [(i, faults[i % 6](" ".join(word() for _ in range(120)) + ". ")) for i in range(600)] + [(900, None), (901, "")]
    got = by_id(weak_labels.quality_scores(spark.createDataFrame(data, "doc_id bigint, text string")), "kept")
    assert all(got[i] == (i % 6 < 4) for i in range(600)) and not got[900] and not got[901]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    weights = spark.createDataFrame([], "source string, weight int")
    labels = none.select("doc_id", F.lit(True))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for df in (exact.exact_copies(none), substrings.without_earlier_strings(none), near.near_groups(none), mixing.mix(none, weights), rules.quality_verdicts(none, labels), lines.without_repeated_runs(none), bpe.encode_documents(none, path), context_tree.score_documents(none, none), weak_labels.quality_scores(none)):
        assert df.count() == 0
