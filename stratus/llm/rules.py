"""Quality rules whose cut-offs are certified to reject few good documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import free_name
from stratus.session import saved

# From lenient to strict; a document fails a rule when its score is above the cut-off.
CUTOFFS = [4 * 0.75**i for i in range(24)]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` and its loops refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def repeated_words(word_list: Column) -> Column:
    """Number of words inside a 3-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hashes.  Only a text that repeats a window at
    all sorts its windows to find where they are.
    """

    def count(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            def again(x: Column, i: Column) -> Column:
                same = lambda j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
                return same(i - 1) | same(i + 1)

            found = F.transform(F.filter(ordered, again), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
            return F.size(F.array_distinct(F.flatten(found)))

        numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(F.array_sort(numbered), places))

    hashes = let(word_list, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2))))
    return let(hashes, count)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that are equal to an earlier line."""
    full = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    return let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """(id, stratum, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals) of every document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"), text.alias("text"), words(text).alias("words"))
    whole = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": repeated_lines(F.col("text")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_capitals": F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", "")),
    }
    return split.select("id", "stratum", *(v.cast("long").alias(k) for k, v in whole.items()))


# What each rule compares: a measure, the measure it is a share of, and a factor.
RULES = {"symbols": ("n_symbols", "n_words", 1), "capitals": ("n_capitals", "word_chars", 1), "repeats": ("n_repeat_words", "n_words", 1), "lines": ("n_dup_lines", "n_words", 10)}


def _scores() -> Column:
    """One score per rule; the higher, the worse."""
    score = lambda part, whole, factor: F.col(part) / F.greatest(F.col(whole), F.lit(1)) * factor
    return F.array(*(F.struct(F.lit(k).alias("rule"), score(*v).alias("score")) for k, v in RULES.items()))


def _log_gamma(x: Column) -> Column:
    """Stirling's series after a shift by 8, exact to about 1e-12."""
    small = sum((F.log(x + i) for i in range(8)), F.lit(0.0))
    y = x + 8
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - small


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials; 1 where ``k`` is not below the mean.

    The terms fall quickly from ``k`` downwards, so a few standard deviations of them are summed.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(k, F.ceil(12 * F.sqrt(n * p)) + 40).cast("int")))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * F.greatest(k - i + 1, F.lit(0.0)) / (n - k + i) * ((1 - p) / p)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    series = F.aggregate(steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")), add, lambda s: s["sum"])
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), top * series))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.1) -> DataFrame:
    """(stratum, rule, cutoff): cut-offs that together reject at most a share ``risk`` of a stratum's good documents.

    ``labels`` has rows (id, good).  A third of them, by a hash of the id, proposes for
    each rule the cut-off that best separates good from bad documents, the most lenient
    of equals, among those that leave the rules room for half the risk.  All rules of a stratum then go from the most lenient cut-offs to the
    proposed ones in equal steps.  Each step is a test on the others: it is certified
    if so few good documents would be rejected by any rule only with small probability,
    were the true share above ``risk``.  The tests stop at the first that fails, and
    ``error`` is divided among the strata, so with probability 1 - ``error`` every
    stratum's verdict keeps its promise.  A stratum without a certified step has no cut-offs.
    """
    last = len(CUTOFFS) - 1
    # The first cut-off that a document is above; one more than the last if there is none.
    step = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c >= F.col("x.score")))
    known = measured.join(labels.toDF("label_id", "good"), F.col("id") == F.col("label_id")).withColumn("x", F.explode(_scores()))
    known = known.select("stratum", "id", "good", (F.pmod(F.xxhash64("id"), F.lit(3)) > 0).alias("tests"), "x.rule", step.alias("step"))

    counts = known.where("not tests").groupBy("stratum", "rule", "step").agg(F.sum(F.col("good").cast("int")).alias("good"), F.sum((~F.col("good")).cast("int")).alias("bad"))
    rule = Window.partitionBy("stratum", "rule")
    share = lambda c: F.sum(c).over(rule.orderBy("step")) / F.greatest(F.sum(c).over(rule), F.lit(1))
    room = risk / 2 / len(RULES)
    gains = counts.withColumn("lost", share("good")).withColumn("gain", share("bad") - F.col("lost")).where((F.col("step") <= last) & (F.col("lost") <= room))
    proposed = gains.groupBy("stratum", "rule").agg(F.max(F.struct("gain", (-F.col("step")).alias("step"))).alias("best")).where("best.gain > 0")
    proposed = proposed.select(F.col("stratum").alias("name"), F.col("rule").alias("of"), (-F.col("best.step")).alias("most"))

    # Step j of a stratum puts each rule at its share j / last of the way; a document is rejected from `level` on.
    level = F.when(F.col("step") <= F.col("most"), F.coalesce(F.ceil(F.try_divide(F.col("step") * last, F.col("most"))), F.lit(0)))
    tested = known.where("tests and good").join(proposed, F.col("stratum").eqNullSafe(F.col("name")) & (F.col("rule") == F.col("of")), "left")
    tested = tested.groupBy("stratum", "id").agg(F.min(level).alias("level")).groupBy("stratum", "level").agg(F.count("*").alias("n"))
    levels = tested.groupBy("stratum").agg(F.sum("n").alias("n"), F.collect_list(F.struct("level", "n")).alias("hits"), F.count("*").over(Window.partitionBy()).alias("strata"))
    rejected = lambda j: F.aggregate("hits", F.lit(0).cast("bigint"), lambda sum_, h: sum_ + F.when(h["level"] <= j, h["n"]).otherwise(0))
    chain = levels.select("stratum", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("j"), "n", "hits", "strata")
    chain = chain.withColumn("failed", binomial_tail(rejected(F.col("j")), F.col("n"), risk) > error / F.col("strata"))
    certified = chain.groupBy("stratum").agg(F.coalesce(F.min(F.when(F.col("failed"), F.col("j"))), F.lit(last + 1)).alias("j")).where("j > 0")
    place = F.floor(F.col("most") * (F.col("j") - 1) / last).cast("int")
    return certified.join(proposed, F.col("stratum").eqNullSafe(F.col("name"))).select("stratum", F.col("of").alias("rule"), F.get(F.array(*map(F.lit, CUTOFFS)), place).alias("cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", **options) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of every document.

    A document with fewer than 50 words, or with more than half of its words in
    repeated 3-word windows, fails outright.  Any other is kept unless it is above
    a certified cut-off of its stratum (see :func:`certified_cutoffs` for
    ``options``), whose promise is for the good documents that don't fail outright.  A null text has no words.  A stratum with too few labelled
    documents, null included, has no cut-offs.  Rows with null or repeated ids get a
    row each.
    """
    measured = saved(measures(docs, id_col, text_col, stratum_col), "measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cutoffs = certified_cutoffs(measured.where(~failed), labels, **options)
    limits = saved(cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")).withColumnRenamed("stratum", "name"), "cutoffs")
    joined = measured.join(limits, F.col("stratum").eqNullSafe(F.col("name")), "left")
    above = F.exists(_scores(), lambda x: F.coalesce(x["score"] > F.col("limits")[x["rule"]], F.lit(False)))
    return joined.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~above).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that the rules keep; of rows that repeat an id, those stay whose id has a kept row."""
    name = free_name(docs, "kept_id")
    kept = quality_verdicts(docs, labels, id_col=id_col, **options).where("kept").select(F.col(id_col).alias(name))
    return docs.join(kept, docs[id_col].eqNullSafe(kept[name]), "left_semi")
