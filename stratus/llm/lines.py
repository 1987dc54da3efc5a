"""Removal of passages that repeat earlier lines, found by winnowing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.rules import let
from stratus.llm.storage import free_name
from stratus.session import saved


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_words: int = 50) -> DataFrame:
    """(id, removed): for each document with later copies of earlier lines, the places (from 0) of those lines.

    The guarantee: any run of whole lines with ``run_words`` words or more that also
    stands earlier, in a document with a smaller id or higher up in the same one,
    is found whole.  Of shorter runs, those around a shared fingerprint are found.

    A gram is a line with those that start within the next ``run_words`` / 2 words.
    Of the grams that start within so many words of a line, the one with the smallest
    hash is a fingerprint; since it depends on the run alone, both copies choose
    the same.  Each fingerprint is laid beside the one before it in its own document or,
    if it is the first there, beside its earliest occurrence, and the match is extended
    line by line both ways; so a line repeated many times is compared with its
    neighbour only.  That occurrence may have other neighbours than a later one, so
    :func:`_long_runs` then looks up whole runs.
    Only lines that are equal to an earlier line go, so the first copy of
    everything stays.
    """
    half = run_words // 2
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)).alias("place", "line"))
    lines = lines.select("id", "place", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).where("words > 0 and id is not null")
    order = Window.partitionBy("id").orderBy("place")
    lines = lines.withColumn("start", F.sum("words").over(order) - F.col("words")).withColumn("n", F.row_number().over(order))
    near = Window.partitionBy("id").orderBy("start").rangeBetween(0, half - 1)
    gram = F.when(F.max(F.col("start") + F.col("words")).over(near) - F.col("start") >= half, F.xxhash64(F.collect_list("hash").over(near)))
    lines = saved(lines.withColumn("gram", gram), "lines")

    window = Window.partitionBy("id").orderBy("start").rangeBetween(0, half)
    least = F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "n"))).over(window)
    prints = lines.select("id", least.alias("x")).where("x is not null").select("id", "x.*").distinct()
    prints = prints.withColumn("before", F.lag("n").over(Window.partitionBy("id", "gram").orderBy("n")))
    first = prints.groupBy("gram").agg(F.min(F.struct("id", "n")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    source = F.when(F.col("before").isNull(), F.col("first.id")).otherwise(F.col("id"))
    shared = prints.join(first, "gram").select("id", "n", source.alias("source"), (F.col("n") - F.coalesce("before", "first.n")).alias("shift"))
    shared = saved(shared, "matches")
    matches = shared.where("id <> source or shift <> 0")

    beside = lines.select("id", "n", "place", "hash").join(matches.select("id", "source", "shift").distinct(), "id")
    earlier = lines.select(F.col("id").alias("source"), F.col("n").alias("m"), "hash")
    equal = beside.withColumn("m", F.col("n") - F.col("shift")).join(earlier, ["source", "m", "hash"])
    equal = equal.join(matches.withColumn("found", F.lit(1)), ["id", "source", "shift", "n"], "left")
    along = Window.partitionBy("id", "source", "shift").orderBy("n")
    runs = equal.withColumn("run", F.col("n") - F.row_number().over(along))
    whole = Window.partitionBy("id", "source", "shift", "run")
    around = runs.withColumn("found", F.max("found").over(whole)).where("found = 1").select("id", "place")
    # Both copies of a long run hold the same fingerprint, so other documents have none.
    long = _long_runs(lines.join(shared.select("id").distinct(), "id", "left_semi"), run_words)
    return around.union(long).groupBy("id").agg(F.collect_set("place").alias("removed"))


def _long_runs(lines: DataFrame, run_words: int) -> DataFrame:
    """(id, place) of the lines in runs of ``run_words`` words or more that stand earlier in any document.

    From each line on, and back from each line, the shortest run with so many words
    is looked up by its hash.  Together these cover every line of a longer run.
    """
    lines = lines.withColumn("end", F.col("start") + F.col("words"))
    ahead = Window.partitionBy("id").orderBy("start").rangeBetween(0, run_words - 1)
    back = Window.partitionBy("id").orderBy("end").rangeBetween(1 - run_words, 0)
    run = lambda over: F.struct(F.xxhash64(F.collect_list("hash").over(over)).alias("run"), F.min("n").over(over).alias("n"), F.collect_list("place").over(over).alias("places"))
    forward = F.when(F.max("end").over(ahead) - F.col("start") >= run_words, run(ahead))
    # A run back from a line that is also the shortest from its own first line on is there already.
    backward = F.when(F.col("start") - F.min("start").over(back) >= run_words, run(back))
    found = lines.select("id", forward.alias("forward"), backward.alias("backward")).select("id", F.explode(F.array("forward", "backward")).alias("x"))
    found = saved(found.where("x is not null").select("id", "x.*"), "runs")
    first = found.groupBy("run").agg(F.min(F.struct("id", "n")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = found.join(first, "run").where("id <> first.id or n <> first.n")
    return later.select("id", F.explode("places").alias("place")).distinct()


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_words: int = 50, count_as: str | None = None) -> DataFrame:
    """``docs`` with every repeated run of lines taken out of its text; ``count_as`` names a further column for the number of lines removed.

    Every row stays, with its columns; a text may become empty.  A null text stays
    null, a row without an id stays as it is, and rows that repeat an id are taken
    for one document.
    """
    name, removed = free_name(docs, "run_id"), free_name(docs, "run_places")
    runs = repeated_runs(docs, id_col, text_col, run_words).toDF(name, removed)
    joined = docs.join(runs, docs[id_col] == runs[name], "left")
    kept = lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed)), lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col(removed).isNull(), docs[text_col]).otherwise(let(F.split(docs[text_col], "\n", -1), kept))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    return joined.select(*columns, *([F.coalesce(F.size(removed), F.lit(0)).alias(count_as)] if count_as else []))
