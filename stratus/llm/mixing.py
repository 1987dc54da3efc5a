"""Mixing the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.storage import free_name
from stratus.session import saved

ROWS = 50_000  # rows summed in one task


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_passes: int) -> DataFrame:
    """(source, source_size, rows, target): how many words each source may give.

    ``share`` times all words are shared by weight.  A source gives at most
    ``most_passes`` times its own words; what it can't give goes to the others by
    weight.  Sources run full in the order of their limit by weight, so one pass
    in that order finds which do.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = sources.join(weights.toDF("name", "weight"), F.col("source").eqNullSafe(F.col("name")), "left").withColumn("weight", F.coalesce("weight", F.lit(0)).cast("double"))
    limit = F.col("source_size") * most_passes
    order = Window.orderBy("place", F.col("source").asc_nulls_last())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    sources = sources.withColumn("limit", limit).withColumn("place", F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(float("inf")))
    sources = sources.select("*", (F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(before), F.lit(0))).alias("left"), F.sum("weight").over(after).alias("weights"))
    level = F.when(F.col("weights") > 0, F.col("left") / F.col("weights")).otherwise(0.0)  # words per weight, were no further source to run full
    full = F.col("weight") * level >= F.col("limit")
    sources = sources.select("*", F.when(~full & (F.col("weight") > 0), level).alias("level"))  # the first is right
    return sources.select("source", "source_size", "rows", F.when(F.col("weight") == 0, 0.0).otherwise(F.least(F.col("limit").cast("double"), F.coalesce(F.col("weight") * F.first("level", ignorenulls=True).over(whole), F.col("limit")))).alias("target"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most_passes: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, passes, finish, step) of every document.

    The documents of a source queue up in an order shuffled by ``seed``, up to
    ``most_passes`` times over.  A document's virtual finish time is the number of
    words up to its end, divided by the source's target.  All documents are taken
    in the order of their finish times until ``share`` times the words of the corpus
    are reached: ``passes`` says how often a document is in the mix, ``finish`` when it
    comes first, and ``step`` after what time it comes again.

    ``weights`` has a row (source, weight) for each source; a null source is one
    of its own, and one without a weight gives nothing.  Running sums are taken
    over ranges of the shuffled order, so that a source of any size is spread over
    many tasks.  Sources without words, and documents without, count nothing; the
    latter are taken with their neighbours.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), key.alias("key")), "sizes")
    targets = saved(source_targets(rows, weights, share, most_passes).withColumnRenamed("source", "name"), "targets")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    part = F.floor((F.shiftrightunsigned("key", 32) / F.lit(2.0**32)) * F.ceil(F.col("rows") / ROWS))
    rows = rows.withColumn("key", F.shiftrightunsigned("key", 1)).withColumn("part", part)
    sums = saved(rows.groupBy("source", "part").agg(F.sum("size").alias("sum")), "sums")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = saved(sums.select(F.col("source").alias("name"), F.col("part").alias("of"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")), "sums")
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("of")))
    queue = Window.partitionBy("source", "part").orderBy("part", "key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("before") + F.sum("size").over(queue)
    rows = rows.select("id", "key", "size", "source_size", "target", end.alias("end"))
    rows = rows.select("*", F.when(F.col("target") > 0, F.col("end") / F.col("target")).alias("finish"), F.when(F.col("target") > 0, F.col("source_size") / F.col("target")).alias("step"))
    rows = saved(rows.drop("end"), "queue")

    totals = rows.agg(F.sum("size"), F.count("*")).first()
    budget, slots = (totals[0] or 0) * share, totals[1] // ROWS + 1
    turns = rows.where("target > 0").select("key", "id", "size", F.explode(F.array(*(F.col("finish") + i * F.col("step") for i in range(most_passes)))).alias("time"))
    turns = turns.withColumn("slot", F.floor(F.least(F.col("time"), F.lit(4.0)) * slots))
    running = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    filled = turns.groupBy("slot").agg(F.sum("size").alias("sum")).select("slot", "sum", F.sum("sum").over(running).alias("sums"))
    last = filled.where(F.col("sums") > budget).orderBy("slot").first()
    if last is None:
        passes = F.when(F.col("target") > 0, F.lit(most_passes)).otherwise(0)
    else:
        running = Window.orderBy("time", "key", "id").rowsBetween(Window.unboundedPreceding, 0)
        inside = turns.where(F.col("slot") == last["slot"]).select("time", "key", F.sum("size").over(running).alias("sum"))
        cut = inside.where(F.col("sum") <= budget - (last["sums"] - last["sum"])).orderBy(F.desc("time"), F.desc("key")).first()
        time, key = (cut["time"], cut["key"]) if cut else (last["slot"] / slots, -1)
        within = [(F.col("finish") + i * F.col("step") < time) | ((F.col("finish") + i * F.col("step") == time) & (F.col("key") <= key)) for i in range(most_passes)]
        passes = sum((F.coalesce(x.cast("int"), F.lit(0)) for x in within), F.lit(0))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", passes.alias("passes"), "finish", "step")


def mixed_documents(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, in the order of their finish times.

    Columns are those of ``docs``.  Rows that repeat an id are taken as often as
    one of them.  See :func:`mix` for the options.
    """
    name, time = free_name(docs, "mixed_id"), free_name(docs, "mixed_time")
    plan = mix(docs, weights, id_col=id_col, **options).where("passes > 0")
    plan = plan.select(F.col(id_col).alias(name), F.transform(F.sequence(F.lit(0), F.col("passes") - 1), lambda i: F.col("finish") + i * F.col("step")).alias(time)).dropDuplicates([name])
    taken = docs.join(plan, docs[id_col].eqNullSafe(plan[name])).withColumn(time, F.explode(time))
    return taken.orderBy(time).select(*(docs[c] for c in docs.columns))


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """(source, weight): the sources by name, null last, with ``weights`` over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col(source_col).alias("source")).distinct().select("source", F.array(*map(F.lit, weights))[place % len(weights)].alias("weight"))
