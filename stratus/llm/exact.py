"""Exact deduplication by sorting the texts themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import saved

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def small_letters(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, as small letters; null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", slices: int = 2000) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every document.

    Texts are equal when they are the same after lower-casing A-Z; null counts as
    empty.  Of equal texts the row with the ``keep`` ("largest" or "smallest") id
    stays.

    The texts are range-partitioned at sampled splitters and sorted whole, so that
    equal ones become neighbours and are compared byte by byte.  A text with more
    than one in ``slices`` of all rows (at least 256 rows) is sorted in several
    slices, whose results, one row each, are then put together; so no task gets
    more copies of a text than that.

    A null id loses against any other.  Of rows that repeat text and id, one is
    kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), small_letters(F.col(text_col)).alias("body")).withColumn("mark", F.xxhash64("body"))
    most = max(256, docs.count() // slices)
    # At most `slices` texts are that frequent, whatever the corpus.
    large = F.broadcast(rows.groupBy("mark").count().where(F.col("count") > most).select("mark", F.ceil(F.col("count") / most).alias("slices")))
    dealt = rows.join(large, "mark", "left").withColumn("slice", F.coalesce(F.pmod(F.xxhash64("id"), "slices"), F.lit(0)))
    dealt = dealt.withColumn("head", F.substring("body", 1, 32)).repartitionByRange("head", "mark", "slice")

    best = F.desc_nulls_last("id") if keep == "largest" else F.asc_nulls_last("id")
    order = Window.partitionBy("head", "mark", "slice", "body").orderBy(best)
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_rows = dealt.select("id", F.sha2("body", 256).alias("text_sha256"), F.col("slices").isNotNull().alias("sliced"), F.first("id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size"), F.row_number().over(order).alias("place"))
    local = saved(sorted_rows, "sorted")

    choose = F.max if keep == "largest" else F.min
    parts = local.where("sliced and place = 1").groupBy("text_sha256").agg(choose("keep_id").alias("keep_all"), F.sum("group_size").alias("size_all"))
    whole = local.join(F.broadcast(parts), "text_sha256", "left")
    keep_id = F.when(F.col("size_all").isNull(), F.col("keep_id")).otherwise(F.col("keep_all"))
    return whole.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("size_all", "group_size").alias("group_size"), ((F.col("place") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"), "text_sha256"
    )
