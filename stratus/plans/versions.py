"""What a republished archive version changed against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.values import is_blank, is_header_line
from stratus.session import saved
from stratus.sources import archives as zips


def version_changes(archive_drops: DataFrame) -> DataFrame:
    """Per year, version and member of either version: report lines gained and lost since the next lower version.

    Lines are compared as multisets, so a repeat counts.  Each line is shuffled as a
    SHA-256 digest, equal only for equal texts, and counted once for its own version
    and once for the next.  Of several deliveries of a year, version and bucket the
    latest counts; unreadable archives are left out, and so are versions without a
    readable one.  Members of equal name in several buckets are pooled.
    """
    meta = archive_drops.where("year is not null").select("archive_id", "year", F.coalesce("version", F.lit(0)).alias("version"), "bucket", "published_at")
    latest = meta.groupBy("year", "version", "bucket").agg(F.max_by("archive_id", F.struct("published_at", "archive_id")).alias("archive_id"))
    chosen = archive_drops.select("archive_id", "content").join(latest.select("archive_id", "year", "version"), "archive_id")

    readable = zips.archive_status(chosen).where("readable").select("archive_id")
    readable = saved(latest.join(readable, "archive_id").select("archive_id", "year", "version"), "readable")
    order = Window.partitionBy("year").orderBy("version")
    steps = readable.select("year", "version").distinct().select("year", "version", F.lag("version").over(order).alias("before"), F.lead("version").over(order).alias("after"))

    # A member's first line is its header: it keeps members without a report in the comparison.
    is_report = ~is_blank("line") & ~is_header_line("line")
    digest = F.when(is_report, F.unhex(F.sha2("line", 256)))
    lines = zips.member_lines(chosen).where(F.col("header_ok") & (is_report | (F.col("line_no") == 1))).select("archive_id", "member", digest.alias("digest"))
    sides = F.array(
        F.struct(F.col("version").alias("version"), F.col("before").alias("prev_version"), F.lit(1).alias("new")),
        F.struct(F.col("after").alias("version"), F.col("version").alias("prev_version"), F.lit(0).alias("new")),
    )
    placed = readable.join(steps, ["year", "version"]).select("archive_id", "year", F.explode(sides).alias("s")).select("archive_id", "year", "s.*")
    placed = placed.where("version is not null and prev_version is not null")

    step = ["year", "version", "prev_version", "member"]
    counts = lines.join(placed, "archive_id").groupBy(*step, "digest").agg(F.sum("new").alias("n_new"), F.sum(1 - F.col("new")).alias("n_old"))
    gained = F.when(F.col("digest").isNotNull(), F.col("n_new") - F.col("n_old"))
    members = counts.groupBy(*step).agg(
        F.coalesce(F.sum(F.greatest(gained, F.lit(0))), F.lit(0)).alias("n_added"), F.coalesce(F.sum(F.greatest(-gained, F.lit(0))), F.lit(0)).alias("n_removed"),
        F.max(F.col("n_new") > 0).alias("is_new"), F.max(F.col("n_old") > 0).alias("is_old"),
    )
    change = F.when(~F.col("is_old"), "added").when(~F.col("is_new"), "dropped").when(F.col("n_added") + F.col("n_removed") > 0, "changed").otherwise("same")
    return members.select("year", "version", "member", "prev_version", change.alias("change"), "n_added", "n_removed")
