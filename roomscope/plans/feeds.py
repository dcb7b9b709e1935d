"""Every user's stored feed, kept up to date without searching for all users again.

Feeds are a Parquet table that only grows: a row holds one user's whole feed and
the number of the update that made it, and the latest one counts.  An update
searches the new posts alone for all users, and the whole table only for users who
lose a listing to reports.  Users whose feed stays the same get no new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.operators.common import ranked
from roomscope.operators.search import refresh_personal_feeds
from roomscope.session import reliable_checkpoint


def stored_posts(listings: DataFrame) -> DataFrame:
    """Rows of the listings table, to be ordered by room id in feeds."""
    return posts(listings.withColumn("ref", F.col("room_id").cast("string")))


def posts(current: DataFrame) -> DataFrame:
    """Listings with their ``ref``, identified by what breaks ties in feeds: stored
    rows go first, by room id, then new posts by source and ref, so the ids that
    new rows were given don't matter."""
    new = F.col("ref") != F.col("room_id").cast("string")
    order = F.struct(new.alias("new"), F.when(new, 0).otherwise(F.col("room_id")).alias("id"), "source", "ref")
    return current.drop("listing_vec").withColumn("room_id", order)


def _write(feeds: DataFrame, folder: str, update: int) -> None:
    feeds.withColumn("update", F.lit(update)).write.mode("append").parquet(folder)


def _gathered(feed: DataFrame) -> DataFrame:
    """One row per user with the whole feed, in order."""
    return feed.groupBy("user_email").agg(F.array_sort(F.collect_list(F.struct("rank", "room_id", "listing_date", "price"))).alias("feed"))


def store_feeds(prefs: DataFrame, listings: DataFrame, folder: str) -> None:
    """Search for all users and store their feeds in the new ``folder``."""
    _write(_gathered(refresh_personal_feeds(prefs, listings)), folder, 0)


def stored_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest feed: ``user_email``, ``feed`` and its ``update``."""
    return spark.read.parquet(folder).groupBy("user_email").agg(
        F.max_by("feed", "update").alias("feed"), F.max("update").alias("update"))


def update_feeds(prefs: DataFrame, listings: DataFrame, folder: str, k: int = C.SEARCH_TOP_K) -> DataFrame:
    """Bring the stored feeds up to date with ``listings``, where rows may be new
    or hidden since the last update, and return what entered or left a feed.

    A row for each user and listing that is in one of the two feeds only: its
    ``source`` and ``ref``, whether it went ``in`` or ``out`` (``change``), its
    ``rank`` in the feed that holds it, and whether reports hide it now.
    """
    spark = prefs.sparkSession
    stored = reliable_checkpoint(stored_feeds(spark, folder))
    old = stored.select("user_email", F.explode("feed").alias("f")).select("user_email", "f.*")
    hidden = listings.where(~F.coalesce(F.col("report_count") < C.HIDE_AT_REPORTS, F.lit(False))).select("room_id")
    lost = reliable_checkpoint(old.join(hidden, "room_id", "left_semi").select("user_email", "room_id"))
    short = lost.select("user_email").distinct()

    # A listing that was searched before can't enter a feed that loses nothing.
    matches = refresh_personal_feeds(prefs.join(short, "user_email", "left_anti"), listings.where("room_id.new"), k)
    touched = old.join(matches.select("user_email").distinct(), "user_email", "left_semi")
    both = touched.unionByName(matches).dropDuplicates(["user_email", "room_id"]).drop("rank")
    merged = ranked(both, ["user_email"], [F.col("listing_date").desc(), F.col("room_id").asc()], k)
    refilled = refresh_personal_feeds(prefs.join(short, "user_email", "left_semi"), listings, k)
    found = _gathered(merged.withColumn("rank", F.col("rank").cast("int")).unionByName(refilled))
    # Users who lost everything and found nothing have an empty feed.
    renewed = found.join(short, "user_email", "full").join(stored.withColumnRenamed("feed", "before"), "user_email", "left") \
        .withColumns({c: F.coalesce(c, F.array().cast(found.schema["feed"].dataType)) for c in ("feed", "before")}) \
        .where("feed != before").select("user_email", "feed", "before")
    changed = reliable_checkpoint(renewed)
    _write(changed.select("user_email", "feed"), folder, (stored.agg(F.max("update")).first()[0] or 0) + 1)

    def left_over(feed: str, other: str, change: str) -> DataFrame:
        ids = F.transform(other, lambda f: f["room_id"])
        only = F.filter(feed, lambda f: ~F.array_contains(ids, f["room_id"]))
        return changed.select("user_email", F.explode(only).alias("f"), F.lit(change).alias("change"))

    gone = lost.withColumn("hidden", F.lit(True))
    moved = left_over("feed", "before", "in").unionByName(left_over("before", "feed", "out"))
    return moved.select("user_email", "change", "f.rank", "f.room_id").join(gone, ["user_email", "room_id"], "left").select(
        "user_email", "room_id.source", "room_id.ref", "change", "rank", F.coalesce("hidden", F.lit(False)).alias("hidden"))
