"""A whole day of the service, from edits, reports and new posts to alerts and feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.operators import search, users
from roomscope.plans import alerts, current, ingest
from roomscope.session import reliable_checkpoint


def number_new_posts(table: DataFrame) -> DataFrame:
    """``table`` with new room ids for its new posts, above the stored rows' and in
    the order of ``source`` and ``ref``, so that ties between posts are always
    broken alike.  A row is stored if its ``ref`` is its room id.

    The posts are sorted over all tasks; only each task's number of rows is summed up.
    """
    new = F.col("ref") != F.col("room_id").cast("string")
    placed = reliable_checkpoint(table.where(new).select("ref", "source").repartitionByRange("source", "ref")
                                 .sortWithinPartitions("source", "ref").withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of a place are the number of its task.
    task = F.shiftright("place", 33)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    top = table.where(~new).agg(F.coalesce(F.max("room_id"), F.lit(0))).first()[0]
    ids = placed.join(tasks, task == F.col("task")).select("source", "ref", (F.col("place") + F.col("shift") + top + 1).alias("_id"))
    numbered = table.where(new).join(ids, ["source", "ref"]).withColumn("room_id", F.col("_id"))
    return table.where(~new).unionByName(numbered.select(*table.columns))


def daily_run(spark: SparkSession, inputs: ingest.Inputs, prefs: DataFrame, changes: DataFrame, cities: DataFrame,
              listings: DataFrame, reports: DataFrame, folder: str, outbox: str, as_of: date = C.AS_OF_DATE) -> DataFrame:
    """Apply the day's preference edits, reports and new posts, and return each
    user's ``alerts`` and ``feed`` as lists of the listings' refs.

    Writes the new ``preferences`` and ``listings`` tables into the run's new
    ``folder``, and the day's messages into the ``outbox``, where those of a rerun
    replace them.  Rooms hidden by reports are in no feed.
    """
    users.apply_all_preference_changes(prefs, changes).write.parquet(f"{folder}/preferences")
    prefs = spark.read.parquet(f"{folder}/preferences")
    paths = ingest.IngestPaths(listings=f"{folder}/appended", run=f"{folder}/ingest")
    number_new_posts(current.refresh_listings(spark, inputs, listings, reports, paths)).write.parquet(f"{folder}/listings")
    table = spark.read.parquet(f"{folder}/listings")
    digests = alerts.send_alert_digests(spark, prefs, cities, table, outbox, as_of)
    entries = digests.select("user_email", F.posexplode("room_ids").alias("rank", "room_id"), F.lit("alerts").alias("list")).unionByName(
        search.refresh_personal_feeds(prefs, table).select("user_email", "rank", "room_id", F.lit("feed").alias("list")))
    named = entries.join(table.select("room_id", "ref"), "room_id")

    def refs(name: str) -> Column:
        own = F.when(F.col("list") == name, F.struct("rank", "ref"))
        return F.transform(F.array_sort(F.collect_list(own)), lambda e: e["ref"]).alias(name)

    return named.groupBy("user_email").agg(refs("alerts"), refs("feed"))
