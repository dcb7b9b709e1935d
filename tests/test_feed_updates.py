"""Stored feeds after an update against feeds searched anew."""

from pyspark.sql import functions as F

from roomscope.operators.search import refresh_personal_feeds
from roomscope.plans import feeds
from roomscope.sources.tables import load


def feed_rows(df):
    return {(r["user_email"], r["ref"]): (r["rank"], r["source"]) for r in df.select("user_email", "rank", "room_id.source", "room_id.ref").collect()}


def test_updated_feeds_equal_a_full_refresh(spark, tables, tmp_path):
    prefs, listings = load(spark, tables, "user_preferences"), load(spark, tables, "listings")
    folder = f"{tmp_path}/feeds"
    listings = listings.drop("listing_vec")
    # Every fifth row counts as new, and every seventh as reported since.
    old = listings.where("room_id % 5 > 0")
    now = listings.withColumn("ref", F.when(F.col("room_id") % 5 == 0, F.concat(F.lit("post-"), "room_id")).otherwise(F.col("room_id").cast("string"))) \
        .withColumn("report_count", F.when(F.col("room_id") % 7 == 0, 9).otherwise(F.col("report_count")))
    feeds.store_feeds(prefs, feeds.stored_posts(old), folder)
    changes = feeds.update_feeds(prefs, feeds.posts(now), folder).collect()
    before = feed_rows(refresh_personal_feeds(prefs, feeds.stored_posts(old)))
    after = feed_rows(refresh_personal_feeds(prefs, feeds.posts(now)))
    wanted = {k + ("in",) + after[k] for k in after.keys() - before.keys()} | {k + ("out",) + before[k] for k in before.keys() - after.keys()}
    assert {(r["user_email"], r["ref"], r["change"], r["rank"], r["source"]) for r in changes} == wanted
    assert len(changes) == len(wanted) and {r["change"] for r in changes} == {"in", "out"}
    assert all(r["hidden"] == (r["change"] == "out" and not r["ref"].startswith("post") and int(r["ref"]) % 7 == 0) for r in changes if r["hidden"])
    assert any(r["hidden"] for r in changes) and any(not r["hidden"] and r["change"] == "out" for r in changes)
    stored = feeds.stored_feeds(spark, folder)
    assert feed_rows(stored.select("user_email", F.explode("feed").alias("f")).select("user_email", "f.*")) == after
    # Feeds that stay the same are left alone, and so is everything in a repeated update.
    same = {u for u, _ in before} - {r["user_email"] for r in changes}
    kept = {r["user_email"] for r in stored.where("update = 0").collect()}
    assert kept and kept <= same
    assert feeds.update_feeds(prefs, feeds.posts(now), folder).count() == 0
