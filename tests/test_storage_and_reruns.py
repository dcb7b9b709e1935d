"""Round trips through hand-off files and tables, reruns and replays."""

import os

from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.constants import AS_OF_DATE
from roomscope.operators import users
from roomscope.plans import alerts as alerts_plan
from roomscope.plans import reports as reports_plan
from roomscope.session import run_dir
from roomscope.sources import schemas
from roomscope.sources.tables import load


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_batch_round_trip_is_exact(spark, tables):
    listings = load(spark, tables, "listings").select(*schemas.LISTING_FIELDS)
    _same(jobs.json_batch_round_trip(spark, tables), listings)


def test_listings_by_date_round_trip_and_pruning(spark, tables):
    listings = load(spark, tables, "listings")
    back = jobs.save_listings_by_date(spark, tables)
    _same(back, listings.select(*back.columns))
    day = listings.select("listing_date").first()[0]
    assert back.where(F.col("listing_date") == F.lit(day)).count() == \
        listings.where(F.col("listing_date") == F.lit(day)).count()


def test_report_replay_accepts_nothing(spark, tables):
    run = run_dir(spark, "reports-test")
    reports = load(spark, tables, "room_reports")
    listings = load(spark, tables, "listings")
    reports_plan.process_room_reports(spark, reports, listings, f"{run}/fb", f"{run}/rej", f"{run}/counts")
    stored = spark.read.parquet(f"{run}/fb")
    again = users.accept_reports(reports, stored)
    assert again.where("accepted").count() == 0


def test_alert_rerun_replaces_outbox(spark, tables):
    run = run_dir(spark, "outbox-test")
    args = [load(spark, tables, n) for n in ("user_preferences", "city_states", "listings")]
    first = alerts_plan.send_alert_digests(spark, *args, f"{run}/outbox").count()
    second = alerts_plan.send_alert_digests(spark, *args, f"{run}/outbox")
    assert first == second.count() == second.select("user_email").distinct().count()
    assert alerts_plan.outbox_for(spark, f"{run}/outbox", AS_OF_DATE).count() == first
    # Earlier runs are kept on disk, never deleted; readers take the latest.
    assert spark.read.parquet(f"{run}/outbox").select("run").distinct().count() == 2


def test_digest_shows_every_value(spark, tables):
    listings = load(spark, tables, "listings")
    rows = jobs.alert_digest_text(spark, tables).collect()
    info = {r.room_id: r for r in listings.collect()}
    for r in rows[:50]:
        assert r.n == len(r.room_ids)
        for rid in r.room_ids:
            li = info[rid]
            for v in (li.location, li.room_type, li.people_count, li.price, li.description_summary, li.listing_url):
                assert (str(v) if v is not None else "n/a") in r.body


def test_union_batches_keeps_duplicates_and_fills_missing_columns(spark):
    from roomscope.sources.tables import union_batches

    a = spark.createDataFrame([("Boston", 1), ("Boston", 1)], "city string, pos int")
    b = spark.createDataFrame([(2, "x")], "pos int, title string")
    got = sorted((tuple(r) for r in union_batches(a, b).select("city", "pos", "title").collect()), key=str)
    assert got == sorted([("Boston", 1, None), ("Boston", 1, None), (None, 2, "x")], key=str)


def test_basic_shape_lookup(spark, tables):
    prefs = load(spark, tables, "user_preferences")
    got = users.lookup_preferences(load(spark, tables, "search_questions"), prefs, shape="basic")
    assert got.columns == ["user_email", "budget", "room_type", "region", "people_count"]
    assert got.count() == jobs.lookup_preferences(spark, tables).count()
