"""Runs that report on every post, file or day: fresh replies, text files, alert history."""

from dataclasses import replace
from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.constants import AS_OF_DATE
from roomscope.operators import alerts, replies
from roomscope.plans import alerts as alerts_plan
from roomscope.plans import ingest
from roomscope.session import run_dir
from roomscope.sources.tables import load


def _paths(spark, name):
    run = run_dir(spark, name)
    return ingest.IngestPaths(listings=f"{run}/listings", run=run)


def _inputs(spark, tables):
    return ingest.Inputs(*[load(spark, tables, t) for t in ("web_pages", "chat_exports", "model_replies")])


def test_only_posts_without_a_usable_reply_are_asked(spark, tables):
    def model(texts: pd.Series) -> pd.Series:
        if any("shared" in t.lower() for t in texts):
            raise ValueError("made-up failure")
        return replies.keyword_extractor(texts)

    paths = _paths(spark, "fresh-test")
    inputs = replace(_inputs(spark, tables), extractor=model)
    report = ingest.ingest_with_fresh_replies(spark, inputs, load(spark, tables, "listings"), paths).collect()
    requests = {(r.source.upper(), r.post_ref): r.request for r in jobs.build_model_requests(spark, tables).collect()}
    chosen = {(r.source.upper(), r.post_ref): r for r in replies.chosen_replies(
        replies.parse_model_replies(inputs.replies)).collect()}
    assert len(report) == len(requests)
    assert {(r.source, r.post_ref) for r in report} == set(requests)
    for r in report:
        key = (r.source, r.post_ref)
        stored = key in chosen and chosen[key].ok
        assert r.reply_from == ("stored" if stored else "fresh")
        assert r.ok == (stored or "shared" not in requests[key].lower())
        assert r.loaded if r.source != "CHAT" else r.ok or not r.loaded
        if r.source == "CHAT" and not r.ok:
            assert r.listing_date and r.contact is None and r.price is None
    assert {r.reply_from for r in report} == {"stored", "fresh"}
    assert spark.read.parquet(paths.listings).count() == sum(r.loaded for r in report)
    kept = spark.read.parquet(f"{paths.run}/replies/*")
    assert kept.columns == inputs.replies.columns
    assert kept.select("reply_id").distinct().count() == kept.count() == sum(r.reply_from == "fresh" for r in report)


def test_without_extractor_a_run_asks_nothing(spark, small_tables):
    paths = _paths(spark, "stored-test")
    ingest.ingest_chat(spark, _inputs(spark, small_tables), load(spark, small_tables, "listings"), paths)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(f"{paths.run}/replies")
    assert not hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def test_chat_file_run_counts_what_each_step_kept(spark, tmp_path):
    # Made-up chat for the test: one stale message, one blocked, one repeated, two contacts.
    lines = [
        "[1/20/24, 9:00:00 AM] ~ Ann: old room (617) 555-0100",
        "[1/29/24, 9:00:00 AM] ~ Ann: room free, call (617) 555-0101",
        "second line",
        "[1/29/24, 9:05:00 AM] ~ Bob: help with my assignment",
        "[1/29/24, 9:06:00 AM] ~ Bob: hello",
        "[1/29/24, 9:07:00 AM] ~ Cid: hello",
        "[1/29/24, 9:08:00 AM] ~ Cid: studio, (617) 555-0102",
    ]
    folder = tmp_path / "group + one"
    folder.mkdir()
    (folder / "a b.TXT").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "empty.txt").write_text("")
    (folder / "notes.md").write_text("no chat")
    stored = spark.createDataFrame(
        [(1, "chat", "group + one/a b.TXT#2", '{"contact": "(617) 555-0101", "price": "900"}')],
        "reply_id long, source string, post_ref string, reply string").withColumn("requested_at", F.current_timestamp())
    listings = spark.createDataFrame(
        [(7, None, None, None)], "room_id long, contact string, location string, price long")
    counts = ingest.ingest_chat_files(spark, str(tmp_path), stored, listings, _paths(spark, "files-test"))
    assert {r.file: tuple(r)[1:] for r in counts.collect()} == {
        "group + one/a b.TXT": (7, 6, 5, 4, 3, 2, 1),
        "group + one/empty.txt": (0, 0, 0, 0, 0, 0, 0),
    }


def test_repeated_alert_day_replaces_only_itself(spark, tables):
    prefs, cities, listings = [load(spark, tables, t) for t in ("user_preferences", "city_states", "listings")]
    yesterday = AS_OF_DATE - timedelta(days=1)
    some = prefs.where(F.crc32("user_email") % 2 == 0)
    outbox = alerts_plan.replay_alert_days(
        spark, [(yesterday, prefs), (AS_OF_DATE, prefs), (AS_OF_DATE, some)], cities, listings)
    for day, users in [(yesterday, prefs), (AS_OF_DATE, some)]:
        expected = alerts.alert_digest_text(alerts.top_alerts(users, cities, listings, day), listings)
        got = outbox.where(F.col("as_of") == F.lit(day)).drop("as_of")
        assert expected.count() > 0
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    cleared = alerts_plan.replay_alert_days(
        spark, [(yesterday, prefs), (yesterday, prefs.where("false")), (AS_OF_DATE, some)], cities, listings)
    assert cleared.where(F.col("as_of") == F.lit(yesterday)).isEmpty() and not cleared.isEmpty()
