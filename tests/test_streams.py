"""Streams over landing folders built by the test: restarts lose and repeat nothing."""

from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.operators import chat
from roomscope.session import run_dir
from roomscope.sources import schemas
from roomscope.sources.tables import load
from roomscope.streaming import common
from roomscope.streaming import jobs as stream_jobs

# Made-up chat exports for the test.
EXPORTS = [
    (f"g{i}/chat_{i}.txt", None,
     f"[1/29/24, 9:0{i}:00 AM] ~ User {i}: room {i} call 617-555-01{i:02d}\n  more text {i}\n"
     f"[1/29/24, 10:0{i}:00 PM] ~ Other {i}: hello\n")
    for i in range(6)
] + [("g9/readme.md", None, "[1/29/24, 9:00:00 AM] ~ X: not a chat file\n")]


def test_chat_stream_restart(spark):
    run = run_dir(spark, "stream-test")
    landing, ckpt, out = f"{run}/landing", f"{run}/ckpt", f"{run}/messages"
    df = spark.createDataFrame(EXPORTS, schemas.CHAT_EXPORTS)
    df.where(F.col("file") < "g3").coalesce(1).write.parquet(landing, mode="append")
    first = stream_jobs.stream_chat_messages(spark, landing, ckpt, out).count()
    assert first == 6
    df.where(F.col("file") >= "g3").coalesce(1).write.parquet(landing, mode="append")
    total = stream_jobs.stream_chat_messages(spark, landing, ckpt, out)
    expected = chat.parse_chat_messages(df)
    assert total.exceptAll(expected).count() == 0 and expected.exceptAll(total).count() == 0
    again = stream_jobs.stream_chat_messages(spark, landing, ckpt, out)
    assert again.count() == total.count() == 12


def test_report_stream_counts_duplicates_once(spark):
    run = run_dir(spark, "report-stream-test")
    rows = [(1, "a@x", 3, None, None), (2, "a@x", 3, None, None), (3, "b@x", 3, None, None),
            (4, "c@x", 3, None, None), (4, "c@x", 3, None, None), (5, "A@x", 3, None, None)]
    reports = spark.createDataFrame(rows, "seq bigint, user_email string, room_id bigint, comments string, "
                                          "reported_at timestamp")
    listings = spark.createDataFrame([(3, 0), (4, None)], "room_id bigint, report_count int")
    landing = f"{run}/landing"
    reports.where("seq <= 2").coalesce(1).write.parquet(landing, mode="append")
    reports.where("seq > 2").coalesce(1).write.parquet(landing, mode="append")
    out = stream_jobs.stream_room_reports(spark, landing, listings, f"{run}/ckpt", f"{run}/fb", f"{run}/rej",
                                          files_per_batch=1)
    (r,) = out.collect()
    assert (r.room_id, r.count_before, r.added, r.count_after, r.visible_after) == (3, 0, 4, 4, False)


def test_vector_stream_embeds_each_room_once(spark):
    run = run_dir(spark, "vector-stream-test")
    cols = [f.name for f in schemas.LISTINGS.fields]
    base = {c: None for c in cols}

    def row(rid, vec=None, loc="Boston, MA"):
        r = dict(base, room_id=rid, location=loc, source="CHAT", listing_vec=vec)
        return tuple(r[c] for c in cols)

    first = [row(1), row(2, [1.0] * 1024), row(3)]
    second = [row(3), row(4, loc=None), row(5)]
    landing = f"{run}/landing"
    spark.createDataFrame(first, schemas.LISTINGS).coalesce(1).write.parquet(landing, mode="append")
    out = stream_jobs.stream_listing_vectors(spark, landing, f"{run}/ckpt", f"{run}/vec")
    assert out.count() == 3
    spark.createDataFrame(second, schemas.LISTINGS).coalesce(1).write.parquet(landing, mode="append")
    out = stream_jobs.stream_listing_vectors(spark, landing, f"{run}/ckpt", f"{run}/vec")
    got = {r.room_id: (r.from_source, r.dim) for r in out.collect()}
    assert got == {1: (False, 1024), 2: (True, 1024), 3: (False, 1024), 4: (False, 1024), 5: (False, 1024)}
    assert out.count() == 5


def test_web_ingest_survives_restarts(spark, tables):
    """Replies that arrive over two runs give the same urls as one batch ingest,
    each once, and a stopped preparation of the posts is no obstacle."""
    run = run_dir(spark, "ingest-stream-test")
    landing, table = f"{run}/landing", f"{run}/listings"
    pages, listings = load(spark, tables, "web_pages"), load(spark, tables, "listings")
    replies = load(spark, tables, "model_replies")
    spark.range(3).write.parquet(f"{table}_posts/tries/stopped")

    def ingest(**last):
        return stream_jobs.stream_ingest_listings(spark, landing, pages, listings, f"{run}/ckpt", table, **last)

    replies.limit(0).write.parquet(landing)
    assert ingest().count() == 0
    replies.where("reply_id % 2 = 0").coalesce(1).write.parquet(landing, mode="append")
    first = {r.listing_url: r for r in ingest().collect()}
    replies.where("reply_id % 4 = 1").coalesce(1).write.parquet(landing, mode="append")
    ingest(flush_unreplied=True)
    # By now every post has been appended, so further replies change nothing.
    replies.where("reply_id % 2 = 1").coalesce(1).write.parquet(landing, mode="append")
    rows = ingest(flush_unreplied=True).collect()
    batch = jobs.ingest_classifieds(spark, tables).union(jobs.ingest_marketplace(spark, tables))
    assert sorted(r.listing_url for r in rows) == sorted(r.listing_url for r in batch.collect())
    known = {r.room_id for r in listings.select("room_id").collect()}
    ids = [r.room_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > max(known)
    assert {r.listing_url: r for r in rows if r.listing_url in first} == first


def test_redelivered_reports_are_rejected_once(spark):
    run = run_dir(spark, "rejects-test")
    # Made-up reports for this test.
    reports = spark.createDataFrame([(1, "a@x", 3, None, None), (2, "a@x", 3, None, None)], schemas.ROOM_REPORTS)
    listings = spark.createDataFrame([(3, 0)], "room_id bigint, report_count int")
    for _ in range(2):
        reports.coalesce(1).write.parquet(f"{run}/landing", mode="append")
    stream_jobs.stream_room_reports(spark, f"{run}/landing", listings, f"{run}/ckpt", f"{run}/fb", f"{run}/rej", files_per_batch=1)
    assert [r.seq for r in spark.read.parquet(f"{run}/rej").collect()] == [2]


def test_rows_of_unseen_keys(spark):
    """A key passes with all its rows in the first batch that holds it, also after a restart."""
    run = run_dir(spark, "unseen-test")
    batches, schema = [], spark.createDataFrame([], "a long, b string").schema
    for keys in ([1, 1, 2, None], [2, 3, 1, None], [4]):
        spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], schema).coalesce(1).write.parquet(f"{run}/in", mode="append")
        common.run_available(spark, f"{run}/in", schema, f"{run}/ckpt", lambda df, n: batches.append(sorted((r["a"] or 0, r["b"]) for r in df.collect())),
                             select=common.of_unseen_keys(["a"]))
    assert batches == [[(0, "3"), (1, "0"), (1, "1"), (2, "2")], [(3, "1")], [(4, "0")]]


def test_unseen_keys_start_no_python_call_each(spark, capsys):
    """A batch may hold millions of keys, so Spark itself looks them up."""
    folder = f"{run_dir(spark, 'unseen-plan-test')}/in"
    spark.range(1).write.parquet(folder)
    common.of_unseen_keys(["id"])(spark.readStream.schema("id long").parquet(folder).withColumn("b", F.lit(1))).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
