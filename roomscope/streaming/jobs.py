"""The four streaming jobs: chat messages, web ingest, vectors and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.operators import canonical, chat, merge, pages, replies, semantic, users
from roomscope.operators.common import deal_out
from roomscope.session import reliable_checkpoint
from roomscope.sources import schemas
from roomscope.streaming.common import (
    of_unseen_keys, other_batches, prepare_once, read_batches, read_table_or_none, run_available, write_batch,
)


def stream_chat_messages(spark: SparkSession, landing: str, checkpoint: str, messages_path: str,
                         files_per_batch: int = 16) -> DataFrame:
    """Parse chat exports into messages as export files land.

    ``landing`` holds Parquet files of exports (``file, exported_at, body``);
    an export is one row, so it is parsed whole in exactly one batch.
    Names not ending in ``.txt`` (any case) are ignored by the parser.
    Returns the messages table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = chat.parse_chat_messages(batch)
        write_batch(msgs, messages_path, batch_id)

    run_available(spark, landing, schemas.CHAT_EXPORTS, checkpoint, handle, files_per_batch)
    out = read_batches(spark, messages_path)
    if out is None:
        return spark.createDataFrame([], "file string, msg_no int, line_no int, ts timestamp, "
                                         "speaker string, message string")
    return out.select(*chat.MESSAGE_COLUMNS)


def stream_ingest_listings(spark: SparkSession, replies_landing: str, web_pages: DataFrame,
                           listings: DataFrame, checkpoint: str, table: str,
                           files_per_batch: int = 16, as_of: date = C.AS_OF_DATE,
                           flush_unreplied: bool = False) -> DataFrame:
    """Ingest web posts as their model replies arrive.

    The web posts that ``listings`` lacks are prepared once, by the first run,
    and written below ``table``.  A post is appended in the first batch that holds
    a reply for it, mapped with the latest one of that batch, and gets an id above
    all earlier ones.  The stream's state knows which posts had a reply before, and
    the batch before notes the highest id, so a batch reads nothing that earlier
    ones appended.

    A post appended once is never appended or changed again, also not by a
    later run over the same folders.  Call once with ``flush_unreplied`` when
    no more replies will come: posts that never got one are then appended with
    null model fields, as the batch ingest does.
    """
    posts = prepare_once(spark, f"{table}_posts", lambda: merge.merge_by_url(
        canonical.web_posts(pages.web_pipeline(web_pages)["priced"]).withColumn("listing_url", F.col("url")), listings))
    ids = f"{table}_ids"

    def highest_before(batch_id: int) -> DataFrame:
        """The highest id noted by the batch before, and by flushes, which are few."""
        last = spark.read.parquet(f"{ids}/{batch_id - 1}") if batch_id > 0 else prepare_once(
            spark, f"{ids}/start", lambda: listings.agg(F.max("room_id").alias("room_id")))
        flushed = read_table_or_none(spark, f"{ids}/flushed")
        return last if flushed is None else last.unionByName(flushed)

    def append(new_posts: DataFrame, chosen: DataFrame, batch_id: int, highest: DataFrame, noted_at: str) -> None:
        rows = reliable_checkpoint(merge.assign_room_ids(canonical.canonical_web_rows(new_posts, chosen, as_of), highest))
        highest.unionByName(rows.select("room_id")).agg(F.max("room_id").alias("room_id")).write.mode("append").parquet(noted_at)
        write_batch(rows.select("post_ref", *schemas.LISTING_FIELDS), table, batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        web = batch.where(F.col("source").isin("classifieds", "marketplace"))
        # Stored, as it is read twice below, which must not run the stream's state again.
        chosen = reliable_checkpoint(replies.chosen_replies(replies.parse_model_replies(web)))
        replied = posts.join(chosen.select("source", "post_ref").distinct(), ["source", "post_ref"], "left_semi")
        flushed = read_table_or_none(spark, f"{table}_flushed")
        if flushed is not None:  # a reply that comes after all
            replied = replied.join(flushed, "post_ref", "left_anti")
        append(replied, chosen, batch_id, highest_before(batch_id), f"{ids}/{batch_id}")

    run_available(spark, replies_landing, schemas.MODEL_REPLIES, checkpoint, handle, files_per_batch,
                  select=of_unseen_keys(["source", "post_ref"]))
    if flush_unreplied:
        done = read_batches(spark, table)
        highest, unreplied, lowest = highest_before(0), posts, 0
        if done is not None:
            highest = highest.unionByName(done.select("room_id"))
            unreplied = posts.join(done.select("post_ref"), "post_ref", "left_anti")
            lowest = min(0, done.agg(F.min("batch_id")).first()[0] or 0)
        unreplied = reliable_checkpoint(unreplied)
        unreplied.select("post_ref").write.mode("append").parquet(f"{table}_flushed")
        none = replies.chosen_replies(replies.parse_model_replies(spark.createDataFrame([], schemas.MODEL_REPLIES)))
        append(unreplied, none, lowest - 1, highest, f"{ids}/flushed")  # the stream itself numbers its batches from 0
    appended = read_batches(spark, table)
    if appended is None:
        return listings.select(*schemas.LISTING_FIELDS).limit(0)
    return appended.select(*schemas.LISTING_FIELDS)


def stream_listing_vectors(spark: SparkSession, listings_landing: str, checkpoint: str, vectors_path: str,
                           embedder=None, files_per_batch: int = 16) -> DataFrame:
    """Keep one vector per appended listing in a side table.

    A row that arrives with a vector keeps it (``from_source``); otherwise its
    embedding text is embedded.  Rooms already in the side table from an
    earlier batch are skipped, so each room is embedded at most once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["room_id"])
        prev = other_batches(spark, vectors_path, batch_id)
        if prev is not None:
            rows = rows.join(prev.select("room_id"), "room_id", "left_anti")
        own = rows.where(F.col("listing_vec").isNotNull()).select(
            "room_id", "listing_vec", F.lit(True).alias("from_source"))
        todo = deal_out(rows.where(F.col("listing_vec").isNull()), "room_id")
        made = todo.select(
            "room_id",
            semantic.embed_column(semantic.embedding_text_column(), embedder).alias("listing_vec"),
            F.lit(False).alias("from_source"),
        )
        write_batch(own.unionByName(made), vectors_path, batch_id)

    run_available(spark, listings_landing, schemas.LISTINGS, checkpoint, handle, files_per_batch)
    vectors = read_batches(spark, vectors_path)
    if vectors is None:
        return spark.createDataFrame([], "room_id long, from_source boolean, dim int")
    return vectors.select(
        "room_id", "from_source", F.size("listing_vec").cast("int").alias("dim"))


def stream_room_reports(spark: SparkSession, reports_landing: str, listings: DataFrame, checkpoint: str,
                        feedback_path: str, rejects_path: str, files_per_batch: int = 16) -> DataFrame:
    """Apply report requests batch by batch, keeping running counts per room.

    A pair accepted in an earlier batch is rejected later; a request
    delivered twice (same ``seq``) counts once.  Returns the rooms whose
    counts changed, with counts before and after the whole stream.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = other_batches(spark, feedback_path, batch_id)
        rows = batch
        for decided_before in (prev, other_batches(spark, rejects_path, batch_id)):
            if decided_before is not None:
                rows = rows.join(decided_before.select("seq"), "seq", "left_anti")
        decided = users.accept_reports(rows, prev)
        write_batch(decided.where("accepted").select("seq", "user_email", "room_id", "comments"),
                    feedback_path, batch_id)
        write_batch(decided.where(~F.col("accepted")).select("seq", "user_email", "room_id"),
                    rejects_path, batch_id)

    run_available(spark, reports_landing, schemas.ROOM_REPORTS, checkpoint, handle, files_per_batch)
    accepted = read_batches(spark, feedback_path)
    if accepted is None:
        accepted = spark.createDataFrame([], schemas.FEEDBACK)
    return users.report_outcomes(listings, accepted.dropDuplicates(["seq"]))
