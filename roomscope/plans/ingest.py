"""Ingest runs: stored pages, chat exports and model replies to new listings.

Each run selects posts, drops the ones already known before any model field
is used, maps the rest to the listings schema, gives them new room ids and
appends them.  Appended rows are written once to a batch folder of the run
and read back, which cuts the lineage: later steps never recompute parsing.
Sources run in a fixed order (classifieds, marketplace, chat) because the chat
merge compares against every listing, including the web rows just appended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions.cleaning import utc_date
from roomscope.operators import canonical, chat, merge, pages, replies
from roomscope.plans.answers import extract_fields_once
from roomscope.session import reliable_checkpoint
from roomscope.sources import schemas
from roomscope.sources.chat_files import chat_file_names, read_chat_lines
from roomscope.sources.handoff import write_cards_csv

BATCH_COLUMNS = ["post_ref", "room_id"] + [c for c in schemas.LISTING_FIELDS if c != "room_id"]


@dataclass
class IngestPaths:
    """Where a run writes.  ``listings`` is the table folder that new rows are
    appended to; ``run`` holds this run's batches, rejects and hand-offs."""

    listings: str
    run: str

    def batch(self, step: str) -> str:
        return f"{self.run}/batches/{step}"

    def rejects(self, step: str) -> str:
        return f"{self.run}/rejects/{step}"

    def replies(self, step: str) -> str:
        return f"{self.run}/replies/{step}"

    def handoff(self, name: str) -> str:
        return f"{self.run}/handoff/{name}"


@dataclass
class Inputs:
    """Declared-schema scans of the raw inputs of a run.

    With an ``extractor``, posts without a usable stored reply are structured
    by it during the run; without one they keep null model fields.  ``answers``
    names a folder that keeps its replies, so that later runs don't ask again.

    ``details`` and ``messages`` are detail pages and chat messages that were
    parsed before; they are used instead of those in ``pages`` and ``exports``.
    """

    pages: DataFrame
    exports: DataFrame
    replies: DataFrame
    extractor: Callable[[pd.Series], pd.Series] | None = None
    answers: str | None = None
    details: dict[str, DataFrame] | None = None
    messages: DataFrame | None = None


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a stage that a run reads more than once (parsed pages,
    chosen replies, filtered messages) to the shared checkpoint folder."""
    return reliable_checkpoint(df)


def _append(spark: SparkSession, rows: DataFrame, paths: IngestPaths, step: str) -> DataFrame:
    """Write a step's new rows once, append them to the listings table and
    return them read back from the batch folder."""
    batch = paths.batch(step)
    rows.select(*BATCH_COLUMNS).write.mode("errorifexists").parquet(batch)
    written = spark.read.parquet(batch).select(*BATCH_COLUMNS)
    (
        written.select(*[F.col(c) for c in schemas.LISTING_FIELDS],
                       F.lit(None).cast("array<float>").alias("listing_vec"))
        .write.mode("append").partitionBy("listing_date").parquet(paths.listings)
    )
    return written


def _used_replies(spark: SparkSession, inputs: Inputs, requests: DataFrame, paths: IngestPaths, step: str,
                  as_of: date | datetime) -> DataFrame:
    """The reply that counts for each post of a source.  Fresh ones are written
    to the run's folder first, so no post is sent to the model twice."""
    chosen = _materialize(replies.chosen_replies(
        replies.parse_model_replies(inputs.replies.where(F.col("source") == step))))
    if inputs.extractor is None:
        return chosen

    def ask(asked: DataFrame) -> DataFrame:
        if inputs.answers is None:
            return replies.extract_listing_fields(asked, inputs.extractor)
        return extract_fields_once(asked, inputs.answers, inputs.extractor)

    replies.fresh_replies(requests, chosen, as_of, ask).write.parquet(paths.replies(step))
    fresh = spark.read.schema(schemas.MODEL_REPLIES).parquet(paths.replies(step))
    return _materialize(replies.with_fresh_replies(chosen, fresh))


def _web_step(spark: SparkSession, inputs: Inputs, listings: DataFrame, source: str,
              paths: IngestPaths, as_of: date) -> DataFrame:
    stages = pages.web_pipeline(inputs.pages.where(F.col("source") == source), keep=_materialize, details=inputs.details)
    if source == "marketplace":
        write_cards_csv(stages["market_cards"], paths.handoff("market_cards"))
    posts = canonical.web_posts(stages["priced"].where(F.col("source") == source))
    known = listings.select("listing_url").where(F.col("listing_url").isNotNull()).distinct()
    new_posts = _materialize(posts.join(known, posts["url"] == known["listing_url"], "left_anti"))
    chosen = _used_replies(spark, inputs, replies.web_requests(new_posts), paths, source, as_of)
    chosen.where(~F.col("ok")).join(new_posts.select("post_ref"), "post_ref", "left_semi") \
        .write.mode("errorifexists").parquet(paths.rejects(source))
    rows = canonical.canonical_web_rows(new_posts, chosen, as_of)
    with_ids = merge.assign_room_ids(rows, listings)
    return _append(spark, with_ids, paths, source)


def ingest_classifieds(spark: SparkSession, inputs: Inputs, listings: DataFrame, paths: IngestPaths,
                       as_of: date = C.AS_OF_DATE) -> DataFrame:
    """New classifieds posts appended to listings; known urls are skipped."""
    return _web_step(spark, inputs, listings, "classifieds", paths, as_of)


def ingest_marketplace(spark: SparkSession, inputs: Inputs, listings: DataFrame, paths: IngestPaths,
                       as_of: date = C.AS_OF_DATE) -> DataFrame:
    """New marketplace posts appended to listings; cards also go to a CSV hand-off."""
    return _web_step(spark, inputs, listings, "marketplace", paths, as_of)


def _chat_step(spark: SparkSession, stages: dict[str, DataFrame], used: DataFrame, listings: DataFrame,
               paths: IngestPaths) -> DataFrame:
    chat.chat_batch_stats(stages["allowed"], stages["latest"]).write.mode("errorifexists").json(
        f"{paths.run}/logs/chat_batch_stats")
    canonical.chat_rejects(stages["posts"], used).write.mode("errorifexists").parquet(paths.rejects("chat"))
    kept = merge.merge_by_contact(canonical.canonical_chat_rows(stages["posts"], used), listings)
    return _append(spark, merge.assign_room_ids(kept, listings), paths, "chat")


def ingest_chat(spark: SparkSession, inputs: Inputs, listings: DataFrame, paths: IngestPaths,
                as_of: datetime = C.AS_OF) -> DataFrame:
    """New chat posts appended to listings, unless a listing of any source
    already has the same phone key, location and price."""
    parsed = chat.parse_chat_messages(inputs.exports) if inputs.messages is None else inputs.messages
    stages = chat.message_stages(chat.split_chat_lines(inputs.exports), parsed, as_of, keep=_materialize)
    used = _used_replies(spark, inputs, replies.chat_requests(stages["posts"]), paths, "chat", as_of)
    return _chat_step(spark, stages, used, listings, paths)


def ingest_chat_files(spark: SparkSession, folder: str, stored_replies: DataFrame, listings: DataFrame,
                      paths: IngestPaths, as_of: datetime = C.AS_OF) -> DataFrame:
    """The chat run over a folder of exported text files.

    Appends new posts like :func:`ingest_chat` and returns, for every file, how
    many rows each step kept, so that a file in a new format, whose messages
    aren't recognised, shows up.  An empty or blank file has a row of zeros.
    Several tasks share a large file.
    """
    lines = read_chat_lines(spark, folder)
    written_on = lines.where(F.col("line").rlike(r"(?U)\S")).select("file").distinct()
    stages = chat.message_stages(lines.join(written_on, "file", "left_semi"), chat.parse_chat_lines(lines), as_of,
                                 keep=_materialize, kept=("parsed", "allowed", "posts"))
    used = _materialize(replies.chosen_replies(
        replies.parse_model_replies(stored_replies.where(F.col("source") == "chat"))))
    appended = _chat_step(spark, stages, used, listings, paths)
    steps = {
        "lines": stages["lines"], "messages": stages["parsed"], "recent": stages["recent"],
        "allowed": stages["allowed"], "latest": stages["latest"], "with_contact": stages["posts"],
        "appended": appended.withColumn("file", F.regexp_replace("post_ref", "#[0-9]+$", "")),
    }
    rows = chat_file_names(spark, folder).withColumn("step", F.lit(""))
    for name, kept in steps.items():
        rows = rows.unionByName(kept.select("file", F.lit(name).alias("step")))
    return rows.groupBy("file").agg(*[F.count_if(F.col("step") == name).alias(name) for name in steps])


def current_listings(spark: SparkSession, base: DataFrame, paths: IngestPaths) -> DataFrame:
    """The listings table as left by the appends of this run so far."""
    cols = [f.name for f in schemas.LISTINGS.fields]
    try:
        added = spark.read.schema(schemas.LISTINGS).parquet(paths.listings)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # nothing was appended yet
            raise
        return base.select(*cols)
    return base.select(*cols).unionByName(added.select(*cols))


def ingest_all_sources(spark: SparkSession, inputs: Inputs, listings: DataFrame, paths: IngestPaths,
                       as_of: datetime = C.AS_OF) -> DataFrame:
    """Classifieds, then marketplace, then chat, each against the listings
    left by the step before; returns every appended row with its source."""
    a = ingest_classifieds(spark, inputs, listings, paths, as_of.date())
    b = ingest_marketplace(spark, inputs, current_listings(spark, listings, paths), paths, as_of.date())
    c = ingest_chat(spark, inputs, current_listings(spark, listings, paths), paths, as_of)
    return a.unionByName(b).unionByName(c)


REPORT_COLUMNS = [c for c in canonical.CANONICAL_COLUMNS if c not in ("source", "post_ref", "report_count")]


def ingest_with_fresh_replies(spark: SparkSession, inputs: Inputs, listings: DataFrame, paths: IngestPaths,
                              as_of: datetime = C.AS_OF) -> DataFrame:
    """The full run with an ``extractor``: one row per new post, which says
    whether its reply was ``stored`` or ``fresh``, whether that reply is ``ok``
    and whether the post was ``loaded`` into the listings.

    A web post is always loaded, without model fields if need be.  A chat post
    whose reply is unusable has only its date.
    """
    web = ingest_classifieds(spark, inputs, listings, paths, as_of.date()).unionByName(
        ingest_marketplace(spark, inputs, current_listings(spark, listings, paths), paths, as_of.date()))
    stages = chat.chat_messages_pipeline(inputs.exports, as_of, keep=_materialize, kept=("allowed", "posts"))
    posts = stages["posts"]
    used = _used_replies(spark, inputs, replies.chat_requests(posts), paths, "chat", as_of)
    appended = _chat_step(spark, stages, used, current_listings(spark, listings, paths), paths)

    fresh = spark.read.schema(schemas.MODEL_REPLIES).parquet(*[paths.replies(s) for s in ("classifieds", "marketplace")])
    asked = replies.parse_model_replies(fresh).select(F.upper("source").alias("source"), "post_ref", F.col("ok").alias("_ok"))
    # A web post that was not sent to the model has a usable stored reply.
    web_report = web.join(asked, ["source", "post_ref"], "left").select(
        "source", "post_ref", F.when(F.col("_ok").isNull(), "stored").otherwise("fresh").alias("reply_from"),
        F.coalesce("_ok", F.lit(True)).alias("ok"), F.lit(True).alias("loaded"), *REPORT_COLUMNS)

    dated = posts.select("post_ref", utc_date(F.col("ts")).alias("listing_date"))
    rows = canonical.canonical_chat_rows(posts, used).drop("source", "listing_date")
    chat_report = (
        dated.join(used.select("post_ref", "ok", "fresh"), "post_ref")
        .join(rows, "post_ref", "left")
        .join(appended.select("post_ref", F.lit(True).alias("loaded")), "post_ref", "left")
        .select(F.lit(C.CHAT).alias("source"), "post_ref",
                F.when(F.col("fresh"), "fresh").otherwise("stored").alias("reply_from"), "ok",
                F.coalesce("loaded", F.lit(False)).alias("loaded"), *REPORT_COLUMNS))
    return web_report.unionByName(chat_report)
