"""Posts and their model replies mapped to the listings schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions.cleaning import (
    coerce_count, empty_as_null, laundry_flag, price_strip_symbols, utc_date,
)
from roomscope.operators.common import first_per_key

CANONICAL_COLUMNS = [
    "post_ref", "listing_url", "location", "price", "listing_date", "room_count", "bath_count",
    "people_count", "description_summary", "source", "contact", "laundry_available",
    "report_count", "image_url", "room_type", "other_details",
]
# Hidden ordering column carried for chat rows: (message time, file, line).
ORDER_COLUMN = "_order"


def web_posts(priced: DataFrame) -> DataFrame:
    """One post per url: the first card by page fetch time, page and position.

    ``priced`` carries the card's page ``fetched_at``.
    """
    posts = first_per_key(priced, ["url"], [F.unix_micros("fetched_at"), F.col("page_id"), F.col("pos")])
    return posts.withColumn("post_ref", F.col("url"))


def _reply(c: str):
    return empty_as_null(F.col(f"r.{c}"))


def canonical_web_rows(posts: DataFrame, replies: DataFrame, as_of: date = C.AS_OF_DATE) -> DataFrame:
    """Web posts joined to their chosen reply and mapped to listings columns.

    A post without a usable reply keeps its card and page fields and null
    model fields.  Prices use the digits-and-dots rule on the card text.
    """
    r = replies.where(F.col("ok")).alias("r")
    p = posts.alias("p")
    joined = p.join(r, (F.col("p.source") == F.col("r.source")) & (F.col("p.post_ref") == F.col("r.post_ref")), "left")
    is_market = F.col("p.source") == "marketplace"
    return joined.select(
        F.col("p.post_ref").alias("post_ref"),
        F.col("p.url").alias("listing_url"),
        F.when(is_market, F.col("p.location")).otherwise(_reply("main_location")).alias("location"),
        price_strip_symbols(F.col("p.price")).alias("price"),
        F.lit(as_of).alias("listing_date"),
        coerce_count(_reply("room_count")).alias("room_count"),
        coerce_count(_reply("bath_count")).alias("bath_count"),
        coerce_count(_reply("people_count")).alias("people_count"),
        F.when(is_market, _reply("description")).otherwise(F.col("p.description")).alias("description_summary"),
        F.upper(F.col("p.source")).alias("source"),
        _reply("contact").alias("contact"),
        laundry_flag(_reply("laundry_available")).alias("laundry_available"),
        F.lit(0).alias("report_count"),
        F.when(is_market, F.col("p.img")).otherwise(F.col("p.image_url")).alias("image_url"),
        _reply("room_type").alias("room_type"),
        _reply("other_details").alias("other_details"),
        F.lit(None).cast("struct<ts:timestamp,file:string,line_no:int>").alias(ORDER_COLUMN),
    )


def canonical_chat_rows(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Chat posts with a usable chosen reply, mapped to listings columns.

    Posts whose chosen reply is missing or unusable are left out (see
    :func:`chat_rejects`).  The listing date is the message date in UTC.
    """
    r = replies.where(F.col("ok") & (F.col("source") == "chat")).alias("r")
    p = posts.alias("p")
    joined = p.join(r, F.col("p.post_ref") == F.col("r.post_ref"), "inner")
    return joined.select(
        F.col("p.post_ref").alias("post_ref"),
        F.lit(None).cast("string").alias("listing_url"),
        _reply("main_location").alias("location"),
        price_strip_symbols(_reply("price")).alias("price"),
        utc_date(F.col("p.ts")).alias("listing_date"),
        coerce_count(_reply("room_count")).alias("room_count"),
        coerce_count(_reply("bath_count")).alias("bath_count"),
        coerce_count(_reply("people_count")).alias("people_count"),
        _reply("description_summary").alias("description_summary"),
        F.lit(C.CHAT).alias("source"),
        _reply("contact").alias("contact"),
        laundry_flag(_reply("laundry_available")).alias("laundry_available"),
        F.lit(0).alias("report_count"),
        _reply("image_url").alias("image_url"),
        _reply("room_type").alias("room_type"),
        _reply("other_details").alias("other_details"),
        F.struct(F.col("p.ts").alias("ts"), F.col("p.file").alias("file"),
                 F.col("p.line_no").alias("line_no")).alias(ORDER_COLUMN),
    )


def chat_rejects(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Chat posts whose chosen reply is missing, empty, an error or not JSON."""
    r = replies.where(F.col("source") == "chat").select("post_ref", "ok", "error", "reply_id")
    return posts.join(r, "post_ref", "left").where(~F.coalesce(F.col("ok"), F.lit(False))).select(
        "post_ref", "reply_id", F.coalesce(F.col("error"), F.lit("no reply")).alias("error"))


def canonical_listing_rows(web: DataFrame, chat: DataFrame) -> DataFrame:
    """Web and chat rows together, in the listings column order."""
    return web.unionByName(chat).select(*CANONICAL_COLUMNS, ORDER_COLUMN)
