"""Extraction-model requests and replies.

A request is built per post that still needs structuring; a stored reply is
parsed into typed text fields, and unusable replies are split off as rejects.
The model itself is supplied by the caller as a batch function over texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.functions.json_text import json_object, json_text, value_text
from roomscope.operators.common import deal_out, first_per_key, slices

# Reply keys read into text columns, and how many fields each source asks for.
REPLY_FIELDS = [
    "room_count", "bath_count", "people_count", "contact", "laundry_available", "room_type",
    "main_location", "description", "price", "description_summary", "image_url",
]
FIELDS_ASKED = {"marketplace": 8, "classifieds": 9, "chat": 11}


def _usable(fields: Column) -> Column:
    usable = fields.isNotNull() & (F.size(fields) > 0) & ~F.array_contains(F.map_keys(fields), "error")
    return F.coalesce(usable, F.lit(False))


def is_usable(reply: Column) -> Column:
    """Whether a reply is a JSON object with a key and without an ``error`` key."""
    return _usable(json_object(reply))


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """One row per reply with ``ok``, ``error`` and the reply's fields as text.

    A reply is usable when all of it, ignoring surrounding white space, is a
    JSON object with at least one key and no ``error`` key.  Numbers and
    booleans keep their JSON text; ``other_details`` keeps the JSON text of
    its value.  Unusable replies get null fields and a non-null ``error``.
    """
    parsed = replies.select("reply_id", "source", "post_ref", "requested_at", json_object(F.col("reply")).alias("_m"))
    error = (
        F.when(F.col("_m").isNull(), F.lit("reply is not a JSON object"))
        .when(F.size("_m") == 0, F.lit("empty reply"))
        .otherwise(F.coalesce(value_text(F.col("_m")["error"]), F.lit("error reply")))
    )
    details = F.col("_m")["other_details"]
    return parsed.withColumn("ok", _usable(F.col("_m"))).select(
        "reply_id", "source", "post_ref", "requested_at", "ok",
        F.when(~F.col("ok"), error).alias("error"),
        *[F.when(F.col("ok"), value_text(F.col("_m")[k])).alias(k) for k in REPLY_FIELDS],
        F.when(F.col("ok"), json_text(details)).alias("other_details"),
    )


def chosen_replies(parsed: DataFrame) -> DataFrame:
    """Per (source, post_ref) the latest reply, ties by the larger reply_id.

    Retried calls leave several replies per post; the latest one decides,
    usable or not.
    """
    return first_per_key(parsed, ["source", "post_ref"],
                         [-F.unix_micros("requested_at"), -F.col("reply_id")])


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def web_requests(posts: DataFrame) -> DataFrame:
    """One request per web post, which carries its page fields and ``post_ref``."""
    market = F.concat(
        F.lit("Extract the room listing fields (room_count, bath_count, people_count, description, "
              "contact, laundry_available, room_type, other_details) as JSON from this post:\n"),
        _text("details"),
    )
    classified = F.concat(
        F.lit("Extract the room listing fields (room_count, bath_count, people_count, description, "
              "contact, laundry_available, room_type, main_location, other_details) as JSON.\n"
              "Description:\n"),
        _text("description"),
        F.lit("\nAttributes:\n"),
        F.array_join(F.coalesce(F.col("attributes"), F.array().cast("array<string>")), "\n"),
        F.lit("\nLocation:\n"),
        _text("location"),
    )
    is_market = F.col("source") == "marketplace"
    n_fields = F.when(is_market, FIELDS_ASKED["marketplace"]).otherwise(FIELDS_ASKED["classifieds"])
    return posts.select("source", "post_ref", n_fields.cast("int").alias("n_fields"),
                        F.when(is_market, market).otherwise(classified).alias("request"))


def chat_requests(posts: DataFrame) -> DataFrame:
    """One request per chat post, which carries ``message`` and ``post_ref``."""
    return posts.select(
        F.lit("chat").alias("source"), "post_ref",
        F.lit(FIELDS_ASKED["chat"]).alias("n_fields"),
        F.concat(
            F.lit("This group-chat message may offer housing. Extract room_count, bath_count, "
                  "people_count, contact, laundry_available, room_type, price, main_location, "
                  "description_summary, image_url and other_details as JSON:\n"),
            _text("message"),
        ).alias("request"),
    )


def build_model_requests(web_posts: DataFrame, chat_posts: DataFrame) -> DataFrame:
    """One request text per post, with the number of fields asked for.

    A request always contains the post's own text verbatim, null inputs as empty.
    """
    return web_requests(web_posts).unionByName(chat_requests(chat_posts))


def keyword_extractor(texts: pd.Series) -> pd.Series:
    """A deterministic stand-in for the language model.

    Reads a few fields with regular expressions and answers in the reply
    format; it does not summarise or translate.
    """
    import json
    import re

    out = []
    for t in texts:
        t = t or ""
        low = t.lower()
        rooms = re.search(r"(\d+)\s*(?:br|bed)", low)
        baths = re.search(r"(\d+(?:\.\d+)?)\s*(?:ba|bath)", low)
        phone = re.search(r"[0-9][-0-9\s()]{7,}[0-9]", t)
        price = re.search(r"\$\s*([0-9][0-9,]*)", t)
        place = re.search(r"\nLocation:\n(.+)", t)
        room_type = "Shared" if "shared" in low else ("Private" if "private" in low else "")
        laundry = "1" if ("laundry" in low or "w/d" in low) else "0"
        out.append(json.dumps({
            "room_count": rooms.group(1) if rooms else "",
            "bath_count": baths.group(1) if baths else "",
            "people_count": "",
            "contact": phone.group(0) if phone else "",
            "laundry_available": laundry,
            "room_type": room_type,
            "price": price.group(1) if price else "",
            "main_location": place.group(1).strip() if place else "",
            "other_details": {},
        }))
    return pd.Series(out)


def extract_listing_fields(requests: DataFrame,
                           extractor: Callable[[pd.Series], pd.Series] = keyword_extractor,
                           concurrency: int | None = None,
                           open_client: Callable[[], Callable[[pd.Series], pd.Series]] | None = None) -> DataFrame:
    """Run a model over every request; a failure becomes an error reply on its row.

    ``extractor`` maps a batch of request texts to a batch of JSON replies.
    With ``open_client``, a function returning such an extractor, the client
    is opened once per task and reused for all of its Arrow batches.
    ``concurrency`` bounds the number of parallel model callers by
    repartitioning.  Replies are not repeatable, so callers should persist
    the result before splitting rows from rejects.
    """
    import json

    def ask(model: Callable[[pd.Series], pd.Series], texts: pd.Series) -> list[str]:
        try:
            answers = list(model(texts))
            if len(answers) != len(texts):
                raise ValueError(f"model returned {len(answers)} replies for {len(texts)} requests")
            return answers
        except Exception as exc:
            if len(texts) == 1:
                return [json.dumps({"error": f"{type(exc).__name__}: {exc}"})]
            # One request may spoil its batch, so each is asked again alone.
            return [answer for i in range(len(texts)) for answer in ask(model, texts.iloc[i:i + 1])]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = open_client() if open_client is not None else extractor
        for b in slices(batches):
            yield pd.DataFrame({"source": b["source"], "post_ref": b["post_ref"], "reply": ask(model, b["request"])})

    df = requests.select("source", "post_ref", "request")
    df = df.repartition(concurrency) if concurrency else deal_out(df, "source", "post_ref")
    return df.mapInPandas(call, "source string, post_ref string, reply string")


def fresh_replies(requests: DataFrame, chosen: DataFrame, as_of: date | datetime,
                  ask: Callable[[DataFrame], DataFrame] = extract_listing_fields) -> DataFrame:
    """``ask`` the model about every post whose ``chosen`` reply is missing or unusable.

    The answers have the columns of stored replies, so that a later run can read
    them as such; their ids lie above all numbered ones.  They must be written
    before they are used, for a model need not answer twice alike.
    """
    usable = chosen.where("ok").select("source", "post_ref")
    asked = requests.join(usable, ["source", "post_ref"], "left_anti")
    number = F.shiftrightunsigned(F.xxhash64("source", "post_ref", "requested_at"), 2) + F.lit(1 << 62)
    return (ask(asked)
            .withColumn("requested_at", F.lit(as_of).cast("timestamp"))
            .select(number.alias("reply_id"), "source", "post_ref", "requested_at", "reply"))


def with_fresh_replies(chosen: DataFrame, fresh: DataFrame) -> DataFrame:
    """The ``chosen`` stored replies, replaced where there is a fresh one."""
    replaced = chosen.join(fresh.select("source", "post_ref"), ["source", "post_ref"], "left_anti")
    return replaced.withColumn("fresh", F.lit(False)).unionByName(
        parse_model_replies(fresh).withColumn("fresh", F.lit(True)))
