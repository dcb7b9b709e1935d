"""Reports on the market: where rooms are, who looks for them, what users reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions.cleaning import phone_key, price_strip_symbols, strip_ws
from roomscope.operators import users
from roomscope.operators.analytics import explode_details
from roomscope.operators.pages import card_prices_with_floor, with_page_info
from roomscope.operators.search import visible_listings


def standard_locations(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Each listing's location as a city and state of the preference form.

    Trailing zip codes go; of the pieces between commas the last two decide, or
    the last alone if it names a city of one state only.  Letter case never
    matters.  Without a match all three new columns are null.

    The form's list has a few dozen rows, and distinct location texts are
    matched once each.
    """
    form = cities.groupBy(F.lower("state").alias("s"), F.lower("city").alias("c")).agg(F.min(F.struct("state", "city")).alias("pair"))
    alone = form.groupBy("c").agg(F.count("*").alias("states"), F.first("pair").alias("only")).where("states = 1")
    ending = F.regexp_replace("location", r"(?U)[0-9\-\s]+\z", "")
    pieces = F.filter(F.transform(F.split(ending, ","), strip_ws), lambda p: p != "")
    texts = listings.select("location").distinct().withColumn("p", pieces).select(
        "location", F.lower(F.try_element_at("p", F.lit(-1))).alias("last"), F.lower(F.try_element_at("p", F.lit(-2))).alias("before"))
    matched = (texts.join(form, (F.col("last") == F.col("s")) & (F.col("before") == form["c"]), "left").drop("c", "s")
               .join(alone, F.col("last") == F.col("c"), "left")
               .select(F.col("location").alias("text"), F.coalesce("pair", "only").alias("at")))
    return listings.select("room_id", "location").join(matched, F.col("location").eqNullSafe(F.col("text")), "left").select(
        "room_id", "location", F.col("at.state").alias("state"), F.col("at.city").alias("city"),
        F.concat("at.city", F.lit(", "), "at.state").alias("place"))


def named_places(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Each different ``location`` with the ``place`` that it names, if any."""
    texts = rows.select("location").distinct()
    return standard_locations(texts.select(F.col("location").alias("room_id"), "location"), cities).select("location", "place")


def city_supply_demand(cities: DataFrame, listings: DataFrame, prefs: DataFrame) -> DataFrame:
    """Visible rooms and saved searches in every city of the preference form,
    with the medians of prices and of the highest prices searched for."""
    form = cities.select("state", "city").distinct()
    shown = visible_listings(listings)
    rooms = (standard_locations(shown, cities).join(shown.select("room_id", "price"), "room_id")
             .groupBy("state", "city").agg(F.count("*").alias("rooms"), F.median("price").alias("median_price")))
    searches = prefs.groupBy(F.lower(strip_ws("city")).alias("s"), F.lower(strip_ws("location")).alias("c")).agg(
        F.count("*").alias("searches"), F.median("maxprice").alias("median_maxprice"))
    return (form.join(rooms, ["state", "city"], "left")
            .join(searches, (F.lower("state") == F.col("s")) & (F.lower("city") == F.col("c")), "left")
            .select("state", "city", F.coalesce("rooms", F.lit(0)).alias("rooms"), F.col("median_price").cast("double").alias("median_price"),
                    F.coalesce("searches", F.lit(0)).alias("searches"), F.col("median_maxprice").cast("double").alias("median_maxprice")))


def moderation_queue(reports: DataFrame, listings: DataFrame) -> DataFrame:
    """Rooms that reports hide from searches, with the reason given most often.

    Only accepted reports count.  Comments are compared without surrounding
    white space and in lower case; of equally frequent ones the first in the
    alphabet is the reason.
    """
    accepted = users.accept_reports(reports).where("accepted").select("seq", "room_id", "comments")
    times = reports.groupBy("seq").agg(F.min("reported_at").alias("reported_at"))
    reason: Column = F.nullif(F.lower(strip_ws("comments")), F.lit(""))
    # Counted per reason first, so a room with very many reports is few rows.
    counted = accepted.join(times, "seq").groupBy("room_id", reason.alias("reason")).agg(
        F.count("*").alias("n"), F.min("reported_at").alias("first_at"), F.max("reported_at").alias("last_at"))
    given = F.when(F.col("reason").isNotNull(), F.struct((-F.col("n")).alias("n"), "reason"))
    rooms = counted.groupBy("room_id").agg(
        F.sum("n").alias("reports"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.min(given).alias("top"))
    after = F.col("report_count") + F.col("reports")
    return listings.join(rooms, "room_id").where(after >= C.HIDE_AT_REPORTS).select(
        "room_id", after.cast("int").alias("count_after"), "reports",
        (F.col("report_count") < C.HIDE_AT_REPORTS).alias("newly_hidden"), "first_at", "last_at",
        F.col("top.reason").alias("reason"), F.coalesce(-F.col("top.n"), F.lit(0)).cast("bigint").alias("reason_count"),
        "listing_url", "location", "price", "contact")


def consolidate_listings(listings: DataFrame) -> DataFrame:
    """For each listing the one that it is merged into, with the number of rows
    merged there and the sum of their reports.

    Web rows with one url are one post.  Chat rows with the phone key, location
    and price of another row are merged into it, web rows first.  The smallest
    room id stays.  A null count keeps the sum null, so a hidden room stays hidden.
    """
    rows = listings.select("room_id", "listing_url", "location", "price", "report_count",
                           (F.col("source") == C.CHAT).alias("chat"), phone_key("contact").alias("phone"))
    web = rows.where(~F.col("chat"))
    first = web.where("listing_url is not null").groupBy("listing_url").agg(F.min("room_id").alias("first_id"))
    web = web.join(first, "listing_url", "left").withColumn("kept_id", F.coalesce("first_id", "room_id"))
    chat = rows.where("chat")
    keys = ["phone", "location", "price"]
    posts = web.where("kept_id = room_id").select(*keys, "room_id", F.lit(1).alias("order")).union(
        chat.select(*keys, "room_id", F.lit(2).alias("order")))
    kept = posts.where("phone is not null and location is not null and price is not null").groupBy(*keys).agg(
        F.min(F.struct("order", "room_id"))["room_id"].alias("group_id"))
    merged = web.select("room_id", "kept_id", "report_count").union(
        chat.join(kept, keys, "left").select("room_id", F.coalesce("group_id", "room_id"), "report_count"))
    sums = merged.groupBy("kept_id").agg(
        F.count("*").alias("copies"),
        F.when(F.count("report_count") == F.count("*"), F.sum("report_count")).cast("int").alias("report_count"))
    return merged.select("room_id", "kept_id").join(sums, "kept_id").select("room_id", "kept_id", "copies", "report_count")


def card_sightings(classified_cards: DataFrame, market_cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Each time that a card showed a post above the price floor at a readable
    price, ``seen_price``."""
    columns = ["page_id", "pos", "url", "price"]
    cards = classified_cards.select(*columns, F.lit("classifieds").alias("source")).union(
        market_cards.select(*columns, F.lit("marketplace").alias("source")))
    return (card_prices_with_floor(with_page_info(cards, pages)).withColumn("seen_price", price_strip_symbols("price"))
            .where("seen_price is not null"))


def price_changes(classified_cards: DataFrame, market_cards: DataFrame, pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored posts whose latest card shows another price.

    Ingests never update a known post, so this is where a new price appears.
    Cards at or below the price floor, or without a readable price, don't count.
    """
    latest = card_sightings(classified_cards, market_cards, pages).groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "pos", "seen_price")).alias("seen"))
    return listings.join(latest, F.col("listing_url") == F.col("url")).where(
        ~F.col("price").eqNullSafe(F.col("seen.seen_price"))).select(
        "room_id", "listing_url", "price", "seen.seen_price", (F.col("seen.seen_price") - F.col("price")).alias("change"),
        F.col("seen.fetched_at").alias("seen_at"))


def post_histories(classified_cards: DataFrame, market_cards: DataFrame, pages: DataFrame, listings: DataFrame) -> DataFrame:
    """When each web post was first and last seen, at what prices, how often its
    price fell, since when its page is gone, and the listings stored for it.

    A page is gone if its latest fetch says so and no card has shown it since.
    Sightings are summed up by day first, so a post that every crawl finds isn't
    one long group.
    """
    post = ["source", "url"]
    seen = card_sightings(classified_cards, market_cards, pages).where("url is not null").withColumn(
        "day", F.to_date("fetched_at")).withColumn("at", F.struct("fetched_at", "page_id", "pos", "seen_price"))
    earlier = F.lag("seen_price").over(Window.partitionBy(*post, "day").orderBy("at"))
    days = seen.withColumn("cut", F.col("seen_price") < earlier).groupBy(*post, "day").agg(
        F.count("*").alias("n"), F.count_if("cut").alias("cuts"), F.min("at").alias("first"), F.max("at").alias("last"))
    evening = F.lag("last.seen_price").over(Window.partitionBy(*post).orderBy("day"))
    posts = days.withColumn("overnight", (F.col("first.seen_price") < evening).cast("int")).groupBy(*post).agg(
        F.sum("n").alias("sightings"), F.min("first").alias("first"), F.max("last").alias("last"),
        (F.sum("cuts") + F.coalesce(F.sum("overnight"), F.lit(0))).alias("cuts"))
    fetched = pages.where("kind = 'detail'").groupBy(*post).agg(
        F.max(F.struct("fetched_at", "page_id", "status")).alias("page"))
    stored = listings.where("listing_url is not null").groupBy(F.col("listing_url").alias("url")).agg(
        F.sort_array(F.collect_list("room_id")).alias("room_ids"))
    gone = F.col("page.status").isin(404, 410) & (F.col("page.fetched_at") >= F.col("last.fetched_at"))
    return posts.join(fetched, post, "left").join(stored, "url", "left").select(
        "source", "url", "sightings", F.col("first.fetched_at").alias("first_seen"), F.col("last.fetched_at").alias("last_seen"),
        F.col("first.seen_price").alias("first_price"), F.col("last.seen_price").alias("last_price"), "cuts",
        F.when(gone, F.col("page.fetched_at")).alias("gone_at"),
        F.coalesce("room_ids", F.array().cast("array<bigint>")).alias("room_ids"))


def search_facets(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """How many visible rooms of each place have each value of each detail.

    Labels and values are compared without surrounding white space and in lower
    case, and a room that repeats a value counts once.  Rooms whose location
    names no known place share the null place.
    """
    shown = visible_listings(listings)
    details = explode_details(shown).select(
        "room_id", *[F.lower(strip_ws(c)).alias(c) for c in ("label", "value")]).where("label != '' and value != ''").distinct()
    return details.join(standard_locations(shown, cities).select("room_id", "place"), "room_id").groupBy(
        "place", "label", "value").agg(F.count("*").alias("rooms"))
