"""Saved-preference alerts: match fresh listings, keep the cheapest, render digests.

A preference matches a listing when each of its ceiling price, room type and
``City, ST`` location is either null (a wildcard) or satisfied.  Written
literally, the null-or-equal test plans as a nested loop; here every fresh
listing is expanded into four rows, one per wildcard mask, so each user
joins on exact keys of its own mask.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.operators.common import ranked

# Masks: bit 1 set when the room type is a wildcard, bit 2 when the location is.
MASKS = [0, 1, 2, 3]


def resolve_preference_locations(prefs: DataFrame, cities: DataFrame) -> DataFrame:
    """Check each saved (state, city) pair against the form's list and build
    the ``City, ST`` alert key; a missing part keeps the key null."""
    pairs = cities.select(F.col("state").alias("_s"), F.col("city").alias("_c")).distinct().withColumn("_known", F.lit(True))
    joined = prefs.join(
        pairs, (prefs["city"] == F.col("_s")) & (prefs["location"] == F.col("_c")), "left")
    return joined.select(
        "user_email",
        F.col("city").alias("state"),
        F.col("location").alias("city"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        alert_location().alias("alert_location"),
    )


def alert_location() -> Column:
    """A saved search's ``City, ST``; null when either part is missing."""
    return F.concat(F.col("location"), F.lit(", "), F.col("city"))


def alert_users(prefs: DataFrame) -> DataFrame:
    """Users who want alerts, with their mask and exact-match keys."""
    users = prefs.where(F.coalesce(F.col("getalerts"), F.lit(False))).select(
        "user_email", "room_type", "maxprice", alert_location().alias("alert_location"))
    mask = (F.when(F.col("room_type").isNull(), 1).otherwise(0)
            + F.when(F.col("alert_location").isNull(), 2).otherwise(0))
    return users.select("user_email", "maxprice", mask.alias("mask"),
                        F.col("alert_location").alias("k_loc"), F.col("room_type").alias("k_rt"))


def fresh_listings(listings: DataFrame, as_of: date = C.AS_OF_DATE, days: int = C.ALERT_DAYS) -> DataFrame:
    """Listings dated from ``as_of - days`` to ``as_of``, both included.

    The date range is a literal filter, so it prunes partitions of a table
    stored by ``listing_date``.
    """
    return listings.where(F.col("listing_date").between(F.lit(as_of - timedelta(days=days)), F.lit(as_of)))


def masked(listings: DataFrame) -> DataFrame:
    """Each listing once per mask, with the keys its mask compares."""
    m = F.explode(F.array(*[F.lit(x) for x in MASKS])).alias("mask")
    rows = listings.select("room_id", "price", "location", "room_type", m)
    return rows.select(
        "room_id", "price", "mask",
        F.when(F.col("mask").bitwiseAND(2) == 0, F.col("location")).alias("k_loc"),
        F.when(F.col("mask").bitwiseAND(1) == 0, F.col("room_type")).alias("k_rt"),
    ).where(
        ((F.col("mask").bitwiseAND(2) != 0) | F.col("k_loc").isNotNull())
        & ((F.col("mask").bitwiseAND(1) != 0) | F.col("k_rt").isNotNull())
    )


BUCKET = ["mask", "k_loc", "k_rt"]


def _bucket_join(left: DataFrame, right: DataFrame) -> Column:
    return (
        (left["mask"] == right["mask"])
        & left["k_loc"].eqNullSafe(right["k_loc"])
        & left["k_rt"].eqNullSafe(right["k_rt"])
    )


def top_alerts(prefs: DataFrame, cities: DataFrame, listings: DataFrame, as_of: date = C.AS_OF_DATE,
               k: int = C.ALERT_TOP_K) -> DataFrame:
    """The ``k`` cheapest matches per user, nulls last, ties by room_id.

    The price rule is only a ceiling and the order is cheapest first, so
    each mask bucket is cut to its ``k`` cheapest rows before the join; the
    join then produces at most ``k`` rows per user.
    """
    order = [F.col("price").asc_nulls_last(), F.col("room_id").asc()]
    cheapest = ranked(masked(fresh_listings(listings, as_of)), BUCKET, order, k).drop("rank")
    users = alert_users(prefs)
    c = cheapest.alias("l")
    u = users.alias("u")
    joined = u.join(
        c,
        (F.col("u.mask") == F.col("l.mask")) & F.col("u.k_loc").eqNullSafe(F.col("l.k_loc"))
        & F.col("u.k_rt").eqNullSafe(F.col("l.k_rt")),
    ).where(F.col("u.maxprice").isNull() | (F.col("l.price") <= F.col("u.maxprice")))
    matched = joined.select(F.col("u.user_email").alias("user_email"), F.col("l.room_id").alias("room_id"),
                            F.col("l.price").alias("price"))
    top = ranked(matched, ["user_email"], order, k)
    return top.select("user_email", F.col("rank").cast("int").alias("rank"), "room_id", "price")


def match_alerts(prefs: DataFrame, cities: DataFrame, listings: DataFrame,
                 as_of: date = C.AS_OF_DATE) -> DataFrame:
    """Per alert user, the number of fresh listings that match.

    Counts come from per-bucket cumulative counts by price: each distinct
    (bucket, ceiling) asked by users is answered once, by a running sum over
    the bucket's distinct prices, and joined back to the users.  No step is
    proportional to users times listings.
    """
    rows = masked(fresh_listings(listings, as_of))
    users = alert_users(prefs)
    by_price = rows.where(F.col("price").isNotNull()).groupBy(*BUCKET, "price").agg(
        F.count(F.lit(1)).alias("cnt"))
    totals = rows.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("total"))
    asks = users.where(F.col("maxprice").isNotNull()).select(*BUCKET, F.col("maxprice").alias("price")).distinct()
    events = by_price.select(*BUCKET, "price", "cnt", F.lit(0).alias("kind")).unionByName(
        asks.select(*BUCKET, "price", F.lit(0).cast("bigint").alias("cnt"), F.lit(1).alias("kind")))
    w = Window.partitionBy(*BUCKET).orderBy("price", "kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = events.withColumn("n", F.sum("cnt").over(w)).where(F.col("kind") == 1) \
        .select(*BUCKET, F.col("price").alias("maxprice"), "n")
    u = users.alias("u")
    a = answered.alias("a")
    t = totals.alias("t")
    capped = u.where(F.col("maxprice").isNotNull()).join(
        a, _bucket_join(u, a) & (F.col("u.maxprice") == F.col("a.maxprice")), "left"
    ).select(F.col("u.user_email").alias("user_email"), F.coalesce(F.col("a.n"), F.lit(0)).alias("n_matches"))
    open_ = u.where(F.col("maxprice").isNull()).join(t, _bucket_join(u, t), "left").select(
        F.col("u.user_email").alias("user_email"), F.coalesce(F.col("t.total"), F.lit(0)).alias("n_matches"))
    return capped.unionByName(open_).select("user_email", F.col("n_matches").cast("bigint").alias("n_matches"))


def _na(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("n/a"))


def alert_digest_text(ranked_matches: DataFrame, listings: DataFrame) -> DataFrame:
    """One digest per user with matches: ``n``, room ids in rank order and a body.

    Each entry shows location, room type, people count, price, summary and
    link; missing values print as ``n/a``.
    """
    info = listings.select("room_id", "location", "room_type", "people_count", "price",
                           "description_summary", "listing_url")
    j = ranked_matches.select("user_email", "rank", "room_id").join(info, "room_id", "left")
    entry = F.struct(
        F.col("rank").alias("rank"), F.col("room_id").alias("room_id"),
        F.concat(
            F.col("rank").cast("string"), F.lit(". "), _na(F.col("location")),
            F.lit(" | "), _na(F.col("room_type")),
            F.lit(" | people: "), _na(F.col("people_count")),
            F.lit(" | price: "), _na(F.col("price")),
            F.lit("\n   "), _na(F.col("description_summary")),
            F.lit("\n   "), _na(F.col("listing_url")),
        ).alias("text"),
    )
    g = j.groupBy("user_email").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    return g.select(
        "user_email",
        F.size("e").cast("int").alias("n"),
        F.transform("e", lambda x: x["room_id"]).alias("room_ids"),
        F.concat(
            F.lit("New rooms matching your saved search:\n"),
            F.array_join(F.transform("e", lambda x: x["text"]), "\n"),
        ).alias("body"),
    )


# The same results as plain SQL (DuckDB, tables as views), checked by the tests: the literal wildcard join.
RESOLVE_PREFERENCE_LOCATIONS_SQL = """
SELECT p.user_email, p.city AS state, p.location AS city,
       EXISTS (SELECT 1 FROM city_states c WHERE c.state = p.city AND c.city = p.location) AS known,
       p.location || ', ' || p.city AS alert_location
FROM user_preferences p
"""
