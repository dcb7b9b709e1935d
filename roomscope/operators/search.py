"""Filtered searches over the listings table, one at a time or for all users.

A search hides rooms reported three times or more, then keeps the listings
that match a location text, a price range, a room type and a laundry flag,
newest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions.cleaning import strip_ws
from roomscope.operators.common import ranked
from roomscope.sources.schemas import LISTING_FIELDS

ROOM_TYPES = ("shared", "private")


def visible_listings(listings: DataFrame) -> DataFrame:
    """Listings with fewer than three reports; a null count is hidden.

    Returns every column except the vector.
    """
    return listings.where(F.col("report_count") < C.HIDE_AT_REPORTS).select(*LISTING_FIELDS)


def location_matches(location: Column, pattern: str) -> Column:
    """Case-insensitive substring test in which ``%`` and ``_`` are wildcards."""
    return F.lower(location).like("%" + pattern.strip().lower().replace("\\", "\\\\") + "%")


def filter_listings(listings: DataFrame, location: str | None = None,
                    min_price: int | None = None, max_price: int | None = None,
                    room_type: str | None = None, laundry: bool | None = None) -> DataFrame:
    """AND together the filters that are given.

    ``0`` and ``False`` do filter; an empty or blank location does not.  The
    room type argument must be ``Shared`` or ``Private``.
    """
    cond = F.lit(True)
    if location is not None and location.strip() != "":
        cond = cond & location_matches(F.col("location"), location)
    if min_price is not None:
        cond = cond & (F.col("price") >= F.lit(min_price))
    if max_price is not None:
        cond = cond & (F.col("price") <= F.lit(max_price))
    if room_type is not None:
        if room_type not in ("Shared", "Private"):
            raise ValueError("room_type must be 'Shared' or 'Private'")
        cond = cond & (F.lower(F.col("room_type")) == F.lit(room_type.lower()))
    if laundry is not None:
        cond = cond & (F.col("laundry_available") == F.lit(bool(laundry)))
    return listings.where(cond)


def newest_listings(df: DataFrame, k: int = C.SEARCH_TOP_K) -> DataFrame:
    """The ``k`` newest rows, ties by ``room_id``; ``rank`` is 1-based.

    The limit runs first (a distributed top-k), so numbering touches k rows.
    """
    order = [F.col("listing_date").desc_nulls_last(), F.col("room_id").asc()]
    top = df.orderBy(*order).limit(k)
    return ranked(top, [], order, None).select("rank", *[c for c in df.columns])


def filtered_listing_search(listings: DataFrame, location: str | None = C.DEFAULT_LOCATION,
                            min_price: int | None = C.DEFAULT_MIN_PRICE,
                            max_price: int | None = C.DEFAULT_MAX_PRICE,
                            room_type: str | None = C.DEFAULT_ROOM_TYPE,
                            laundry: bool | None = C.DEFAULT_LAUNDRY,
                            k: int = C.SEARCH_TOP_K) -> DataFrame:
    """One search: visible listings, the filters, then the ``k`` newest."""
    return newest_listings(
        filter_listings(visible_listings(listings), location, min_price, max_price, room_type, laundry),
        k,
    )


def resolve_search_defaults(prefs: DataFrame) -> DataFrame:
    """Complete search parameters from each saved preference.

    Empty or null location becomes Boston; the saved price bounds count only
    when both are set, otherwise 200 to 3000; a null room type becomes
    Private and null amenities (which means laundry) becomes true.
    """
    both = F.col("minprice").isNotNull() & F.col("maxprice").isNotNull()
    return prefs.select(
        "user_email",
        F.when(F.col("location").isNull() | (F.col("location") == ""), F.lit(C.DEFAULT_LOCATION))
        .otherwise(F.col("location")).alias("location"),
        F.when(both, F.col("minprice")).otherwise(F.lit(C.DEFAULT_MIN_PRICE).cast("bigint")).alias("min_price"),
        F.when(both, F.col("maxprice")).otherwise(F.lit(C.DEFAULT_MAX_PRICE).cast("bigint")).alias("max_price"),
        F.coalesce(F.col("room_type"), F.lit(C.DEFAULT_ROOM_TYPE)).alias("room_type"),
        F.coalesce(F.col("amenities"), F.lit(C.DEFAULT_LAUNDRY)).alias("laundry"),
    )


def _literal_key(pattern: Column) -> Column:
    """The longest run of a LIKE pattern that holds no wildcard."""
    pieces = F.split(pattern, "[%_]")
    return F.coalesce(
        F.element_at(
            F.array_sort(
                F.transform(pieces, lambda p: F.struct((-F.length(p)).alias("n"), p.alias("s")))
            ),
            1,
        )["s"],
        F.lit(""),
    )


def match_patterns_to_locations(patterns: DataFrame, locations: DataFrame) -> DataFrame:
    """Pair LIKE patterns (column ``pattern``) with texts (``loc``) they occur in.

    Written as an equi-join rather than a nested loop: each pattern is keyed
    by its longest literal run, each text is expanded into its substrings of
    the lengths that occur among those keys, and ``like`` checks the rest.
    The set of key lengths is bounded by the longest pattern.
    """
    keyed = patterns.select("pattern", _literal_key(F.col("pattern")).alias("key")).distinct()
    lengths = sorted(r["n"] for r in keyed.select(F.length("key").alias("n")).distinct().collect())
    if not lengths:
        return patterns.sparkSession.createDataFrame([], "pattern string, loc string")
    len_arr = F.array(*[F.lit(n) for n in lengths])
    subs = locations.select(
        "loc",
        F.explode(
            F.flatten(
                F.transform(
                    len_arr,
                    lambda n: F.when(n == 0, F.array(F.lit("")))
                    .when(
                        F.length("loc") >= n,
                        F.transform(
                            F.sequence(F.lit(1), F.length("loc") - n + 1),
                            lambda i: F.substring(F.col("loc"), i, n),
                        ),
                    )
                    .otherwise(F.array().cast("array<string>")),
                )
            )
        ).alias("key"),
    ).distinct()
    return (
        keyed.join(subs, "key")
        .where(F.like(F.col("loc"), F.concat(
            F.lit("%"), F.replace(F.col("pattern"), F.lit("\\"), F.lit("\\\\")), F.lit("%"))))
        .select("pattern", "loc")
        .distinct()
    )


def _covering_intervals(widths: Column, widest: int) -> Column:
    """The nested intervals (``width``, ``part``) that make up the range from
    ``min_price`` to ``max_price`` without overlap: of each width one at the
    lower end and one at the upper end, where the wider ones don't fit.
    ``widest`` is the largest price that occurs, so the range ends there."""
    low = F.greatest(F.col("min_price"), F.lit(-widest - 1))
    end = F.least(F.col("max_price"), F.lit(widest)) + 1

    def of_width(w: Column) -> Column:
        first = -F.call_function("shiftright", -low, w)
        last = F.call_function("shiftright", end, w)
        at_start = F.when((first < last) & (F.abs(first % 2) == 1), F.struct(w.alias("width"), first.alias("part")))
        at_end = F.when((first < last) & (F.abs(last % 2) == 1), F.struct(w.alias("width"), (last - 1).alias("part")))
        return F.array_compact(F.array(at_start, at_end))

    return F.flatten(F.transform(widths, of_width))


def refresh_personal_feeds(prefs: DataFrame, listings: DataFrame, k: int = C.SEARCH_TOP_K) -> DataFrame:
    """For every user at once, the ``k`` newest visible listings of their saved search.

    Users sharing the same resolved search share one evaluation: the plan
    ranks per distinct search and joins the top ``k`` back to the users.
    Listings are first cut to the ``k`` newest per location, room type,
    laundry and price interval, which cannot change any result.
    Users whose room type is neither shared nor private (any case), or whose
    minimum price exceeds the maximum, get no rows.
    """
    searches = (
        resolve_search_defaults(prefs)
        .where(F.lower("room_type").isin(*ROOM_TYPES) & (F.col("min_price") <= F.col("max_price")))
        .select(
            "user_email",
            F.lower(strip_ws("location")).alias("pattern"),
            "min_price", "max_price",
            F.lower("room_type").alias("rt"),
            "laundry",
        )
    )
    skeys = ["pattern", "min_price", "max_price", "rt", "laundry"]
    distinct_searches = searches.select(*skeys).distinct()

    cand = (
        visible_listings(listings)
        .where(F.col("price").isNotNull() & F.col("laundry_available").isNotNull()
               & F.lower("room_type").isin(*ROOM_TYPES))
        .select("room_id", "listing_date", "price", F.lower("location").alias("loc"),
                F.lower("room_type").alias("rt"), F.col("laundry_available").alias("laundry"))
    )

    # Prices are grouped into nested intervals of 1, 2, 4, ... dollars.  Only
    # the k newest listings of an interval can reach a search that covers it,
    # and a search's range consists of at most two intervals of each width.
    newest = [F.col("listing_date").desc(), F.col("room_id").asc()]
    widest = cand.agg(F.max(F.abs("price"))).first()[0] or 0
    widths = F.array(*[F.lit(w) for w in range(widest.bit_length() + 2)])
    one_price = ranked(cand, ["loc", "rt", "laundry", "price"], newest, k).drop("rank")
    nested = one_price.select("*", F.explode(widths).alias("width")).withColumn("part", F.expr("shiftright(price, width)"))
    by_place = ranked(nested, ["loc", "rt", "laundry", "width", "part"], newest, k).drop("rank")
    everywhere = ranked(by_place, ["rt", "laundry", "width", "part"], newest, k).drop("rank")
    covers = distinct_searches.select("*", F.explode(_covering_intervals(widths, widest)).alias("i")).select(*skeys, "i.*")

    located = covers.where(F.col("pattern") != "")
    pairs = match_patterns_to_locations(
        located.select("pattern").distinct(),
        cand.where(F.col("loc").isNotNull()).select("loc").distinct(),
    )
    by_location = located.join(pairs, "pattern").join(by_place, ["loc", "rt", "laundry", "width", "part"])
    anywhere = covers.where(F.col("pattern") == "").join(everywhere, ["rt", "laundry", "width", "part"])
    cols = skeys + ["room_id", "listing_date", "price"]
    hits = by_location.select(*cols).unionByName(anywhere.select(*cols))
    top = ranked(hits, skeys, [F.col("listing_date").desc(), F.col("room_id").asc()], k)
    return (
        searches.join(top, skeys)
        .select("user_email", F.col("rank").cast("int").alias("rank"), "room_id", "listing_date", "price")
    )


# The same results as plain SQL (DuckDB, tables as views), checked by the tests for the results above.
VISIBLE_LISTINGS_SQL = """
SELECT room_id, listing_url, location, price, listing_date, room_count, bath_count, people_count, description_summary, source, contact, laundry_available, report_count, image_url, room_type, other_details
FROM listings WHERE report_count < 3
"""

FILTERED_LISTING_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listing_date DESC, room_id) AS INTEGER) AS rank, *
FROM (
    SELECT room_id, listing_url, location, price, listing_date, room_count, bath_count, people_count, description_summary, source, contact, laundry_available, report_count, image_url, room_type, other_details
    FROM listings
    WHERE report_count < 3 AND lower(location) LIKE '%boston%'
      AND price >= 200 AND price <= 3000 AND lower(room_type) = 'private' AND laundry_available = true
    ORDER BY listing_date DESC, room_id LIMIT 10
)
"""

RESOLVE_SEARCH_DEFAULTS_SQL = """
SELECT user_email,
           CASE WHEN location IS NULL OR location = '' THEN 'Boston' ELSE location END AS location,
           CAST(CASE WHEN minprice IS NOT NULL AND maxprice IS NOT NULL THEN minprice ELSE 200 END AS BIGINT) AS min_price,
           CAST(CASE WHEN minprice IS NOT NULL AND maxprice IS NOT NULL THEN maxprice ELSE 3000 END AS BIGINT) AS max_price,
           coalesce(room_type, 'Private') AS room_type,
           coalesce(amenities, true) AS laundry
    FROM user_preferences
"""

REFRESH_PERSONAL_FEEDS_SQL = """
WITH s AS (
    SELECT user_email,
           CASE WHEN location IS NULL OR location = '' THEN 'Boston' ELSE location END AS location,
           CAST(CASE WHEN minprice IS NOT NULL AND maxprice IS NOT NULL THEN minprice ELSE 200 END AS BIGINT) AS min_price,
           CAST(CASE WHEN minprice IS NOT NULL AND maxprice IS NOT NULL THEN maxprice ELSE 3000 END AS BIGINT) AS max_price,
           coalesce(room_type, 'Private') AS room_type,
           coalesce(amenities, true) AS laundry
    FROM user_preferences
), m AS (
    SELECT s.user_email, v.room_id, v.listing_date, v.price
    FROM s JOIN listings v
      ON v.report_count < 3
     AND (trim(s.location) = '' OR lower(v.location) LIKE '%' || lower(trim(s.location)) || '%')
     AND v.price BETWEEN s.min_price AND s.max_price
     AND lower(v.room_type) = lower(s.room_type)
     AND v.laundry_available = s.laundry
    WHERE lower(s.room_type) IN ('shared', 'private') AND s.min_price <= s.max_price
)
SELECT user_email, CAST(rank AS INTEGER) AS rank, room_id, listing_date, price
FROM (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY listing_date DESC, room_id) AS rank FROM m)
WHERE rank <= 10
"""
