"""Locations, nearby places and the one-hop places graph.

Anchors are coordinate nodes, places are nodes keyed by name, and ``nearby``
edges link an anchor to the places found around it.  The radius join buckets
points into grid cells about one radius wide, expands each anchor to the
cells its search circle can touch, joins on cell ids and keeps pairs whose
haversine distance is within the radius, so it never compares all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions.geo import haversine_m
from roomscope.operators.common import first_per_key, ranked
from roomscope.operators.search import visible_listings


def type_order(c: Column) -> Column:
    """Position of a place type in the fixed write order."""
    return F.array_position(F.array(*[F.lit(t) for t in C.PLACE_TYPES]), c)

METRES_PER_DEGREE = math.pi * C.EARTH_RADIUS_M / 180.0

# A cell of the radius join with more points than this is split into quarters,
# those again, and so on down to squares of 1 / 2 ** CELL_LEVELS of its side.
CELL_POINTS = 10_000
CELL_LEVELS = 8


def geocode_locations(listings: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Every distinct non-null listing location with its best-ranked candidate.

    A location with no candidate keeps a row with null coordinates.
    """
    locs = listings.select("location").where(F.col("location").isNotNull()).distinct()
    best = first_per_key(geocodes.select("location", "candidate_rank", "formatted", "lat", "lng"),
                         ["location"], [F.col("candidate_rank")])
    return locs.join(best, "location", "left").select("location", "formatted", "lat", "lng")


def hits_in_range(hits: DataFrame, radius_m: float = C.RADIUS_M) -> DataFrame:
    """Place-service hits of the five types that lie within the radius of their anchor."""
    d = haversine_m(F.col("anchor_lat"), F.col("anchor_lng"), F.col("lat"), F.col("lng"))
    return hits.where(F.col("place_type").isin(*C.PLACE_TYPES) & (d <= radius_m))


def _cells(radius_m: float) -> tuple[float, int]:
    step = radius_m / METRES_PER_DEGREE
    return step, int(math.ceil(360.0 / step))


def _quarter(side: str) -> Column:
    """The square of ``level`` that holds the smallest square ``side`` along one side."""
    return F.call_function("shiftright", F.col(side), CELL_LEVELS - F.col("level"))


def _splits(cells: DataFrame) -> DataFrame:
    """How dense cells are split: for each smallest square (``iy``, ``ix``) with points
    the ``level`` of the largest square around it with few enough points, and its
    ``parts``, more than one if even the smallest square has too many."""
    counts = cells.groupBy("cy", "cx", "iy", "ix").agg(F.count("*").alias("n"))
    dense = counts.withColumn("all", F.sum("n").over(Window.partitionBy("cy", "cx"))).where(F.col("all") > CELL_POINTS)
    levels = dense.select("cy", "cx", "iy", "ix", "n", F.explode(F.sequence(F.lit(1), F.lit(CELL_LEVELS))).alias("level"))
    held = F.sum("n").over(Window.partitionBy("cy", "cx", "level", _quarter("iy"), _quarter("ix")))
    few = (F.col("held") <= CELL_POINTS) | (F.col("level") == CELL_LEVELS)
    return levels.withColumn("held", held).where(few).groupBy("cy", "cx", "iy", "ix").agg(
        F.min(F.struct("level", F.ceil(F.col("held") / CELL_POINTS).cast("int").alias("parts"))).alias("s")).select(
        "cy", "cx", "iy", "ix", "s.*")


def within_radius(anchors: DataFrame, points: DataFrame, radius_m: float = C.RADIUS_M) -> DataFrame:
    """Pairs of ``anchors(a_lat, a_lng, ...)`` and ``points(p_lat, p_lng, ...)``
    within ``radius_m``, with ``distance_m``.

    Cells are ``radius`` degrees of latitude high; an anchor probes the rows
    above and below and, in longitude, as many cells as the circle spans at
    its widest latitude (``1 / cos``), wrapping at the antimeridian.  Near a
    pole the probe covers every longitude cell.  A dense cell is split into
    squares, of which an anchor probes those that its circle can reach, so a
    city centre is many keys.
    """
    step, n_lng = _cells(radius_m)
    squares = 2 ** CELL_LEVELS

    def lat_cell(c: Column) -> Column:
        return F.floor(c / F.lit(step)).cast("long")

    def lng_cell(c: Column) -> Column:
        return F.pmod(F.floor((c + F.lit(180.0)) / F.lit(step)).cast("long"), F.lit(n_lng))

    def smallest(c: Column) -> Column:
        return F.floor(F.pmod(c / F.lit(step), F.lit(1.0)) * squares).cast("int")

    widest = F.least(F.abs(F.col("a_lat")) + F.lit(step), F.lit(90.0))
    cos_w = F.cos(F.radians(widest))
    polar = cos_w < F.lit(step / 180.0)
    span = F.when(polar, F.lit(n_lng)).otherwise(F.least(F.ceil(F.lit(1.0) / cos_w).cast("long") + 1, F.lit(n_lng)))
    probes = anchors.withColumn("_lc", lat_cell(F.col("a_lat"))).withColumn("_gc", lng_cell(F.col("a_lng"))) \
        .withColumn("_span", span) \
        .withColumn("cy", F.explode(F.sequence(F.col("_lc") - 1, F.col("_lc") + 1))) \
        .withColumn("_dx", F.explode(F.sequence(-F.col("_span"), F.col("_span")))) \
        .withColumn("cx", F.pmod(F.col("_gc") + F.col("_dx"), F.lit(n_lng))) \
        .drop("_lc", "_gc", "_span", "_dx").dropDuplicates([*anchors.columns, "cy", "cx"])
    cells = points.withColumn("cy", lat_cell(F.col("p_lat"))).withColumn("cx", lng_cell(F.col("p_lng"))) \
        .withColumn("iy", smallest(F.col("p_lat"))).withColumn("ix", smallest(F.col("p_lng") + 180.0))
    splits = _splits(cells)
    whole = {"level": 0, "parts": 1}
    square = ["cy", "cx", "level", "qy", "qx"]
    filed = cells.join(splits, ["cy", "cx", "iy", "ix"], "left").fillna(whole) \
        .withColumn("qy", _quarter("iy")).withColumn("qx", _quarter("ix")) \
        .withColumn("part", F.pmod(F.xxhash64(*points.columns), F.col("parts")).cast("int")).drop("iy", "ix", "parts")

    # A square's middle is at most half its side, and the circle's reach, away;
    # a smallest square's side is added for rounding.
    side = F.lit(step) / F.pow(F.lit(2.0), "level")
    slack = side / 2 + step / squares
    north = F.abs(F.col("cy") * step + (F.col("qy") + 0.5) * side - F.col("a_lat"))
    east = F.abs(F.col("cx") * step + (F.col("qx") + 0.5) * side - 180.0 - F.col("a_lng"))
    reach = F.when(polar, F.lit(360.0)).otherwise(F.lit(step) / cos_w)
    near = (north <= step + slack) & (F.least(east, F.abs(F.lit(360.0) - east)) <= reach + slack)
    taken = splits.select("cy", "cx", "level", _quarter("iy").alias("qy"), _quarter("ix").alias("qx"), "parts").distinct()
    asked = probes.join(taken, ["cy", "cx"], "left").where(F.col("level").isNull() | near) \
        .fillna(whole | {"qy": 0, "qx": 0}) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    d = haversine_m(F.col("a_lat"), F.col("a_lng"), F.col("p_lat"), F.col("p_lng"))
    return asked.join(filed, [*square, "part"]).withColumn("distance_m", d).where(F.col("distance_m") <= radius_m) \
        .drop(*square, "part")


def known_places(hits: DataFrame) -> DataFrame:
    """The distinct (place_id, place_type) pairs of the five types, with name,
    rating and position from the pair's latest hit."""
    return first_per_key(
        hits.where(F.col("place_type").isin(*C.PLACE_TYPES)).select("place_id", "place_type", "hit_id", "name", "rating", "lat", "lng"),
        ["place_id", "place_type"], [-F.col("hit_id")],
    ).select("place_id", "place_type", "name", "rating", F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"))


def places_within_radius(hits: DataFrame, radius_m: float = C.RADIUS_M) -> DataFrame:
    """Every anchor paired with every known place of the five types in range."""
    anchors = hits.select(F.col("anchor_lat").alias("a_lat"), F.col("anchor_lng").alias("a_lng")).distinct()
    pairs = within_radius(anchors, known_places(hits), radius_m)
    return pairs.select(F.col("a_lat").alias("anchor_lat"), F.col("a_lng").alias("anchor_lng"),
                        "place_id", "place_type", "name", "distance_m")


def location_key(location: Column) -> Column:
    """A location's text without letter case, white space and closing zip code."""
    return F.regexp_replace(F.regexp_replace(F.lower(location), r"(?U)\s+", ""), r"[0-9-]+\z", "")


def neighbourhood_profiles(geocodes: DataFrame, hits: DataFrame, listings: DataFrame, radius_m: float = C.RADIUS_M) -> DataFrame:
    """What each geocoded location offers: places of the five types in range and
    their mean rating, visible rooms there and their median price."""
    spots = first_per_key(geocodes.select("location", "candidate_rank", "lat", "lng"), ["location"],
                          [F.col("candidate_rank"), F.col("lat"), F.col("lng")])
    corners = spots.select(F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng")).distinct()
    counts = {kind: kind + "s" if kind[-1] != "y" else kind for kind in C.PLACE_TYPES}
    around = within_radius(corners, known_places(hits), radius_m).groupBy("a_lat", "a_lng").agg(
        *[F.count_if(F.col("place_type") == kind).alias(name) for kind, name in counts.items()], F.avg("rating").alias("avg_rating"))
    rooms = visible_listings(listings).groupBy(location_key(F.col("location")).alias("key")).agg(
        F.count("*").alias("rooms"), F.median("price").cast("double").alias("median_price"))
    return (spots.join(around, (F.col("lat") == F.col("a_lat")) & (F.col("lng") == F.col("a_lng")), "left")
            .join(rooms, location_key(F.col("location")) == F.col("key"), "left")
            .select("location", "lat", "lng", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts.values()],
                    "avg_rating", F.coalesce("rooms", F.lit(0)).alias("rooms"), "median_price"))


def merge_anchors(hits: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """One node per exact anchor coordinate pair; existing nodes stay once."""
    new = hits.select(F.col("anchor_lat").alias("lat"), F.col("anchor_lng").alias("lng"))
    if anchors is not None:
        new = anchors.select("lat", "lng").unionByName(new)
    return new.distinct()


def merge_places(hits: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """One node per place name; the last write sets address, type and rating.

    Write order is request, then type order, then place id, then hit id.
    Missing address and rating default to ``Unknown`` and 0.
    """
    key = F.struct(F.col("request_seq"), type_order(F.col("place_type")).alias("t"), F.col("place_id"),
                   F.col("hit_id"))
    node = F.struct(F.coalesce(F.col("vicinity"), F.lit("Unknown")).alias("address"),
                    F.col("place_type").alias("type"),
                    F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"))
    latest = hits.groupBy("name").agg(F.max_by(node, key).alias("n"))
    out = latest.select("name", F.col("n.address").alias("address"), F.col("n.type").alias("type"),
                        F.col("n.rating").alias("rating"))
    if places is not None:
        out = places.join(out.select("name"), "name", "left_anti").unionByName(out)
    return out


def merge_nearby_edges(hits: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """One edge per anchor and place name; edges are never removed."""
    new = hits.select(F.col("anchor_lat").alias("lat"), F.col("anchor_lng").alias("lng"), "name").distinct()
    if edges is not None:
        new = new.join(edges.select("lat", "lng", "name"), ["lat", "lng", "name"], "left_anti")
        return edges.select("lat", "lng", "name").unionByName(new)
    return new


def count_nearby(hits: DataFrame, radius_m: float = C.RADIUS_M) -> DataFrame:
    """Hits in range per lookup request, counted before places merge by name."""
    d = haversine_m(F.col("anchor_lat"), F.col("anchor_lng"), F.col("lat"), F.col("lng"))
    in_range = F.col("place_type").isin(*C.PLACE_TYPES) & (d <= radius_m)
    return hits.groupBy("request_seq").agg(
        F.min("anchor_location").alias("anchor_location"),
        F.count_if(in_range).cast("bigint").alias("n"),
    )


def graph_edges(anchors: DataFrame, places: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with their place node's fields, for anchors that exist."""
    return edges.join(anchors, ["lat", "lng"], "left_semi").join(places, "name") \
        .select("lat", "lng", "name", "address", "type", "rating")


def top_places(anchors: DataFrame, places: DataFrame, edges: DataFrame, k: int = C.TOP_PLACES_K) -> DataFrame:
    """The ``k`` best-rated places per anchor and type, ties by name."""
    g = graph_edges(anchors, places, edges)
    top = ranked(g, ["lat", "lng", "type"], [F.col("rating").desc(), F.col("name").asc()], k)
    return top.select("lat", "lng", "type", F.col("rank").cast("int").alias("rank"), "name", "address", "rating")


def nearby_places_by_type(anchors: DataFrame, top: DataFrame) -> DataFrame:
    """Five type buckets per anchor, in rank order; empty buckets included."""
    buckets = anchors.select("lat", "lng", F.explode(F.array(*[F.lit(t) for t in C.PLACE_TYPES])).alias("type"))
    lists = top.groupBy("lat", "lng", "type").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "address", "rating"))).alias("p"))
    return buckets.join(lists, ["lat", "lng", "type"], "left").select(
        "lat", "lng", "type",
        F.coalesce(
            F.transform("p", lambda x: F.struct(x["name"].alias("name"), x["address"].alias("address"),
                                                x["rating"].alias("rating"))),
            F.array().cast("array<struct<name:string,address:string,rating:double>>"),
        ).alias("places"),
    )


def listing_nearby_places(listings: DataFrame, hits: DataFrame, top: DataFrame) -> DataFrame:
    """Five type buckets of nearby places for every listing location that has
    been looked up in the places graph.

    A lookup request records the location text it was made for
    (``anchor_location``) and the anchor it created, so each distinct listing
    location is matched to its anchors by exact text, then read one hop into
    the graph; empty buckets stay.  Locations never looked up give no rows.
    """
    locs = listings.select("location").where(F.col("location").isNotNull()).distinct()
    anchors = hits.select(F.col("anchor_location").alias("location"), F.col("anchor_lat").alias("lat"),
                          F.col("anchor_lng").alias("lng")).distinct()
    looked_up = locs.join(anchors, "location")
    buckets = looked_up.select("location", "lat", "lng",
                               F.explode(F.array(*[F.lit(t) for t in C.PLACE_TYPES])).alias("type"))
    lists = top.groupBy("lat", "lng", "type").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "address", "rating"))).alias("p"))
    return buckets.join(lists, ["lat", "lng", "type"], "left").select(
        "location", "lat", "lng", "type",
        F.coalesce(
            F.transform("p", lambda x: F.struct(x["name"].alias("name"), x["address"].alias("address"),
                                                x["rating"].alias("rating"))),
            F.array().cast("array<struct<name:string,address:string,rating:double>>"),
        ).alias("places"),
    )


# The same results as plain SQL (DuckDB, tables as views), checked by the tests for the results above.
GEOCODE_LOCATIONS_SQL = """
WITH best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY candidate_rank) AS r FROM geocodes)
    WHERE r = 1
)
SELECT l.location, b.formatted, b.lat, b.lng
FROM (SELECT DISTINCT location FROM listings WHERE location IS NOT NULL) l LEFT JOIN best b USING (location)
"""

COUNT_NEARBY_SQL = """
SELECT request_seq, min(anchor_location) AS anchor_location,
       CAST(count(*) FILTER (WHERE place_type IN ('restaurant', 'cafe', 'park', 'gym', 'supermarket') AND 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(lat - anchor_lat) / 2), 2) + cos(radians(anchor_lat)) * cos(radians(lat)) * pow(sin(radians(lng - anchor_lng) / 2), 2)))) <= 5000) AS BIGINT) AS n
FROM place_hits GROUP BY request_seq
"""

MERGE_ANCHORS_SQL = """
SELECT DISTINCT anchor_lat AS lat, anchor_lng AS lng FROM place_hits
"""

MERGE_PLACES_SQL = """
WITH h AS (SELECT * FROM place_hits WHERE place_type IN ('restaurant', 'cafe', 'park', 'gym', 'supermarket') AND 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(lat - anchor_lat) / 2), 2) + cos(radians(anchor_lat)) * cos(radians(lat)) * pow(sin(radians(lng - anchor_lng) / 2), 2)))) <= 5000)
SELECT name, coalesce(vicinity, 'Unknown') AS address, place_type AS type, coalesce(rating, 0) AS rating
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY request_seq DESC,
          list_position(['restaurant', 'cafe', 'park', 'gym', 'supermarket'], place_type) DESC,
          place_id DESC, hit_id DESC) AS r FROM h)
WHERE r = 1
"""

MERGE_NEARBY_EDGES_SQL = """
WITH h AS (SELECT * FROM place_hits WHERE place_type IN ('restaurant', 'cafe', 'park', 'gym', 'supermarket') AND 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(lat - anchor_lat) / 2), 2) + cos(radians(anchor_lat)) * cos(radians(lat)) * pow(sin(radians(lng - anchor_lng) / 2), 2)))) <= 5000)
SELECT DISTINCT anchor_lat AS lat, anchor_lng AS lng, name FROM h
"""

TOP_PLACES_SQL = """
WITH h AS (SELECT * FROM place_hits WHERE place_type IN ('restaurant', 'cafe', 'park', 'gym', 'supermarket') AND 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(lat - anchor_lat) / 2), 2) + cos(radians(anchor_lat)) * cos(radians(lat)) * pow(sin(radians(lng - anchor_lng) / 2), 2)))) <= 5000),
p AS (
    SELECT name, coalesce(vicinity, 'Unknown') AS address, place_type AS type, coalesce(rating, 0) AS rating
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY request_seq DESC,
              list_position(['restaurant', 'cafe', 'park', 'gym', 'supermarket'], place_type) DESC,
              place_id DESC, hit_id DESC) AS r FROM h)
    WHERE r = 1
),
e AS (SELECT DISTINCT anchor_lat AS lat, anchor_lng AS lng, name FROM h)
SELECT lat, lng, type, CAST(rank AS INTEGER) AS rank, name, address, rating
FROM (SELECT e.lat, e.lng, p.type, p.name, p.address, p.rating,
             row_number() OVER (PARTITION BY e.lat, e.lng, p.type ORDER BY p.rating DESC, p.name) AS rank
      FROM e JOIN p USING (name))
WHERE rank <= 10
"""

PLACES_WITHIN_RADIUS_SQL = """
WITH a AS (SELECT DISTINCT anchor_lat, anchor_lng FROM place_hits),
p AS (
    SELECT place_id, place_type, name, lat, lng
    FROM (SELECT *, row_number() OVER (PARTITION BY place_id, place_type ORDER BY hit_id DESC) AS r
          FROM place_hits WHERE place_type IN ('restaurant', 'cafe', 'park', 'gym', 'supermarket'))
    WHERE r = 1
)
SELECT a.anchor_lat, a.anchor_lng, p.place_id, p.place_type, p.name, 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(lat - anchor_lat) / 2), 2) + cos(radians(anchor_lat)) * cos(radians(lat)) * pow(sin(radians(lng - anchor_lng) / 2), 2)))) AS distance_m
FROM a, p
WHERE 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(lat - anchor_lat) / 2), 2) + cos(radians(anchor_lat)) * cos(radians(lat)) * pow(sin(radians(lng - anchor_lng) / 2), 2)))) <= 5000
"""

NEARBY_PLACES_BY_TYPE_SQL = f"""
WITH t AS ({TOP_PLACES_SQL}),
b AS (
    SELECT a.lat, a.lng, ty.type
    FROM (SELECT DISTINCT anchor_lat AS lat, anchor_lng AS lng FROM place_hits) a,
         (SELECT unnest(['restaurant', 'cafe', 'park', 'gym', 'supermarket']) AS type) ty
),
g AS (
    SELECT lat, lng, type,
           list(struct_pack(name := name, address := address, rating := rating) ORDER BY rank) AS places
    FROM t GROUP BY lat, lng, type
)
SELECT b.lat, b.lng, b.type,
       coalesce(g.places, CAST([] AS STRUCT(name VARCHAR, address VARCHAR, rating DOUBLE)[])) AS places
FROM b LEFT JOIN g USING (lat, lng, type)
"""

LISTING_NEARBY_PLACES_SQL = f"""
WITH t AS ({TOP_PLACES_SQL}),
geo AS (
    SELECT DISTINCT h.anchor_location AS location, h.anchor_lat AS lat, h.anchor_lng AS lng
    FROM place_hits h WHERE h.anchor_location IN (SELECT location FROM listings WHERE location IS NOT NULL)
),
b AS (
    SELECT geo.location, geo.lat, geo.lng, ty.type
    FROM geo, (SELECT unnest(['restaurant', 'cafe', 'park', 'gym', 'supermarket']) AS type) ty
),
g AS (
    SELECT lat, lng, type,
           list(struct_pack(name := name, address := address, rating := rating) ORDER BY rank) AS places
    FROM t GROUP BY lat, lng, type
)
SELECT b.location, b.lat, b.lng, b.type,
       coalesce(g.places, CAST([] AS STRUCT(name VARCHAR, address VARCHAR, rating DOUBLE)[])) AS places
FROM b LEFT JOIN g USING (lat, lng, type)
"""

BUILD_PLACES_GRAPH_SQL = f"""
WITH e AS ({MERGE_NEARBY_EDGES_SQL}), p AS ({MERGE_PLACES_SQL})
SELECT e.lat, e.lng, e.name, p.address, p.type, p.rating FROM e JOIN p USING (name)
"""

_KEY = "regexp_replace(regexp_replace(lower(location), '\\s+', '', 'g'), '[0-9-]+$', '')"
NEIGHBOURHOOD_PROFILES_SQL = f"""
WITH g AS (
    SELECT location, lat, lng, {_KEY} AS key FROM geocodes
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY candidate_rank, lat, lng) = 1
), p AS (
    SELECT place_type, rating, lat AS p_lat, lng AS p_lng FROM place_hits
    WHERE place_type IN ('restaurant', 'cafe', 'park', 'gym', 'supermarket')
    QUALIFY row_number() OVER (PARTITION BY place_id, place_type ORDER BY hit_id DESC) = 1
), around AS (
    SELECT location AS place, place_type, rating FROM g JOIN p ON 2 * 6371008.8 * asin(least(1, sqrt(
        pow(sin(radians(p_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(p_lat)) * pow(sin(radians(p_lng - lng) / 2), 2)))) <= 5000
), counts AS (
    SELECT place, count(*) FILTER (place_type = 'restaurant') AS restaurants, count(*) FILTER (place_type = 'cafe') AS cafes,
           count(*) FILTER (place_type = 'park') AS parks, count(*) FILTER (place_type = 'gym') AS gyms,
           count(*) FILTER (place_type = 'supermarket') AS supermarkets, avg(rating) AS avg_rating
    FROM around GROUP BY place
), r AS (
    SELECT {_KEY} AS key, count(*) AS rooms, CAST(median(price) AS DOUBLE) AS median_price
    FROM listings WHERE report_count < 3 GROUP BY ALL
)
SELECT location, lat, lng, coalesce(restaurants, 0) AS restaurants, coalesce(cafes, 0) AS cafes, coalesce(parks, 0) AS parks,
       coalesce(gyms, 0) AS gyms, coalesce(supermarkets, 0) AS supermarkets, avg_rating, coalesce(rooms, 0) AS rooms, median_price
FROM g LEFT JOIN counts ON place = location LEFT JOIN r USING (key)
"""
