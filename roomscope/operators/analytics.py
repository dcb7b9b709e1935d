"""Market summaries, data-quality checks and listing-level derived fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions.cleaning import phone_key, strip_ws
from roomscope.functions.json_text import json_object, value_text


def market_summary(listings: DataFrame) -> DataFrame:
    """Counts and price statistics by location, source, room type and overall.

    Each row is expanded once per dimension (as grouping sets would) and
    aggregated in one pass; the median is exact, the mean of the two middle
    values for an even count.  A null value forms its own group.
    """
    dims = F.explode(F.array(
        F.struct(F.lit("location").alias("dim"), F.col("location").alias("value")),
        F.struct(F.lit("source").alias("dim"), F.col("source").alias("value")),
        F.struct(F.lit("room_type").alias("dim"), F.col("room_type").alias("value")),
        F.struct(F.lit("all").alias("dim"), F.lit(None).cast("string").alias("value")),
    )).alias("d")
    rows = listings.select("price", dims).select("d.dim", "d.value", "price")
    return rows.groupBy("dim", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.median("price").cast("double").alias("median_price"),
        F.max("price").alias("max_price"),
    )


def approx_market_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Price quartiles per location from a quantile sketch.

    The sketch's rank error is at most ``n / accuracy``, well inside 1% of
    the group; the three quartiles come from one sketch, so they are
    non-decreasing, and each is a price present in the group.
    """
    priced = listings.where(F.col("location").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("location").agg(F.count(F.lit(1)).alias("n_priced"), q.alias("q")).select(
        "location", "n_priced",
        F.col("q")[0].cast("bigint").alias("p25"), F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


def approx_distinct_contacts(listings: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct phone contacts per (source, listing_date), approximately.

    A HyperLogLog++ sketch with 1% relative standard deviation estimates
    every group; groups whose estimate is small are then counted exactly
    from their distinct (group, key) pairs, so small counts are exact and
    large ones stay within a few percent.  No estimate exceeds the row count.
    """
    keyed = listings.select("source", "listing_date", phone_key("contact").alias("pk")).where(
        F.col("pk").isNotNull())
    g = ["source", "listing_date"]
    est = keyed.groupBy(*g).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.approx_count_distinct("pk", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select(*g)
    exact = keyed.join(small, g, "left_semi").select(*g, "pk").distinct().groupBy(*g).agg(
        F.count(F.lit(1)).alias("exact"))
    return est.join(exact, g, "left").select(
        *g, "n_rows",
        F.least(F.coalesce(F.col("exact"), F.col("est")), F.col("n_rows")).cast("bigint").alias("n_contacts"),
    )


def daily_listing_counts(listings: DataFrame) -> DataFrame:
    """New listings per day and source, visible counts and mean price."""
    return listings.groupBy("listing_date", "source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("report_count") < C.HIDE_AT_REPORTS).alias("visible"),
        F.avg("price").alias("avg_price"),
    )


def listing_quality_checks(listings: DataFrame) -> DataFrame:
    """Rows breaking each basic rule, per source.

    ``repeated_url`` counts rows whose url occurs more than once in the
    whole table; it is computed from per-(url, source) counts, so a very
    common url costs one small group, not a join.
    """
    per = listings.select(
        "source",
        F.col("price").isNull().alias("no_price"),
        (F.col("location").isNull() | (strip_ws("location") == "")).alias("no_location"),
        (F.col("other_details").isNotNull() & json_object(F.col("other_details")).isNull()).alias("bad_details"),
        F.coalesce(~F.lower(strip_ws("room_type")).isin("private", "shared"), F.lit(True)).alias("odd_room_type"),
        F.col("listing_vec").isNull().alias("no_vector"),
    ).groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c)).alias(c) for c in ["no_price", "no_location", "bad_details", "odd_room_type", "no_vector"]],
    )
    urls = listings.where(F.col("listing_url").isNotNull()).groupBy("listing_url", "source").agg(
        F.count(F.lit(1)).alias("c"))
    repeated = urls.withColumn("total", F.sum("c").over(Window.partitionBy("listing_url"))) \
        .where(F.col("total") > 1).groupBy("source").agg(F.sum("c").alias("repeated_url"))
    return per.join(repeated, "source", "left").select(
        "source", "n", "no_price", "no_location",
        F.coalesce(F.col("repeated_url"), F.lit(0)).cast("bigint").alias("repeated_url"),
        "bad_details", "odd_room_type", "no_vector",
    )


def explode_details(listings: DataFrame) -> DataFrame:
    """One row per details key, or per array element, with a readable value.

    Labels replace ``_`` with a space; booleans read Yes or No, strings stay,
    numbers and nested values keep their JSON text.  Unparseable text, ``{}``
    and non-objects give no rows.
    """
    obj = listings.select("room_id", json_object(F.col("other_details")).alias("m")).where(
        F.col("m").isNotNull())
    kv = obj.select("room_id", F.explode("m").alias("key", "v"))
    is_array = F.schema_of_variant(F.col("v")).startswith("ARRAY")
    elems = F.when(is_array, F.try_variant_get(F.col("v"), "$", "array<variant>")).otherwise(F.array(F.col("v")))
    items = kv.select("room_id", "key", F.posexplode(elems).alias("pos", "e"))
    kind = F.schema_of_variant(F.col("e"))
    value = (
        F.when(F.col("e").isNull() | F.is_variant_null(F.col("e")), F.lit(None).cast("string"))
        .when(kind == "BOOLEAN", F.when(F.col("e").cast("boolean"), F.lit("Yes")).otherwise(F.lit("No")))
        .otherwise(value_text(F.col("e")))
    )
    return items.select("room_id", F.regexp_replace("key", "_", " ").alias("label"),
                        F.col("pos").cast("int").alias("pos"), value.alias("value"))


def preview_images(listings: DataFrame) -> DataFrame:
    """Up to three preview links per listing and whether more exist.

    Web posts split their image field at commas; chat posts keep the one link
    whole; a null field gives an empty list.
    """
    pieces = F.filter(F.transform(F.split(F.col("image_url"), ","), lambda p: strip_ws(p)), lambda p: p != "")
    web = F.col("source").isin(C.CLASSIFIEDS, C.MARKETPLACE)
    urls = (
        F.when(F.col("image_url").isNull(), F.array().cast("array<string>"))
        .when(web, F.slice(pieces, 1, 3))
        .otherwise(F.array(F.col("image_url")))
    )
    more = F.when(F.col("image_url").isNotNull() & web, F.size(pieces) > 3).otherwise(F.lit(False))
    return listings.select("room_id", urls.alias("urls"), more.alias("has_more"))


# Keys into which one phone number's rows are dealt.
PHONE_SALTS = 16


def phone_keys(listings: DataFrame) -> DataFrame:
    """Every listing's phone key and how many listings share it."""
    rows = listings.select("room_id", "contact", phone_key("contact").alias("phone_key"))
    keyed = rows.where(F.col("phone_key").isNotNull())
    counts = keyed.groupBy("phone_key").agg(F.count(F.lit(1)).alias("n_same"))
    # One broker's number can stand on a large share of the rows, so each count
    # is joined in several copies.  Rows without a key need no count.
    salt = F.pmod(F.xxhash64("room_id"), F.lit(PHONE_SALTS)).cast("int")
    salted = counts.select("phone_key", "n_same", F.explode(F.sequence(F.lit(0), F.lit(PHONE_SALTS - 1))).alias("salt"))
    columns = ["room_id", "contact", "phone_key", "n_same"]
    without = rows.where(F.col("phone_key").isNull()).withColumn("n_same", F.lit(None).cast("bigint"))
    return keyed.withColumn("salt", salt).join(salted, ["phone_key", "salt"]).select(*columns).union(without.select(*columns))


def broker_clusters(spark: SparkSession, listings: DataFrame, work_dir: str) -> DataFrame:
    """Connected components of listings linked by phone key or identical url.

    Listings and their keys form a bipartite graph; a key is linked to
    each listing that carries it (a star, never all pairs).  Labels start as
    room ids.  Each round takes the smallest label over each key and then
    over each listing's keys, and then jumps every label to its own label's
    label, which halves long chains; rounds repeat until no label changes,
    so the result is exact however long a chain is.  Each round is written to
    ``work_dir`` and read back, which keeps the lineage short and survives
    lost executors.
    """
    links = listings.select(
        "room_id",
        F.explode(F.array(
            F.when(phone_key("contact").isNotNull(), F.concat(F.lit("p:"), phone_key("contact"))),
            F.when(F.col("listing_url").isNotNull(), F.concat(F.lit("u:"), F.col("listing_url"))),
        )).alias("key"),
    ).where(F.col("key").isNotNull()).distinct()
    links.write.mode("errorifexists").parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    labels = listings.select("room_id", F.col("room_id").alias("label"))
    i = 0
    while True:
        key_label = links.join(labels, "room_id").groupBy("key").agg(F.min("label").alias("kl"))
        via = links.join(key_label, "key").groupBy("room_id").agg(F.min("kl").alias("vl"))
        step = labels.join(via, "room_id", "left").select(
            "room_id", F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("vl"), F.col("label"))).alias("label"))
        hop = step.select(F.col("room_id").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select(
            "room_id", "old", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"))
        path = f"{work_dir}/labels_{i}"
        jumped.withColumn("changed", F.col("label") < F.col("old")).drop("old") \
            .write.mode("errorifexists").parquet(path)
        new = spark.read.parquet(path)
        labels = new.select("room_id", "label")
        i += 1
        if new.where(F.col("changed")).limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("room_id", F.col("label").alias("cluster_id"), "cluster_size")


# The same results as plain SQL (DuckDB, tables as views), checked by the tests for the exact results above.
MARKET_SUMMARY_SQL = """
WITH d AS (
    SELECT 'location' AS dim, location AS value, price FROM listings
    UNION ALL SELECT 'source', source, price FROM listings
    UNION ALL SELECT 'room_type', room_type, price FROM listings
    UNION ALL SELECT 'all', NULL, price FROM listings
)
SELECT dim, value, CAST(count(*) AS BIGINT) AS n, CAST(count(price) AS BIGINT) AS n_priced,
       min(price) AS min_price, CAST(avg(price) AS DOUBLE) AS avg_price,
       CAST(median(price) AS DOUBLE) AS median_price, max(price) AS max_price
FROM d GROUP BY dim, value
"""

DAILY_LISTING_COUNTS_SQL = """
SELECT listing_date, source, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE report_count < 3) AS BIGINT) AS visible,
       CAST(avg(price) AS DOUBLE) AS avg_price
FROM listings GROUP BY listing_date, source
"""

PHONE_KEYS_SQL = """
WITH k AS (SELECT room_id, contact, nullif(right(regexp_replace(contact, '[^0-9]', '', 'g'), 10), '') AS phone_key FROM listings)
SELECT room_id, contact, phone_key,
       CAST(CASE WHEN phone_key IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY phone_key) END AS BIGINT) AS n_same
FROM k
"""

PREVIEW_IMAGES_SQL = """
WITH p AS (
    SELECT room_id, source, image_url,
           list_filter(list_transform(string_split(image_url, ','), lambda x: trim(x)), lambda x: x <> '') AS pieces
    FROM listings
)
SELECT room_id,
       CASE WHEN image_url IS NULL THEN CAST([] AS VARCHAR[])
            WHEN source IN ('CLASSIFIEDS', 'MARKETPLACE') THEN pieces[1:3]
            ELSE [image_url] END AS urls,
       CASE WHEN image_url IS NOT NULL AND source IN ('CLASSIFIEDS', 'MARKETPLACE') THEN len(pieces) > 3
            ELSE false END AS has_more
FROM p
"""

LISTING_QUALITY_CHECKS_SQL = """
WITH u AS (SELECT listing_url FROM listings WHERE listing_url IS NOT NULL GROUP BY listing_url HAVING count(*) > 1)
SELECT source, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS no_price,
       CAST(count(*) FILTER (WHERE location IS NULL OR trim(location) = '') AS BIGINT) AS no_location,
       CAST(count(*) FILTER (WHERE listing_url IN (SELECT listing_url FROM u)) AS BIGINT) AS repeated_url,
       CAST(count(*) FILTER (WHERE other_details IS NOT NULL AND NOT coalesce(
            CASE WHEN json_valid(other_details) THEN json_type(other_details) = 'OBJECT' END, false))
            AS BIGINT) AS bad_details,
       CAST(count(*) FILTER (WHERE room_type IS NULL OR lower(trim(room_type)) NOT IN ('private', 'shared'))
            AS BIGINT) AS odd_room_type,
       CAST(count(*) FILTER (WHERE listing_vec IS NULL) AS BIGINT) AS no_vector
FROM listings GROUP BY source
"""

EXPLODE_DETAILS_SQL = """
WITH o AS (
    SELECT room_id, CAST(trim(other_details) AS JSON) AS j FROM listings
    WHERE other_details IS NOT NULL AND json_valid(other_details) AND json_type(other_details) = 'OBJECT'
), kv AS (
    SELECT room_id, unnest(map_entries(CAST(j AS MAP(VARCHAR, JSON))), recursive := true) FROM o
), items AS (
    SELECT room_id, key, CASE WHEN json_type(value) = 'ARRAY' THEN CAST(value AS JSON[]) ELSE [value] END AS elems
    FROM kv
), e AS (
    SELECT room_id, key, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS v FROM items
)
SELECT room_id, replace(key, '_', ' ') AS label, pos,
       CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN NULL
            WHEN json_type(v) = 'BOOLEAN' THEN CASE WHEN CAST(v AS BOOLEAN) THEN 'Yes' ELSE 'No' END
            WHEN json_type(v) = 'VARCHAR' THEN v ->> '$'
            ELSE CAST(v AS VARCHAR) END AS value
FROM e
"""

# Reachability over all pairs that share a key: fine as a check on small tables only.
BROKER_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT room_id, key FROM (
        SELECT room_id, 'p:' || nullif(right(regexp_replace(contact, '[^0-9]', '', 'g'), 10), '') AS key FROM listings
        UNION ALL
        SELECT room_id, 'u:' || listing_url FROM listings
    ) WHERE key IS NOT NULL
), edges AS (
    SELECT DISTINCT a.room_id AS src, b.room_id AS dst FROM links a JOIN links b USING (key)
), reach(a, b) AS (
    SELECT room_id, room_id FROM listings
    UNION
    SELECT r.a, e.dst FROM reach r JOIN edges e ON r.b = e.src
)
SELECT a AS room_id, min(b) AS cluster_id, CAST(count(DISTINCT b) AS BIGINT) AS cluster_size
FROM reach GROUP BY a
"""
