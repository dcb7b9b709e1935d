"""Accounts, saved preferences and room reports, processed as batches.

Each operator takes the current table and a batch of requests ordered by
``seq`` and returns accepted and rejected requests or a new table; stored
tables are never updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.operators.search import REFRESH_PERSONAL_FEEDS_SQL
from roomscope.sources.schemas import BASIC_FORM_FIELDS, FULL_FORM_FIELDS, PREFERENCE_COLUMNS


def first_request_per_key(requests: DataFrame, keys: list[str],
                          already: DataFrame | None = None) -> DataFrame:
    """Mark each distinct request (by ``seq``) accepted when it is the first
    with its key and the key is not in ``already``.

    Written as a ``min(seq)`` aggregate joined back on ``seq``, so a key with
    very many requests is combined map-side.
    """
    distinct = requests.dropDuplicates(["seq"])
    firsts = distinct.groupBy(*keys).agg(F.min("seq").alias("seq"))
    if already is not None:
        firsts = firsts.join(already.select(*keys).distinct(), keys, "left_anti")
    return distinct.join(firsts.select("seq", F.lit(True).alias("accepted")), "seq", "left") \
        .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))


def accept_reports(reports: DataFrame, feedback: DataFrame | None = None) -> DataFrame:
    """The first report per (user_email, room_id) is accepted; repeats are rejected.

    Emails compare exactly.  Whether the room exists is not checked.  With
    ``feedback`` (stored accepted reports), pairs already there are rejected.
    """
    return first_request_per_key(reports, ["user_email", "room_id"], feedback)


def report_increments(accepted: DataFrame) -> DataFrame:
    """Accepted reports per room."""
    return accepted.groupBy("room_id").agg(F.count(F.lit(1)).alias("added"))


def apply_report_counts(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    """``(room_id, added, report_count)`` for every listings row.

    A null old count stays null; reports for unknown rooms change nothing.
    """
    inc = report_increments(accepted)
    return listings.select("room_id", F.col("report_count").alias("old")).join(inc, "room_id", "left").select(
        "room_id",
        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
        (F.col("old") + F.coalesce(F.col("added"), F.lit(0))).cast("int").alias("report_count"),
    )


def report_outcomes(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rooms that gained accepted reports, with counts before and after."""
    inc = report_increments(accepted)
    return listings.select("room_id", F.col("report_count").alias("count_before")).join(inc, "room_id").select(
        "room_id", "count_before", F.col("added").cast("bigint").alias("added"),
        (F.col("count_before") + F.col("added")).cast("int").alias("count_after"),
    ).withColumn("visible_after", F.coalesce(F.col("count_after") < C.HIDE_AT_REPORTS, F.lit(False)))


def reported_rooms(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each user's reported room ids, distinct and ascending; empty when none."""
    per_user = accepted.groupBy("user_email").agg(F.array_sort(F.collect_set("room_id")).alias("room_ids"))
    return users.select("user_email").join(per_user, "user_email", "left").select(
        "user_email", F.coalesce(F.col("room_ids"), F.array().cast("array<bigint>")).alias("room_ids"))


def flag_already_reported(results: DataFrame, accepted: DataFrame) -> DataFrame:
    """Mark result rows whose user already reported the room; rows stay."""
    pairs = accepted.select("user_email", "room_id").distinct().withColumn("_hit", F.lit(True))
    return results.join(pairs, ["user_email", "room_id"], "left") \
        .withColumn("reported", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def latest_change(changes: DataFrame, shape: str, fields: list[str]) -> DataFrame:
    """Per email, the change of ``shape`` with the largest ``seq``."""
    return (
        changes.where(F.col("shape") == shape)
        .groupBy("user_email")
        .agg(F.max_by(F.struct(*fields), F.col("seq")).alias("c"))
    )


def apply_preference_changes(prefs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert full-form edits: the last edit per email overwrites the nine
    full-form fields (nulls included); an unknown email is inserted."""
    last = latest_change(changes, "full", FULL_FORM_FIELDS).withColumn("_changed", F.lit(True))
    joined = prefs.withColumn("_known", F.lit(True)).join(last, "user_email", "full_outer")
    cols = []
    for c in PREFERENCE_COLUMNS:
        if c == "user_email":
            cols.append(F.col("user_email"))
        elif c in FULL_FORM_FIELDS:
            cols.append(F.when(F.col("_changed"), F.col(f"c.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def apply_basic_preference_changes(prefs: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite budget, room type, region and people count of known emails
    with their last short-form change; unknown emails are ignored."""
    last = latest_change(changes, "basic", BASIC_FORM_FIELDS).withColumn("_changed", F.lit(True))
    joined = prefs.join(last, "user_email", "left")
    cols = [
        F.when(F.col("_changed"), F.col(f"c.{c}")).otherwise(F.col(c)).alias(c)
        if c in BASIC_FORM_FIELDS else F.col(c)
        for c in PREFERENCE_COLUMNS
    ]
    return joined.select(*cols)


def apply_all_preference_changes(prefs: DataFrame, changes: DataFrame) -> DataFrame:
    """Edits of both forms as if made one by one in their order.

    Of each form the last edit counts, and for the room type, which both hold, the
    later of the two.  A short-form edit counts only if its user was known by then,
    from ``prefs`` or from an earlier full form.
    """
    full, basic = F.col("shape") == "full", F.col("shape") == "basic"
    edits = changes.where("user_email is not null").groupBy("user_email").agg(
        F.min(F.when(full, F.col("seq"))).alias("_joined"),
        *[F.max_by(F.struct("seq", *fields), F.when(form, F.col("seq"))).alias(name)
          for name, form, fields in (("_full", full, FULL_FORM_FIELDS), ("_basic", basic, BASIC_FORM_FIELDS))])
    joined = prefs.withColumn("_known", F.lit(True)).join(edits, "user_email", "full_outer").where("_known or _joined is not null")
    by_full = F.col("_joined").isNotNull()
    by_basic = F.coalesce(F.col("_basic.seq") > F.col("_joined"), F.lit(False)) | (F.col("_known") & F.col("_basic.seq").isNotNull())
    later = by_basic & (~by_full | (F.col("_basic.seq") > F.col("_full.seq")))
    values = {c: F.when(by_full, F.col(f"_full.{c}")).otherwise(F.col(c)) for c in FULL_FORM_FIELDS}
    values |= {c: F.when(later if c in FULL_FORM_FIELDS else by_basic, F.col(f"_basic.{c}")).otherwise(values.get(c, F.col(c)))
               for c in BASIC_FORM_FIELDS}
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in PREFERENCE_COLUMNS])


def lookup_preferences(emails: DataFrame, prefs: DataFrame, shape: str = "full") -> DataFrame:
    """The saved preference row of each given email that has one.

    ``shape`` picks the nine full-form fields (``full``) or the four
    short-form ones (``basic``); absent emails give no row.
    """
    fields = FULL_FORM_FIELDS if shape == "full" else BASIC_FORM_FIELDS
    wanted = emails.select("user_email").where(F.col("user_email").isNotNull()).distinct()
    return prefs.join(wanted, "user_email", "left_semi").select("user_email", *fields)


def register_accounts(signups: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Accept the first sign-up per exact email, reject later ones."""
    out = first_request_per_key(signups, ["user_email"], profiles)
    return out.select("seq", "user_email", "first_name", "last_name", "accepted")


def lookup_profiles(emails: DataFrame, profiles: DataFrame) -> DataFrame:
    """Registered names for the given emails (exact match)."""
    wanted = emails.select("user_email").distinct()
    return profiles.join(wanted, "user_email", "left_semi").select("user_email", "first_name", "last_name")


# The same results as plain SQL (DuckDB, tables as views), checked by the tests for the results above.
ACCEPT_REPORTS_SQL = """
SELECT seq, user_email, room_id,
           seq = min(seq) OVER (PARTITION BY user_email, room_id) AS accepted
    FROM (SELECT DISTINCT seq, user_email, room_id FROM room_reports)
"""

APPLY_REPORT_COUNTS_SQL = """
WITH a AS (
    SELECT seq, user_email, room_id,
           seq = min(seq) OVER (PARTITION BY user_email, room_id) AS accepted
    FROM (SELECT DISTINCT seq, user_email, room_id FROM room_reports)
), inc AS (SELECT room_id, count(*) AS n FROM a WHERE accepted GROUP BY room_id)
SELECT l.room_id, CAST(coalesce(inc.n, 0) AS BIGINT) AS added,
       CAST(l.report_count + coalesce(inc.n, 0) AS INTEGER) AS report_count
FROM listings l LEFT JOIN inc USING (room_id)
"""

PROCESS_ROOM_REPORTS_SQL = """
WITH a AS (
    SELECT seq, user_email, room_id,
           seq = min(seq) OVER (PARTITION BY user_email, room_id) AS accepted
    FROM (SELECT DISTINCT seq, user_email, room_id FROM room_reports)
), inc AS (SELECT room_id, count(*) AS n FROM a WHERE accepted GROUP BY room_id)
SELECT l.room_id, l.report_count AS count_before, CAST(inc.n AS BIGINT) AS added,
       CAST(l.report_count + inc.n AS INTEGER) AS count_after,
       coalesce(l.report_count + inc.n < 3, false) AS visible_after
FROM listings l JOIN inc USING (room_id)
"""

REPORTED_ROOMS_PER_USER_SQL = """
WITH a AS (
    SELECT seq, user_email, room_id,
           seq = min(seq) OVER (PARTITION BY user_email, room_id) AS accepted
    FROM (SELECT DISTINCT seq, user_email, room_id FROM room_reports)
), g AS (
    SELECT user_email, list_sort(list_distinct(list(room_id))) AS ids FROM a WHERE accepted GROUP BY user_email
)
SELECT p.user_email, coalesce(g.ids, CAST([] AS BIGINT[])) AS room_ids
FROM user_preferences p LEFT JOIN g USING (user_email)
"""

REGISTER_ACCOUNTS_SQL = """
SELECT seq, user_email, first_name, last_name, seq = min(seq) OVER (PARTITION BY user_email) AS accepted
FROM signup_requests
"""

LOOKUP_PROFILES_SQL = """
WITH prof AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY seq) AS r FROM signup_requests)
    WHERE r = 1
)
SELECT p.user_email, prof.first_name, prof.last_name
FROM user_preferences p JOIN prof USING (user_email)
"""

LOOKUP_PREFERENCES_SQL = """
SELECT user_email, room_type, city, location, amenities, getalerts, bedroom, bathroom, minprice, maxprice
FROM user_preferences
WHERE user_email IN (SELECT user_email FROM search_questions WHERE user_email IS NOT NULL)
"""

APPLY_PREFERENCE_CHANGES_SQL = """
WITH c AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY seq DESC) AS r
                   FROM preference_changes WHERE shape = 'full') WHERE r = 1
)
SELECT coalesce(p.user_email, c.user_email) AS user_email,
       CASE WHEN c.user_email IS NOT NULL THEN c.room_type ELSE p.room_type END AS room_type,
       CASE WHEN c.user_email IS NOT NULL THEN c.city ELSE p.city END AS city,
       CASE WHEN c.user_email IS NOT NULL THEN c.location ELSE p.location END AS location,
       CASE WHEN c.user_email IS NOT NULL THEN c.amenities ELSE p.amenities END AS amenities,
       CASE WHEN c.user_email IS NOT NULL THEN c.getalerts ELSE p.getalerts END AS getalerts,
       CASE WHEN c.user_email IS NOT NULL THEN c.bedroom ELSE p.bedroom END AS bedroom,
       CASE WHEN c.user_email IS NOT NULL THEN c.bathroom ELSE p.bathroom END AS bathroom,
       CASE WHEN c.user_email IS NOT NULL THEN c.minprice ELSE p.minprice END AS minprice,
       CASE WHEN c.user_email IS NOT NULL THEN c.maxprice ELSE p.maxprice END AS maxprice,
       p.budget, p.region, p.people_count
FROM user_preferences p FULL OUTER JOIN c ON p.user_email = c.user_email
"""

APPLY_BASIC_PREFERENCE_CHANGES_SQL = """
WITH c AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY seq DESC) AS r
                   FROM preference_changes WHERE shape = 'basic') WHERE r = 1
)
SELECT p.user_email,
       CASE WHEN c.user_email IS NOT NULL THEN c.room_type ELSE p.room_type END AS room_type,
       p.city, p.location, p.amenities, p.getalerts, p.bedroom, p.bathroom, p.minprice, p.maxprice,
       CASE WHEN c.user_email IS NOT NULL THEN c.budget ELSE p.budget END AS budget,
       CASE WHEN c.user_email IS NOT NULL THEN c.region ELSE p.region END AS region,
       CASE WHEN c.user_email IS NOT NULL THEN c.people_count ELSE p.people_count END AS people_count
FROM user_preferences p LEFT JOIN c ON p.user_email = c.user_email
"""

FLAG_ALREADY_REPORTED_SQL = f"""
WITH f AS (
    {REFRESH_PERSONAL_FEEDS_SQL}
), a AS (
    {ACCEPT_REPORTS_SQL}
)
SELECT f.user_email, f.rank, f.room_id,
       EXISTS (SELECT 1 FROM a WHERE a.accepted AND a.user_email = f.user_email AND a.room_id = f.room_id)
           AS reported
FROM f
"""
