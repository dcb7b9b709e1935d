"""Cleaning expressions on small made-up rows, odd values included."""

import pytest
from pyspark.sql import functions as F

from roomscope.functions import cleaning as K


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_first_integer(spark):
    values = ["$700", "$1,200.50", "700-900", "2br $950", "$200", "$201", "N/A", "1.2.3", None, "", "Free"]
    assert one_col(spark, values, K.price_first_integer) == [700, 1200, 700, 2, 200, 201, 0, 1, 0, 0, 0]


def test_price_strip_symbols(spark):
    values = ["$700", "$1,200.50", "700-900", "2br $950", "N/A", "1.2.3", None, "", "1,100", "900/mo", "$1,200.49"]
    assert one_col(spark, values, K.price_strip_symbols) == [
        700, 1201, 700900, 2950, None, None, None, None, 1100, 900, 1200]


def test_coerce_count(spark):
    values = ["3", " 2 ", "1.5", "2.5", "two", "", None, "100", "99", "0.4"]
    assert one_col(spark, values, K.coerce_count) == [3, 2, 2, 3, None, None, None, None, 99, 0]


def test_laundry_flag(spark):
    values = ["1", "0", "true", "FALSE", " True ", "yes", "", None, "2"]
    assert one_col(spark, values, K.laundry_flag) == [True, False, True, False, True, None, None, None, None]


def test_phone_key(spark):
    values = ["+1 (617) 555-0101", "555-0101", "DM me", None, "617.555.0103", "1-512-555-3811", ""]
    assert one_col(spark, values, K.phone_key) == [
        "6175550101", "5550101", None, None, "6175550103", "5125553811", None]


def test_phone_like(spark):
    values = ["call 617-555-0101", "on 2024-01-15", "617.555.0103", "(617) 555 0101", "123456789",
              "12345678", "123-45"]
    assert one_col(spark, values, K.has_phone_like) == [True, True, False, True, True, False, False]


def test_blocked_terms(spark):
    pattern = K.blocked_terms_pattern(["you removed", "plagiarism", "assignment", "assignments"])
    values = ["Plagiarism-free essays", "cheap ASSIGNMENTS", "reassignment of rooms", "You removed Ann",
              "assignment_due", "no match here", "my assignment."]
    assert one_col(spark, values, lambda c: c.rlike(pattern)) == [True, True, False, True, False, False, True]


def test_canonical_url(spark):
    values = ["/item/123/?ref=search&sid=1", "/item/9/", "/item/5?x"]
    assert one_col(spark, values, lambda c: K.canonical_url("https://market.example", c)) == [
        "https://market.example/item/123/", "https://market.example/item/9/", "https://market.example/item/5"]


def test_strip_ws_removes_unicode_spaces(spark):
    values = ["\u202f a\tb \u00a0", "\n", None]
    assert one_col(spark, values, K.strip_ws) == ["a\tb", "", None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_utc_date_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("select timestamp'2024-01-30 23:30:00+00:00' as ts")
        assert df.select(K.utc_date("ts")).first()[0].isoformat() == "2024-01-30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

