"""Trends from daily summaries against the listings themselves."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from roomscope.operators.analytics import phone_keys
from roomscope.operators.market import standard_locations
from roomscope.plans import trends
from roomscope.sources.tables import load


def right(row, rows):
    prices = sorted(r["price"] for r in rows if r["price"] is not None)
    contacts = len({r["phone_key"] for r in rows} - {None})
    assert (row["n"], row["n_priced"]) == (len(rows), len(prices))
    if prices:
        half, slack = math.ceil(len(prices) / 2), math.ceil(len(prices) / 100)
        assert row["median_price"] in prices[max(0, half - 1 - slack):half + slack]
    else:
        assert row["median_price"] is None
    assert row["n_contacts"] == contacts if contacts < 100 else abs(row["n_contacts"] / contacts - 1) < 0.05


def test_trends_from_daily_summaries(spark, tables, tmp_path):
    listings, cities = load(spark, tables, "listings"), load(spark, tables, "city_states")
    folder = f"{tmp_path}/days"
    middle = listings.agg(F.percentile_approx(F.unix_date("listing_date"), 0.5)).first()[0]
    trends.store_days(listings.where(F.unix_date("listing_date") <= middle), cities, folder)
    for _ in range(2):  # the second time there is no new day
        trends.store_days(listings, cities, folder)
    held = {}
    for r in (listings.join(standard_locations(listings, cities).select("room_id", "place"), "room_id")
              .join(phone_keys(listings).select("room_id", "phone_key"), "room_id").where("place is not null")
              .select("place", "listing_date", "price", "phone_key").collect()):
        held.setdefault(r["place"], []).append(r)
    got = trends.market_trends(spark, folder).collect()
    assert {(r["place"], r["listing_date"]) for r in got} == {(p, r["listing_date"]) for p, rows in held.items() for r in rows}
    assert len(got) == len({(r["place"], r["listing_date"]) for r in got})
    for row in got:
        day = row["listing_date"]
        right(row, [r for r in held[row["place"]] if day - timedelta(days=27) <= r["listing_date"] <= day])
    last = max(r["listing_date"] for r in got)
    for row in trends.market_between(spark, folder, last - timedelta(days=9), last).collect():
        right(row, [r for r in held[row["place"]] if r["listing_date"] >= last - timedelta(days=9)])
