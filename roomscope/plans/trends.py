"""Market trends from stored daily summaries, so that old listings needn't be read again.

A summary holds what one day's listings of one city add to any range of days:
exact counts, a KLL sketch of the prices and a theta sketch of the phone numbers.
Sketches can be merged without loss of accuracy, so a contact who posts on several
days counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomscope.functions.cleaning import phone_key
from roomscope.operators.market import named_places
from roomscope.streaming.common import read_table_or_none

WINDOW_DAYS = 28
# Ranks of prices are off by less than 0.4%, in 99 of 100 cases.
PRICE_SKETCH_SIZE = 1024
# Distinct contacts are exact up to 2^14, and then off by 0.8% on average.
CONTACT_SKETCH_BITS = 14


def store_days(listings: DataFrame, cities: DataFrame, folder: str) -> None:
    """Add the summaries of all days in ``listings`` that ``folder`` lacks.

    A day is summarised once, when it is over.  Listings without a city of the
    preference form are left out, whatever their reports.
    """
    stored = read_table_or_none(listings.sparkSession, folder)
    if stored is not None:
        listings = listings.join(stored.select("listing_date").distinct(), "listing_date", "left_anti")
    places = named_places(listings, cities).where("place is not null")
    summaries = listings.join(places, "location").groupBy("place", "listing_date").agg(
        F.count("*").alias("n"), F.count("price").alias("n_priced"),
        F.kll_sketch_agg_bigint("price", PRICE_SKETCH_SIZE).alias("prices"),
        F.theta_sketch_agg(phone_key("contact"), CONTACT_SKETCH_BITS).alias("contacts"))
    summaries.write.mode("append").parquet(folder)


def _merged(over: Column | None = None) -> list[Column]:
    """What summaries say together, as aggregates or over a window of rows."""
    def total(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    n_priced = total(F.sum("n_priced"))
    median = F.kll_sketch_get_quantile_bigint(total(F.kll_merge_agg_bigint("prices", PRICE_SKETCH_SIZE)), F.lit(0.5))
    return [total(F.sum("n")).alias("n"), n_priced.alias("n_priced"), F.when(n_priced > 0, median).alias("median_price"),
            F.theta_sketch_estimate(total(F.theta_union_agg("contacts", CONTACT_SKETCH_BITS))).alias("n_contacts")]


def market_trends(spark: SparkSession, folder: str, days: int = WINDOW_DAYS) -> DataFrame:
    """For each ``place`` and day with listings, the ``days`` up to that day: the
    number of listings, of priced ones, the median price and the number of
    different contacts."""
    stored = spark.read.parquet(folder)
    recent = Window.partitionBy("place").orderBy(F.unix_date("listing_date")).rangeBetween(1 - days, 0)
    return stored.select("place", "listing_date", *_merged(recent))


def market_between(spark: SparkSession, folder: str, first: date, last: date) -> DataFrame:
    """The same figures per place for the days from ``first`` to ``last``."""
    stored = spark.read.parquet(folder).where(F.col("listing_date").between(F.lit(first), F.lit(last)))
    return stored.groupBy("place").agg(*_merged())
