"""Loading and saving the service's Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomscope.sources import schemas


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``{tables_dir}/{name}.parquet`` with the table's declared schema.

    Column pruning and filter push-down reach the Parquet scan because the
    read is a plain declarative scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def save_listings_by_date(listings: DataFrame, path: str) -> None:
    """Persist listings as Parquet partitioned by ``listing_date``.

    Partitioning by date lets date-bounded jobs (alerts, backfills) prune
    whole folders.  Rows are brought together by date, but a date with very many
    rows is written by several tasks.  The caller must pass a folder that the
    plan does not read.
    """
    (
        listings.hint("rebalance", "listing_date")
        .write.mode("errorifexists")
        .partitionBy("listing_date")
        .parquet(path)
    )


def load_listings(spark: SparkSession, path: str) -> DataFrame:
    """Load a listings folder written by :func:`save_listings_by_date`."""
    cols = [f.name for f in schemas.LISTINGS.fields]
    return spark.read.schema(schemas.LISTINGS).parquet(path).select(*cols)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate per-city or per-file batches by column name, keeping
    duplicates; a column missing from a batch is null there."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out

# The same results as plain SQL (DuckDB, tables as views), checked by the tests:
# a round trip returns the table as it was.
LISTINGS_WITHOUT_VECTOR_SQL = """
SELECT room_id, listing_url, location, price, listing_date, room_count, bath_count, people_count,
       description_summary, source, contact, laundry_available, report_count, image_url, room_type,
       other_details
FROM listings
"""

LISTINGS_WITH_VECTOR_SQL = """
SELECT room_id, listing_url, location, price, listing_date, room_count, bath_count, people_count,
       description_summary, source, contact, laundry_available, report_count, image_url, room_type,
       other_details, listing_vec
FROM listings
"""
