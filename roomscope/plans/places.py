"""The places write: place-service answers to the anchor, place and edge tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.operators import places
from roomscope.streaming.common import read_table_or_none

TABLES = ("anchors", "places", "nearby")


def published_graph(spark: SparkSession, graph_dir: str) -> dict[str, DataFrame]:
    """The graph's tables as the last complete run left them; none before it."""
    published = read_table_or_none(spark, f"{graph_dir}/published")
    if published is None:
        return {}
    latest = published.agg(F.max_by("folder", "number")).first()[0]
    return {name: spark.read.parquet(f"{graph_dir}/runs/{latest}/{name}") for name in TABLES}


def build_places_graph(spark: SparkSession, hits: DataFrame, graph_dir: str) -> DataFrame:
    """Merge the hits into the graph tables below ``graph_dir`` and return every
    edge with its anchor coordinates and place fields.

    A run writes to a folder of its own and is published last, so one that was
    stopped half-way is never read and doesn't disturb the next.  Replaying the
    same hits changes nothing.  Hit counts are logged to
    ``graph_dir/hit_counts``, once for each request.
    """
    old = published_graph(spark, graph_dir)
    folder = uuid.uuid4().hex
    run = f"{graph_dir}/runs/{folder}"
    in_range = places.hits_in_range(hits)
    places.merge_anchors(hits, old.get("anchors")).write.parquet(f"{run}/anchors")
    places.merge_places(in_range, old.get("places")).write.parquet(f"{run}/places")
    places.merge_nearby_edges(in_range, old.get("nearby")).write.parquet(f"{run}/nearby")
    counts = places.count_nearby(hits)
    logged = read_table_or_none(spark, f"{graph_dir}/hit_counts")
    if logged is not None:
        counts = counts.join(logged.select("request_seq"), "request_seq", "left_anti")
    counts.write.mode("append").parquet(f"{graph_dir}/hit_counts")
    number = spark.read.parquet(f"{graph_dir}/published").count() if old else 0
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1) \
        .write.mode("append").parquet(f"{graph_dir}/published")
    new = published_graph(spark, graph_dir)
    return places.graph_edges(new["anchors"], new["places"], new["nearby"])
