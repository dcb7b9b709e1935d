"""Places graph reads and writes, and the radius join."""

import math
import random

from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.constants import EARTH_RADIUS_M, PLACE_TYPES
from roomscope.operators import places
from roomscope.plans import places as places_plan
from roomscope.session import run_dir
from roomscope.sources.tables import load


def test_buckets_hold_top_places_in_rank_order(spark, tables):
    top = {}
    for r in jobs.top_places(spark, tables).collect():
        top.setdefault((r.lat, r.lng, r.type), []).append((r.rank, r.name, r.address, r.rating))
    anchors = {(r.lat, r.lng) for r in jobs.merge_anchors(spark, tables).collect()}
    rows = jobs.nearby_places_by_type(spark, tables).collect()
    assert len(rows) == len(anchors) * len(PLACE_TYPES)
    for r in rows:
        want = [(n, a, rt) for _, n, a, rt in sorted(top.get((r.lat, r.lng, r.type), []))]
        assert [(p.name, p.address, p.rating) for p in r.places] == want
        assert len(r.places) <= 10


def test_listing_locations_get_five_buckets(spark, tables):
    rows = jobs.listing_nearby_places(spark, tables)
    assert rows.groupBy("location", "lat", "lng").count().where("count != 5").count() == 0
    assert rows.where(F.size("places") > 0).count() > 0


def test_graph_replay_changes_nothing(spark, tables):
    hits = load(spark, tables, "place_hits")
    graph = f"{run_dir(spark, 'graph-test')}/graph"
    first = places_plan.build_places_graph(spark, hits, graph)
    n1 = first.count()
    # What a run that was stopped after its first table leaves behind.
    spark.range(3).write.parquet(f"{graph}/runs/stopped/anchors")
    second = places_plan.build_places_graph(spark, hits, graph)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    assert second.count() == n1
    current = places_plan.published_graph(spark, graph)
    assert current["nearby"].join(current["places"], "name", "left_anti").count() == 0
    log = spark.read.parquet(f"{graph}/hit_counts")
    assert log.count() == log.select("request_seq").distinct().count() > 0


def test_flags_match_accepted_pairs(spark, tables):
    accepted = {(r.user_email, r.room_id) for r in jobs.accept_reports(spark, tables).where("accepted").collect()}
    feed = {(r.user_email, r.rank): r.room_id for r in jobs.refresh_personal_feeds(spark, tables).collect()}
    got = jobs.flag_already_reported(spark, tables).collect()
    assert len(got) == len(feed)
    for r in got:
        assert feed[(r.user_email, r.rank)] == r.room_id
        assert r.reported == ((r.user_email, r.room_id) in accepted)


def test_dense_cells_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(places, "CELL_POINTS", 5)
    rng = random.Random(3)
    # Made-up spots: a city centre, one address with many places, both sides of the date line, near a pole.
    centres = [(42.36, -71.06), (42.3601, -71.0601), (-17.0, 179.99), (-17.0, -179.99), (89.97, 20.0), (0.0, 0.0)]
    spots = [(lat + rng.gauss(0, 0.03), (lng + rng.gauss(0, 0.04) + 180) % 360 - 180) for lat, lng in centres for _ in range(60)]
    spots = [(min(lat, 90.0), lng) for lat, lng in spots] + [(42.36, -71.06)] * 40
    anchors = [*centres, *spots[::7]]
    points = spark.createDataFrame([(n, *spot) for n, spot in enumerate(spots)], "id long, p_lat double, p_lng double")
    asked = spark.createDataFrame([(n, *spot) for n, spot in enumerate(anchors)], "anchor long, a_lat double, a_lng double")

    def distance(a, b):
        (y1, x1), (y2, x2) = [tuple(map(math.radians, spot)) for spot in (a, b)]
        h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))
    want = sorted((i, j) for i, a in enumerate(anchors) for j, b in enumerate(spots) if distance(a, b) <= 5000)
    found = places.within_radius(asked, points)
    assert sorted((r.anchor, r.id) for r in found.collect()) == want and len(want) > 1000
    assert found.columns == ["anchor", "a_lat", "a_lng", "id", "p_lat", "p_lng", "distance_m"]
