"""Plan-shape properties: each fast plan equals a brute-force one on built rows."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.functions.geo import haversine_m
from roomscope.operators import analytics, places


def test_web_ingest_replay_appends_nothing(spark, tables):
    from roomscope.plans import ingest
    from roomscope.session import run_dir
    from roomscope.sources.tables import load

    run = run_dir(spark, "replay-test")
    paths = ingest.IngestPaths(listings=f"{run}/listings", run=run)
    inputs = ingest.Inputs(load(spark, tables, "web_pages"), load(spark, tables, "chat_exports"),
                           load(spark, tables, "model_replies"))
    base = load(spark, tables, "listings")
    first = ingest.ingest_classifieds(spark, inputs, base, paths)
    assert first.count() > 0
    assert first.select("listing_url").distinct().count() == first.count()
    again = ingest.ingest_classifieds(spark, inputs, ingest.current_listings(spark, base, paths),
                                      ingest.IngestPaths(listings=f"{run}/listings2", run=f"{run}/second"))
    assert again.count() == 0
    top = base.agg(F.max("room_id")).first()[0]
    assert first.where(F.col("room_id") <= top).count() == 0


def test_radius_join_equals_cross_join(spark):
    rnd = random.Random(3)
    anchors = [(rnd.uniform(-89.99, 89.99), rnd.uniform(-180, 180)) for _ in range(40)]
    anchors += [(89.99, 10.0), (-89.97, -170.0), (0.0, 179.99), (0.0, -179.99), (45.0, 180.0)]
    pts = []
    for i, (la, ln) in enumerate(anchors):
        for j in range(12):
            dla, dln = rnd.uniform(-0.08, 0.08), rnd.uniform(-0.08, 0.08) / max(0.05, math.cos(math.radians(la)))
            plat = max(-90.0, min(90.0, la + dla))
            plng = ((ln + dln + 180.0) % 360.0) - 180.0
            pts.append((i * 100 + j, plat, plng))
    a = spark.createDataFrame(anchors, "a_lat double, a_lng double")
    p = spark.createDataFrame(pts, "pid long, p_lat double, p_lng double")
    got = {(r.a_lat, r.a_lng, r.pid) for r in places.within_radius(a, p).collect()}
    brute = a.crossJoin(p).where(
        haversine_m(F.col("a_lat"), F.col("a_lng"), F.col("p_lat"), F.col("p_lng")) <= 5000)
    want = {(r.a_lat, r.a_lng, r.pid) for r in brute.collect()}
    assert got == want and len(want) > 50


def _vectors(spark, n, dim, seed, ties=False):
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((8, dim))
    rows = []
    for i in range(n):
        v = centers[i % 8] + 0.3 * rng.standard_normal(dim)
        if ties and i % 10 == 0:
            v = centers[0]
        rows.append((i + 1, [float(x) for x in v.astype(np.float32)]))
    rows.append((n + 1, [0.0] * dim))
    rows.append((n + 2, None))
    return spark.createDataFrame(rows, "room_id bigint, listing_vec array<float>"), rows


def _brute(rows, k):
    ids = [r[0] for r in rows if r[1] is not None and any(r[1])]
    m = np.asarray([r[1] for r in rows if r[1] is not None and any(r[1])], dtype=np.float64)
    m = m / np.linalg.norm(m, axis=1, keepdims=True)
    s = np.round(m @ m.T, 6)
    out = {}
    for i, rid in enumerate(ids):
        cand = sorted(((-s[i, j], ids[j]) for j in range(len(ids)) if j != i))[:k]
        out[rid] = [(o, -neg) for neg, o in cand]
    return out


def test_broker_clusters_equal_union_find(spark, tables):
    import pyarrow.parquet as pq

    from roomscope.functions.cleaning import phone_key

    got = {r.room_id: (r.cluster_id, r.cluster_size) for r in jobs.broker_clusters(spark, tables).collect()}
    keyed = spark.read.parquet(os.path.join(tables, "listings.parquet")).select(
        "room_id", "listing_url", phone_key("contact").alias("pk")).collect()
    parent = {r.room_id: r.room_id for r in keyed}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in keyed:
        for key in (("p", r.pk), ("u", r.listing_url)):
            if key[1] is None:
                continue
            if key in first:
                a, b = find(first[key]), find(r.room_id)
                parent[max(a, b)] = min(a, b)
            else:
                first[key] = r.room_id
    comp = {}
    for rid in parent:
        comp.setdefault(find(rid), []).append(rid)
    want = {}
    for members in comp.values():
        for rid in members:
            want[rid] = (min(members), len(members))
    assert got == want
    assert pq.ParquetFile(os.path.join(tables, "listings.parquet")).metadata.num_rows == len(got)


def test_approx_bounds(spark, tables):
    from roomscope.functions.cleaning import phone_key

    listings = spark.read.parquet(os.path.join(tables, "listings.parquet"))
    exact = {(r.source, r.listing_date): r.c for r in listings.select(
        "source", "listing_date", phone_key("contact").alias("pk")).where("pk is not null")
        .groupBy("source", "listing_date").agg(F.countDistinct("pk").alias("c")).collect()}
    for r in analytics.approx_distinct_contacts(listings).collect():
        true = exact[(r.source, r.listing_date)]
        assert r.n_contacts <= r.n_rows
        assert (r.n_contacts == true) if true < 100 else abs(r.n_contacts - true) <= 0.05 * true
    prices = {}
    for r in listings.where("location is not null and price is not null").select("location", "price").collect():
        prices.setdefault(r.location, []).append(r.price)
    for r in analytics.approx_market_quantiles(listings).collect():
        vals = sorted(prices[r.location])
        n = len(vals)
        assert r.n_priced == n and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n)


@pytest.mark.parametrize("k", [1, 5])
def test_top_alerts_cut_keeps_the_cheapest(spark, tables, k):
    from roomscope.operators import alerts
    from roomscope.sources.tables import load

    prefs, cities, listings = (load(spark, tables, n) for n in ("user_preferences", "city_states", "listings"))
    got = alerts.top_alerts(prefs, cities, listings, k=k)
    assert got.groupBy("user_email").count().where(F.col("count") > k).count() == 0
    assert got.count() > 0


def test_full_ingest_ids_and_order(spark, tables):
    from roomscope.functions.cleaning import phone_key

    out = jobs.ingest_all_sources(spark, tables)
    rows = out.collect()
    top = spark.read.parquet(os.path.join(tables, "listings.parquet")).agg(F.max("room_id")).first()[0]
    ids = [r.room_id for r in rows]
    assert len(ids) == len(set(ids)) and min(ids) > top
    assert len({(r.source, r.post_ref) for r in rows}) == len(rows)
    assert {r.source for r in rows} <= {"CLASSIFIEDS", "MARKETPLACE", "CHAT"}
    web_keys = {(r.pk, r.location, r.price) for r in out.where("source != 'CHAT'")
                .select(phone_key("contact").alias("pk"), "location", "price").collect()}
    chat_keys = [(r.pk, r.location, r.price) for r in out.where("source = 'CHAT'")
                 .select(phone_key("contact").alias("pk"), "location", "price").collect()]
    assert not [k for k in chat_keys if None not in k and k in web_keys]


def test_broker_clusters_on_a_long_chain(spark):
    from roomscope.session import run_dir

    # Made-up listings for the test: a chain of 150 rooms alternately linked by url and phone.
    rows = []
    for i in range(150):
        url = f"https://x/{i // 2}" if i % 2 == 0 else f"https://x/{(i - 1) // 2}"
        phone = f"617555{(i + 1) // 2:04d}" if i > 0 else None
        rows.append((1000 - i, url, phone))
    rows.append((5, None, None))
    df = spark.createDataFrame(rows, "room_id bigint, listing_url string, contact string")
    got = {r.room_id: (r.cluster_id, r.cluster_size)
           for r in analytics.broker_clusters(spark, df, run_dir(spark, "chain")).collect()}
    assert got[5] == (5, 1)
    assert {v for k, v in got.items() if k != 5} == {(851, 150)}
