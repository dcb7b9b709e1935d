"""Web stages after parsing, against plain Python over the parsed cards and pages."""

import os
import re

import pyarrow.parquet as pq
import pytest

from roomscope import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request, data_root):
    return os.path.join(data_root, request.param)


def _first_int(p):
    if p is None:
        return 0
    m = re.search(r"[0-9]+", p.replace(",", ""))
    return int(m.group(0)) if m else 0


def test_first_cards_attach_and_floor(spark, where):
    pages = {r["page_id"]: r for r in pq.read_table(os.path.join(where, "web_pages.parquet"),
                                                    columns=["page_id", "fetched_at", "status"]).to_pylist()}
    cards = jobs.parse_classified_cards(spark, where).collect()
    by_city = {}
    for c in cards:
        by_city.setdefault(c.city, []).append(c)
    want_first = set()
    for city, lst in by_city.items():
        lst.sort(key=lambda c: (pages[c.page_id]["fetched_at"], c.page_id, c.pos))
        for rank, c in enumerate(lst[:15], start=1):
            want_first.add((city, rank, c.page_id, c.pos, c.url, c.title, c.price, c.location))
    got_first = {tuple(r) for r in jobs.first_cards_per_city(spark, where).collect()}
    assert got_first == want_first

    def latest(details):
        best = {}
        for d in details:
            key = (d.fetched_at, d.page_id)
            if d.url not in best or key > best[d.url][0]:
                best[d.url] = (key, d)
        return {u: v[1] for u, v in best.items()}

    cdet = latest(jobs.parse_classified_details(spark, where).collect())
    mdet = latest([d for d in jobs.parse_market_details(spark, where).collect() if d.status == 200])
    want = set()
    for city, rank, page_id, pos, url, title, price, loc in want_first:
        if url in cdet:
            d = cdet[url]
            want.add(("classifieds", page_id, pos, city, url, price, loc, None, d.address,
                      tuple(d.attributes), d.description, d.image_url, None))
    for c in jobs.parse_market_cards(spark, where).collect():
        d = mdet.get(c.url)
        want.add(("marketplace", c.page_id, c.pos, c.city, c.url, c.price, c.location, c.img, None, None,
                  None, None, d.details if d else None))
    got = set()
    for r in jobs.attach_page_details(spark, where).collect():
        t = list(r)
        t[9] = tuple(t[9]) if t[9] is not None else None
        got.add(tuple(t))
    assert got == want

    priced = {(r.source, r.page_id, r.pos): r.price_value for r in jobs.card_prices_with_floor(spark, where).collect()}
    assert priced == {(w[0], w[1], w[2]): _first_int(w[5]) for w in want if _first_int(w[5]) > 200}


def test_ingest_counts_match_cards(spark, where):
    counts = {}
    for src, name in (("classifieds", "parse_classified_cards"), ("marketplace", "parse_market_cards")):
        for c in getattr(jobs, name)(spark, where).collect():
            for key in ((0, src, c.city), (1, src, None), (2, None, None)):
                counts[key] = counts.get(key, 0) + 1
    got = {(r.level, r.source, r.city): r.n for r in jobs.ingest_counts(spark, where).collect()}
    assert got == counts
