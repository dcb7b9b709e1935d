"""Post histories, search filters and user documents against plain Python."""

import json
from collections import defaultdict
from itertools import pairwise

import pytest

from roomscope import jobs
from roomscope.operators.market import card_sightings, post_histories
from roomscope.plans import user_data
from roomscope.session import run_dir
from roomscope.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_post_histories_equal_a_loop_over_sightings(spark, folder):
    pages, listings = load(spark, folder, "web_pages"), load(spark, folder, "listings")
    seen, details, stored = defaultdict(list), defaultdict(list), defaultdict(list)
    cards = card_sightings(jobs.parse_classified_cards(spark, folder), jobs.parse_market_cards(spark, folder), pages)
    for r in cards.collect():
        seen[r.source, r.url].append((r.fetched_at, r.page_id, r.pos, r.seen_price))
    for r in pages.where("kind = 'detail'").collect():
        details[r.source, r.url].append((r.fetched_at, r.page_id, r.status))
    for r in listings.collect():
        stored[r.listing_url].append(r.room_id)
    want = {}
    for post, times in seen.items():
        times.sort()
        last_page = max(details[post], default=(None, None, None))
        gone = last_page[2] in (404, 410) and last_page[0] >= times[-1][0]
        want[post] = (len(times), times[0][0], times[-1][0], times[0][3], times[-1][3],
                      sum(b[3] < a[3] for a, b in pairwise(times)), last_page[0] if gone else None, sorted(stored[post[1]]))
    got = {(r.source, r.url): tuple(r)[2:] for r in jobs.post_histories(spark, folder).collect()}
    assert got == want and want


def test_price_cuts_within_and_between_days(spark):
    # Made-up cards: prices 900, 800 on one day, then 700, 950, 940.
    pages = spark.createDataFrame([(1, "2024-01-01 08:00"), (2, "2024-01-01 09:00"), (3, "2024-01-03 08:00"), (4, "2024-01-04 08:00"),
                                   (5, "2024-01-04 09:00"), (6, "2024-01-04 10:00")], "page_id long, at string").selectExpr(
        "page_id", "cast(at as timestamp) fetched_at", "'marketplace' source", "if(page_id = 6, 'detail', 'search') kind", "'u' url",
        "if(page_id = 6, 410, 200) status")
    cards = spark.createDataFrame([(1, 0, "u", "$900"), (2, 0, "u", "$800"), (3, 0, "u", "$700"), (4, 0, "u", "$950"), (5, 0, "u", "$940"),
                                   (5, 1, None, "$940")], "page_id long, pos int, url string, price string")
    listings = spark.createDataFrame([(7, "u"), (3, "u")], "room_id long, listing_url string")
    row, = post_histories(cards.limit(0), cards, pages, listings).collect()
    assert (row.sightings, row.first_price, row.last_price, row.cuts, row.room_ids) == (5, 900, 940, 3, [3, 7])
    assert row.gone_at.hour - row.last_seen.hour == 1


def test_search_filters(spark, folder):
    shown = {r.room_id for r in jobs.visible_listings(spark, folder).collect()}
    place = {r.room_id: r.place for r in jobs.standard_locations(spark, folder).collect()}
    want = defaultdict(set)
    for r in jobs.explode_details(spark, folder).collect():
        label, value = r.label.strip().lower(), (r.value or "").strip().lower()
        if r.room_id in shown and label and value:
            want[place[r.room_id], label, value].add(r.room_id)
    got = {(r.place, r.label, r.value): r.rooms for r in jobs.search_facets(spark, folder).collect()}
    assert got == {key: len(rooms) for key, rooms in want.items()} and got


def test_user_documents_hold_every_row(spark, folder):
    sections = {"signups": "signup_requests", "saved_searches": "user_preferences", "edits": "preference_changes",
                "reports": "room_reports", "questions": "search_questions"}
    want = defaultdict(lambda: {name: [] for name in sections})
    for name, table in sections.items():
        rows = load(spark, folder, table).collect()
        for r in dict.fromkeys(rows) if name == "reports" else rows:
            if r.user_email is not None:
                want[r.user_email][name].append(r)
    got = jobs.user_data_export(spark, folder).collect()
    assert len(got) == len(want) == len({r.user_email for r in got})
    for r in got:
        document = json.loads(r.document)
        for name in sections:
            rows = sorted(want[r.user_email][name], key=lambda row: row[0] if name not in ("saved_searches",) else 0)
            assert r[name] == len(document[name]) == len(rows)
            for field in ("seq", "query_id"):
                assert [d.get(field) for d in document[name]] == [row.asDict().get(field) for row in rows]
            for field in ("comments", "q", "first_name"):
                assert sorted(str(d.get(field)) for d in document[name]) == sorted(str(row.asDict().get(field)) for row in rows)


def test_one_user_is_read_alone(spark):
    # Made-up users.
    rows = spark.createDataFrame([(f"user{n}@mail.example", f'{{"n":{n}}}') for n in range(200)], "user_email string, document string")
    folder = f"{run_dir(spark, 'documents-test')}/documents"
    user_data.store_documents(rows, folder)
    found = user_data.stored_document(spark, folder, "user17@mail.example")
    assert [r.document for r in found.collect()] == ['{"n":17}'] and len(found.inputFiles()) >= 1
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().toString()
    assert user_data.stored_document(spark, folder, "nobody@mail.example").count() == 0
