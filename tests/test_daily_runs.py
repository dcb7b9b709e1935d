"""Whole days of the service, and days made up later, against plain Python."""
from datetime import date

import pytest

from roomscope import constants as C
from roomscope import jobs
from roomscope.operators import users
from roomscope.plans import ingest
from roomscope.sources import schemas
from roomscope.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def inputs_of(spark, folder):
    return ingest.Inputs(*[load(spark, folder, name) for name in ("web_pages", "chat_exports", "model_replies")])


def edited_preferences(spark, folder):
    prefs = {r.user_email: r.asDict() for r in load(spark, folder, "user_preferences").collect()}
    for r in load(spark, folder, "preference_changes").orderBy("seq").collect():
        if r.user_email is not None and r.shape == "full":
            row = prefs.setdefault(r.user_email, dict.fromkeys(schemas.PREFERENCE_COLUMNS) | {"user_email": r.user_email})
            row.update({c: r[c] for c in schemas.FULL_FORM_FIELDS})
        elif r.user_email in prefs and r.shape == "basic":
            prefs[r.user_email].update({c: r[c] for c in schemas.BASIC_FORM_FIELDS})
    return prefs


def test_edits_apply_one_by_one(spark, folder):
    got = users.apply_all_preference_changes(load(spark, folder, "user_preferences"), load(spark, folder, "preference_changes"))
    assert {r.user_email: r.asDict() for r in got.collect()} == edited_preferences(spark, folder)


def test_a_day_equals_a_loop_over_users(spark, folder):
    table = jobs.current_listings(spark, folder).collect()
    # Ties: stored rows first, then new ones by source and ref.
    place = {r.ref: (0, r.room_id, "", "") if r.ref == str(r.room_id) else (1, 0, r.source, r.ref) for r in table}
    want = {}
    for email, p in edited_preferences(spark, folder).items():
        where = f"{p['location']}, {p['city']}" if p["location"] is not None and p["city"] is not None else None
        hits = [r for r in table if date(2024, 1, 25) <= (r.listing_date or date.min) <= date(2024, 1, 30)
                and (p["maxprice"] is None or r.price is not None and r.price <= p["maxprice"])
                and p["room_type"] in (None, r.room_type) and where in (None, r.location)] if p["getalerts"] else []
        alerts = [r.ref for r in sorted(hits, key=lambda r: (r.price is None, r.price or 0, place[r.ref]))[:5]]
        want[email] = alerts
    got = {r.user_email: r for r in jobs.daily_run(spark, folder).collect()}
    assert {e: r.alerts for e, r in got.items() if r.alerts} == {e: a for e, a in want.items() if a}
    visible = {r.ref for r in table if r.visible}
    dates = {r.ref: r.listing_date for r in table}
    for r in got.values():
        assert r.alerts or r.feed
        assert set(r.feed) <= visible and len(r.feed) <= C.SEARCH_TOP_K
        assert r.feed == sorted(r.feed, key=lambda ref: (-dates[ref].toordinal(), place[ref]))
