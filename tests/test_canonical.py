"""Canonical rows and merges against plain-Python rules over the same inputs."""

import json
import os
import re
from datetime import date, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from roomscope import jobs
from roomscope.operators import canonical, chat, pages
from roomscope.sources.tables import load
from tests.test_replies_and_details import python_reply


def half_up(d):
    return int(d.quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def py_price(s):
    if s is None:
        return None
    kept = re.sub(r"[^0-9.]", "", s)
    if not kept:
        return None
    try:
        d = Decimal(kept)
    except InvalidOperation:
        return None
    return half_up(d)


def py_count(s):
    if s is None:
        return None
    try:
        d = Decimal(s.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    v = half_up(d)
    return v if v <= 99 else None


def py_laundry(s):
    if s is None:
        return None
    v = s.strip().lower()
    return True if v in ("1", "true") else (False if v in ("0", "false") else None)


def nz(v):
    return None if v == "" else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def inputs(spark, where):
    tables = where
    reps = pq.read_table(os.path.join(tables, "model_replies.parquet")).to_pylist()
    chosen = {}
    for r in reps:
        key = (r["source"], r["post_ref"])
        order = (r["requested_at"], r["reply_id"])
        if key not in chosen or order > chosen[key][0]:
            chosen[key] = (order, r)
    parsed = {k: python_reply(v[1]["reply"]) for k, v in chosen.items()}
    web = canonical.web_posts(pages.web_pipeline(load(spark, tables, "web_pages"))["priced"]).collect()
    posts = chat.chat_messages_pipeline(load(spark, tables, "chat_exports"))["posts"].collect()
    return parsed, web, posts


def expected_rows(parsed, web, posts):
    out = []
    for p in web:
        ok, f = parsed.get((p.source, p.post_ref), (False, {}))
        f = f if ok else {}
        market = p.source == "marketplace"
        out.append((
            p.post_ref, p.url, p.location if market else nz(f.get("main_location")), py_price(p.price),
            date(2024, 1, 30), py_count(nz(f.get("room_count"))), py_count(nz(f.get("bath_count"))),
            py_count(nz(f.get("people_count"))), nz(f.get("description")) if market else p.description,
            p.source.upper(), nz(f.get("contact")), py_laundry(nz(f.get("laundry_available"))), 0,
            p.img if market else p.image_url, nz(f.get("room_type")), nz(f.get("other_details")),
        ))
    for m in posts:
        ok, f = parsed.get(("chat", m.post_ref), (False, {}))
        if not ok:
            continue
        out.append((
            m.post_ref, None, nz(f.get("main_location")), py_price(nz(f.get("price"))),
            m.ts.astimezone(timezone.utc).date() if m.ts.tzinfo else m.ts.date(),
            py_count(nz(f.get("room_count"))), py_count(nz(f.get("bath_count"))),
            py_count(nz(f.get("people_count"))), nz(f.get("description_summary")), "CHAT",
            nz(f.get("contact")), py_laundry(nz(f.get("laundry_available"))), 0, nz(f.get("image_url")),
            nz(f.get("room_type")), nz(f.get("other_details")),
        ))
    return out


def _norm(rows):
    def details(v):
        try:
            return json.dumps(json.loads(v), sort_keys=True) if v is not None else None
        except ValueError:
            return v
    return sorted((r[:-1] + (details(r[-1]),) for r in rows), key=str)


def test_canonical_rows_match_python(spark, where, inputs):
    tables = where
    got = [tuple(r) for r in jobs.canonical_listing_rows(spark, tables).collect()]
    assert _norm(got) == _norm(expected_rows(*inputs))


def _phone(c):
    if c is None:
        return None
    d = re.sub(r"[^0-9]", "", c)
    return d[-10:] if d else None


def test_merge_by_contact_matches_python(spark, where, inputs):
    tables = where
    rows = [r for r in expected_rows(*inputs) if r[9] == "CHAT"]
    order = {m.post_ref: (m.ts, m.file, m.line_no) for m in inputs[2]}
    known = {(_phone(r["contact"]), r["location"], r["price"])
             for r in pq.read_table(os.path.join(tables, "listings.parquet"),
                                    columns=["contact", "location", "price"]).to_pylist()}
    first = {}
    kept = []
    for r in sorted(rows, key=lambda r: order[r[0]]):
        key = (_phone(r[10]), r[2], r[3])
        if None in key:
            kept.append(r)
        elif key not in first and key not in known:
            first[key] = r
            kept.append(r)
        else:
            first.setdefault(key, r)
    got = [tuple(r) for r in jobs.merge_by_contact(spark, tables).collect()]
    assert _norm(got) == _norm(kept)


def test_merge_by_url_matches_python(spark, where, inputs):
    tables = where
    urls = {r["listing_url"] for r in pq.read_table(os.path.join(tables, "listings.parquet"),
                                                    columns=["listing_url"]).to_pylist()}
    rows = [r for r in expected_rows(*inputs) if r[9] != "CHAT" and r[1] not in urls]
    got = [tuple(r) for r in jobs.merge_by_url(spark, tables).collect()]
    assert _norm(got) == _norm(rows)


def test_model_requests_carry_post_text(spark, tables):
    reqs = {(r.source, r.post_ref): r for r in jobs.build_model_requests(spark, tables).collect()}
    assert {r.n_fields for r in reqs.values()} <= {8, 9, 11}
    for m in jobs.chat_posts_with_contact(spark, tables).collect():
        r = reqs[("chat", m.post_ref)]
        assert r.n_fields == 11 and m.message in r.request
    urls = {r["listing_url"] for r in pq.read_table(os.path.join(tables, "listings.parquet"),
                                                    columns=["listing_url"]).to_pylist()}
    for a in jobs.attach_page_details(spark, tables).collect():
        key = (a.source, a.url)
        if key in reqs:
            assert a.url not in urls
            text = a.details if a.source == "marketplace" else a.description
            assert (text or "") in reqs[key].request
