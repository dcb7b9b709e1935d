"""Reply parsing and details flattening against plain-Python JSON readings."""

import json
import os

import pyarrow.parquet as pq
import pytest

from roomscope import jobs
from roomscope.operators.replies import REPLY_FIELDS


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def python_reply(reply):
    try:
        obj = json.loads(reply.strip())
    except ValueError:
        return False, {}
    if not isinstance(obj, dict) or not obj or "error" in obj:
        return False, {}
    return True, {k: _text(obj.get(k)) for k in REPLY_FIELDS + ["other_details"]}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_parse_model_replies_matches_python(spark, data_root, where):
    d = os.path.join(data_root, where)
    t = pq.read_table(os.path.join(d, "model_replies.parquet")).to_pylist()
    got = {r.reply_id: r for r in jobs.parse_model_replies(spark, d).collect()}
    assert len(got) == len(t)
    for row in t:
        ok, fields = python_reply(row["reply"])
        g = got[row["reply_id"]]
        assert g.ok == ok, row["reply"]
        if not ok:
            assert g.error is not None
            assert all(g[k] is None for k in REPLY_FIELDS)
            continue
        for k in REPLY_FIELDS:
            assert g[k] == fields[k], (k, row["reply"])
        if fields["other_details"] is None:
            assert g.other_details is None
        else:
            assert json.loads(g.other_details) == json.loads(fields["other_details"])


def python_details(room_id, text):
    if text is None:
        return []
    try:
        obj = json.loads(text.strip())
    except ValueError:
        return []
    if not isinstance(obj, dict):
        return []
    out = []
    for k, v in obj.items():
        items = list(enumerate(v)) if isinstance(v, list) else [(0, v)]
        for pos, e in items:
            if e is None:
                val = None
            elif isinstance(e, bool):
                val = "Yes" if e else "No"
            elif isinstance(e, str):
                val = e
            else:
                val = json.dumps(e)
            out.append((room_id, k.replace("_", " "), pos, val))
    return out


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_explode_details_matches_python(spark, data_root, where):
    d = os.path.join(data_root, where)
    t = pq.read_table(os.path.join(d, "listings.parquet"), columns=["room_id", "other_details"]).to_pylist()
    expected = sorted(x for r in t for x in python_details(r["room_id"], r["other_details"]))
    got = sorted((r.room_id, r.label, r.pos, r.value) for r in jobs.explode_details(spark, d).collect())

    def norm(rows):
        out = []
        for room, label, pos, val in rows:
            try:
                val = json.dumps(json.loads(val)) if val is not None and val[:1] in "[{0123456789-" else val
            except ValueError:
                pass
            out.append((room, label, pos, val))
        return sorted(out, key=str)

    assert norm(got) == norm(expected)


def test_model_failures_become_error_replies(spark):
    from roomscope.operators.replies import extract_listing_fields, parse_model_replies

    # Made-up requests for the test.
    reqs = spark.createDataFrame([("chat", f"f#{i}", 11, f"room {i} call 617-555-01{i:02d}") for i in range(20)],
                                 "source string, post_ref string, n_fields int, request string")

    def flaky(texts):
        if any("room 7" in t for t in texts):
            raise RuntimeError("model timed out")
        return texts.map(lambda t: '{"room_count": "1"}')

    out = extract_listing_fields(reqs, concurrency=2, open_client=lambda: flaky)
    parsed = parse_model_replies(out.selectExpr(
        "cast(substring(post_ref, 3) as bigint) as reply_id", "source", "post_ref",
        "current_timestamp() as requested_at", "reply"))
    rows = parsed.collect()
    assert len(rows) == 20
    assert [r.post_ref for r in rows if not r.ok] == ["f#7"]
    assert all(r.ok and r.room_count == "1" for r in rows if r.post_ref != "f#7")
