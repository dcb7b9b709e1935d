"""The chat chain against a plain-Python reading of the same exports."""

import os
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from roomscope import jobs
from roomscope.operators import chat

AS_OF = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)
HEADER = re.compile(
    r"^\[([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}), ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\s+(AM|PM)\]"
    r"\s+~\u202f?(.+?):\s+(.*)$", re.S)
BLOCKED = re.compile(r"(?<!\w)(you removed|plagiarism|assignment|assignments)(?!\w)", re.I)
PHONE = re.compile(r"[0-9][-0-9\s()]{7,}[0-9]")


def python_messages(exports):
    out = []
    for file, body in exports:
        if not file.lower().endswith(".txt") or not body.strip():
            continue
        text = re.sub(r"(\r\n|\n|\r)$", "", body)
        lines = re.split(r"\r\n|\n|\r", text)
        msg_no = 0
        cur = None
        for i, line in enumerate(lines, start=1):
            m = HEADER.match(line)
            if m:
                if cur is not None:
                    out.append(cur)
                msg_no += 1
                mo, d, yy, h, mi, s, ampm, speaker, first = m.groups()
                h, mi, s = int(h), int(mi), int(s)
                ts = None
                if 1 <= h <= 12 and mi < 60 and s < 60:
                    try:
                        ts = datetime(2000 + int(yy), int(mo), int(d), h % 12 + (12 if ampm == "PM" else 0),
                                      mi, s, tzinfo=timezone.utc)
                    except ValueError:
                        ts = None
                cur = [file, msg_no, i, ts, speaker.strip(), [first.strip()]]
            elif cur is not None and line.strip():
                cur[5].append(line.strip())
        if cur is not None:
            out.append(cur)
    return [(f, n, ln, ts, sp, " ".join(parts)) for f, n, ln, ts, sp, parts in out if ts is not None]


def python_chain(exports):
    parsed = python_messages(exports)
    cutoff = AS_OF - timedelta(days=2)
    stale = {}
    for f, n, ln, ts, sp, msg in parsed:
        if ts < cutoff:
            stale[f] = max(stale.get(f, 0), n)
    recent = [r for r in parsed if r[1] > stale.get(r[0], 0)]
    allowed = [r for r in recent if not BLOCKED.search(r[5])]
    best = {}
    for r in allowed:
        key = (-r[3].timestamp(), r[0], r[1])
        if r[5] not in best or key < best[r[5]][0]:
            best[r[5]] = (key, r)
    latest = [v[1] for v in best.values()]
    posts = [r for r in latest if PHONE.search(r[5])]
    return {"parsed": parsed, "recent": recent, "allowed": allowed, "latest": latest, "posts": posts}


def spark_rows(df):
    return sorted((r.file, r.msg_no, r.line_no, r.ts.replace(tzinfo=timezone.utc) if r.ts.tzinfo is None
                   else r.ts.astimezone(timezone.utc), r.speaker, r.message) for r in df.collect())


@pytest.fixture(scope="module")
def expected(tables):
    t = pq.read_table(os.path.join(tables, "chat_exports.parquet")).to_pydict()
    return python_chain(list(zip(t["file"], t["body"])))


@pytest.mark.parametrize("stage", ["parsed", "recent", "allowed", "latest", "posts"])
def test_chain_matches_python(spark, tables, expected, stage):
    got = chat.chat_messages_pipeline(spark.read.parquet(os.path.join(tables, "chat_exports.parquet")))[stage]
    assert spark_rows(got.select(*chat.MESSAGE_COLUMNS)) == sorted(expected[stage])


def test_batch_stats(spark, tables, expected):
    row = jobs.chat_batch_stats(spark, tables).first()
    assert row.n_before == len(expected["allowed"])
    assert row.n_after == len(expected["latest"])


# Made-up export text for the test: a notice line, a header without the
# tilde, CRLF endings, an impossible date, U+202F spaces and a stale message.
RENDERED = (
    "Messages are end-to-end encrypted.\r\n"
    "[1/29/24, 9:00:00\u202fAM] ~\u202fAnn B.: Room in Boston\r\n"
    "   with laundry  \r\n"
    "\r\n"
    "[1/29/24, 9:05:00 AM] Bob: no tilde, glued on\r\n"
    "[2/30/24, 9:10:00 AM] ~ Cy: impossible date\r\n"
    "[1/27/24, 1:00:00 PM] ~ Di: stale one\r\n"
    "[1/29/24, 12:00:00 PM] ~ Ed: call 617-555-0101\r\n"
)


def test_rendered_export_parses_back(spark):
    df = spark.createDataFrame([("g/export.TXT", None, RENDERED), ("g/notes.md", None, RENDERED),
                                ("g/blank.txt", None, "  \n ")],
                               "file string, exported_at timestamp, body string")
    lines = chat.split_chat_lines(df)
    assert lines.where("file = 'g/export.TXT'").count() == 8
    assert lines.where("file != 'g/export.TXT'").count() == 0
    msgs = sorted(chat.parse_chat_messages(df).collect(), key=lambda r: r.msg_no)
    assert [(m.msg_no, m.line_no, m.speaker) for m in msgs] == [(1, 2, "Ann B."), (3, 7, "Di"), (4, 8, "Ed")]
    assert msgs[0].message == "Room in Boston with laundry [1/29/24, 9:05:00 AM] Bob: no tilde, glued on"
    recent = chat.recent_chat_messages(chat.parse_chat_messages(df)).collect()
    assert [m.msg_no for m in recent] == [4]


def test_chain_does_not_depend_on_partitioning(spark, tables):
    exports = spark.read.parquet(os.path.join(tables, "chat_exports.parquet"))
    a = chat.chat_messages_pipeline(exports.repartition(1))["posts"]
    b = chat.chat_messages_pipeline(exports.repartition(7, "file"))["posts"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lines_match_python(spark, tables):
    t = pq.read_table(os.path.join(tables, "chat_exports.parquet")).to_pydict()
    want = []
    for file, body in zip(t["file"], t["body"]):
        if not file.lower().endswith(".txt") or not body.strip():
            continue
        text = re.sub(r"(\r\n|\n|\r)$", "", body)
        want += [(file, i, line) for i, line in enumerate(re.split(r"\r\n|\n|\r", text), start=1)]
    got = [tuple(r) for r in jobs.split_chat_lines(spark, tables).collect()]
    assert sorted(got) == sorted(want)


def test_trailing_blank_lines_are_kept(spark):
    bodies = {"a\n\n": ["a", ""], "a\n": ["a"], "a\r\n\r\n\n": ["a", "", ""], "a": ["a"], "\na\r": ["", "a"]}
    rows = [(f"{n}.txt", None, body) for n, body in enumerate(bodies)]
    exports = spark.createDataFrame(rows, "file string, exported_at timestamp, body string")
    lines = chat.split_chat_lines(exports).collect()
    for n, expected in enumerate(bodies.values()):
        own = sorted((r for r in lines if r["file"] == f"{n}.txt"), key=lambda r: r["line_no"])
        assert [r["line"] for r in own] == expected
