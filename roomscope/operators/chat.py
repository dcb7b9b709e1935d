"""Group-chat exports to timestamped, filtered, deduplicated messages.

The chain is: split every export into numbered lines, assemble header lines
and their continuation lines into messages, keep the recent tail of each
file, drop blocked messages, keep the latest copy of each text and finally
keep messages that carry a phone-like contact.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions.cleaning import blocked_terms_pattern, has_phone_like, strip_ws
from roomscope.operators.common import first_per_key, spread

# A message header: [M/D/YY, h:mm:ss AM] ~ Name: text.  White space includes
# U+202F, which exports put before AM/PM and after the tilde.
HEADER = (
    r"(?sU)^\[([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}),\s+([0-9]{1,2}):([0-9]{2}):([0-9]{2})\s+(AM|PM)\]"
    r"\s+~\x{202F}?(.+?):\s+(.*)$"
)

MESSAGE_COLUMNS = ["file", "msg_no", "line_no", "ts", "speaker", "message"]


def chat_files(exports: DataFrame) -> DataFrame:
    """Exports that are chat text: a ``.txt`` name in any case and a non-blank body."""
    return spread(exports.where(F.lower("file").endswith(".txt") & F.col("body").rlike(r"(?U)\S")))


def _lines() -> Column:
    """The body as an array of lines: CRLF, LF and a lone CR each end a line,
    and a final line break does not start an extra line."""
    body = F.regexp_replace(F.col("body"), r"(\r\n|\n|\r)\z", "")
    return F.split(body, r"\r\n|\n|\r", -1)


def split_chat_lines(exports: DataFrame) -> DataFrame:
    """One row per line of every ``.txt`` export (suffix in any case).

    Blank and white-space-only bodies give no rows.  Lines keep their text
    exactly.
    """
    return (
        chat_files(exports)
        .select("file", F.posexplode(_lines()).alias("pos", "line"))
        .select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def parse_chat_messages(exports: DataFrame) -> DataFrame:
    """Assemble each export's lines into messages.

    A header starts a message; later non-blank lines up to the next header
    are stripped and appended with one space.  Lines before a file's first
    header are dropped.  ``msg_no`` counts headers from 1 per file and
    ``line_no`` is the header's line.  The header time is read as UTC with
    year 2000+YY; a header with an impossible date or time still numbers a
    message, but that message is dropped.

    The work stays inside each export's row: the header positions are found
    in the line array, and each message takes the slice of lines up to the
    next header.  So there is no shuffle by file, and a very large export
    costs what its own size costs.
    """
    files = chat_files(exports).select("file", _lines().alias("lines"))
    with_heads = files.select(
        "file", "lines",
        F.filter(F.sequence(F.lit(1), F.size("lines")),
                 lambda i: F.element_at(F.col("lines"), i).rlike(HEADER)).alias("heads"),
    )
    n = F.size("lines")
    msgs = with_heads.select(
        "file",
        F.inline(F.transform("heads", lambda p, k: F.struct(
            (k + 1).alias("msg_no"),
            p.alias("line_no"),
            F.element_at(F.col("lines"), p).alias("header"),
            F.slice(F.col("lines"), p + 1,
                    F.coalesce(F.try_element_at(F.col("heads"), k + 2), n + 1) - p - 1).alias("rest"),
        ))),
    )

    return _with_header_fields(msgs)


def _with_header_fields(messages: DataFrame) -> DataFrame:
    """Time, speaker and full text of messages given by their ``header`` line and
    the ``rest``, an array of texts; those with an impossible time are dropped."""
    def g(i: int) -> Column:
        return F.regexp_extract("header", HEADER, i)

    hour = g(4).cast("int")
    minute = g(5).cast("int")
    sec = g(6).cast("int")
    hour24 = F.pmod(hour, F.lit(12)) + F.when(g(7) == "PM", 12).otherwise(0)
    ts = F.when(
        (hour >= 1) & (hour <= 12) & (minute < 60) & (sec < 60),
        F.try_make_timestamp(
            F.lit(2000) + g(3).cast("int"), g(1).cast("int"), g(2).cast("int"),
            hour24, minute, sec.cast("decimal(8,6)"), F.lit("UTC"),
        ),
    )
    rest = F.filter(F.transform("rest", lambda x: strip_ws(x)), lambda x: x != "")
    message = F.array_join(F.concat(F.array(strip_ws(g(9))), rest), " ")
    return (
        messages.select(
            "file", F.col("msg_no").cast("int").alias("msg_no"), F.col("line_no").cast("int").alias("line_no"),
            ts.alias("ts"), strip_ws(g(8)).alias("speaker"), message.alias("message"),
        )
        .where(F.col("ts").isNotNull())
    )


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines in their order to pieces of messages.

    A piece ends before the next header or at the end of its segment.  ``number``
    counts the segment's headers; a piece before the first one has number 0 and
    goes on with a message of an earlier segment.
    """
    columns = ["file", "segment", "number", "line_no", "n_lines", "header", "rest"]
    piece: list | None = None
    texts: list[str] = []
    for batch in batches:
        done = []
        for file, segment, is_header, text in zip(batch["file"], batch["segment"], batch["is_header"], batch["text"]):
            new_segment = piece is None or piece[0] != file or piece[1] != segment
            if new_segment or is_header:
                if piece is not None:
                    done.append([*piece, " ".join(texts)])
                number, line_no = (0, 1) if new_segment else (piece[2], piece[3] + piece[4])
                piece = [file, segment, number + is_header, line_no, 1, text if is_header else None]
                texts = [] if is_header or not text else [text]
            else:
                piece[4] += 1
                if text:
                    texts.append(text)
        yield pd.DataFrame(done, columns=columns)
    if piece is not None:
        yield pd.DataFrame([[*piece, " ".join(texts)]], columns=columns)


def parse_chat_lines(lines: DataFrame) -> DataFrame:
    """The messages of :func:`parse_chat_messages`, from exports of any size.

    ``lines`` is a scan with ``file``, ``segment`` and ``line``: a segment is
    the share of a file that one task reads, in order, and segments are sorted
    by their number.  Each task assembles the messages of its segments.  A row
    per segment then tells how many lines and headers lie before it and which
    text the next segments add to its last message.  The lines themselves are
    never shuffled, but they are read twice.
    """
    is_header = F.col("line").rlike(HEADER)
    pieces = lines.select(
        "file", "segment", is_header.alias("is_header"),
        F.when(is_header, F.col("line")).otherwise(strip_ws(F.col("line"))).alias("text"),
    ).mapInPandas(_pieces, "file string, segment long, number long, line_no long, n_lines long, header string, rest string")

    earlier = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = pieces.groupBy("file", "segment").agg(
        F.sum("n_lines").alias("n_lines"), F.max("number").alias("n_headers"),
        F.max(F.when(F.col("number") == 0, F.col("rest"))).alias("lead"),
    ).select(
        "file", "segment", "n_headers", "lead",
        F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("n_headers").over(earlier), F.lit(0)).alias("headers_before"),
        (F.coalesce(F.sum("n_headers").over(earlier), F.lit(0)) + F.col("n_headers")).alias("last_no"),
    )
    # What stands before a segment's first header belongs to the message open there.
    added = segments.where(F.col("lead") != "").groupBy("file", F.col("headers_before").alias("last_no")).agg(
        F.array_sort(F.collect_list(F.struct("segment", "lead")))["lead"].alias("added"))
    borders = segments.where(F.col("n_headers") > 0).join(added, ["file", "last_no"], "left").drop("lead", "last_no")
    is_last = F.col("number") == F.col("n_headers")
    nothing = F.array().cast("array<string>")
    return _with_header_fields(pieces.where(F.col("number") > 0).join(borders, ["file", "segment"]).select(
        "file", (F.col("headers_before") + F.col("number")).alias("msg_no"),
        (F.col("lines_before") + F.col("line_no")).alias("line_no"), "header",
        F.concat(F.array("rest"), F.when(is_last, F.coalesce("added", nothing)).otherwise(nothing)).alias("rest")))


def recent_chat_messages(messages: DataFrame, as_of: datetime = C.AS_OF,
                         days: int = C.CHAT_LOOKBACK_DAYS) -> DataFrame:
    """Per file, the messages after the last one older than ``as_of - days``.

    A message exactly at the cutoff stays, and a recent message above a stale
    one is dropped, because the scan stops at the first stale message from
    the bottom.  Run this before any content filter.  The last stale message
    per file is an aggregate (combined map-side) joined back on the file.
    """
    cutoff = F.lit(as_of - timedelta(days=days))
    stale = messages.where(F.col("ts") < cutoff).groupBy("file").agg(F.max("msg_no").alias("_last_stale"))
    return (
        messages.join(stale, "file", "left")
        .where(F.col("msg_no") > F.coalesce(F.col("_last_stale"), F.lit(0)))
        .select(*MESSAGE_COLUMNS)
    )


def drop_blocked_messages(messages: DataFrame, terms: list[str] = C.BLOCKED_TERMS) -> DataFrame:
    """Drop messages that contain a blocked term as a whole word, in any case."""
    return messages.where(~F.col("message").rlike(blocked_terms_pattern(terms)))


def latest_copy_per_message(messages: DataFrame) -> DataFrame:
    """Keep one copy of each exact text: the latest, ties by file then msg_no.

    An aggregate rather than a window, so a text reposted very often is
    combined map-side instead of landing whole in one task.
    """
    order = [-F.unix_micros("ts"), F.col("file"), F.col("msg_no")]
    return first_per_key(messages, ["message"], order).select(*MESSAGE_COLUMNS)


def chat_posts_with_contact(messages: DataFrame) -> DataFrame:
    """Messages containing a phone-like run, with ``post_ref`` = ``file#line_no``."""
    return messages.where(has_phone_like("message")).withColumn(
        "post_ref", F.concat_ws("#", F.col("file"), F.col("line_no").cast("string"))
    )


def chat_messages_pipeline(exports: DataFrame, as_of: datetime = C.AS_OF, keep=None,
                           kept: tuple[str, ...] = ("allowed",)) -> dict[str, DataFrame]:
    """Every stage of the chat chain, keyed by stage name.

    ``keep`` (for example ``DataFrame.checkpoint``) is applied to the stages
    named in ``kept``; by default to the messages that pass the blocked-term
    filter, which later stages and the batch statistics all read.
    """
    return message_stages(split_chat_lines(exports), parse_chat_messages(exports), as_of, keep, kept)


def message_stages(lines: DataFrame, parsed: DataFrame, as_of: datetime = C.AS_OF, keep=None,
                   kept: tuple[str, ...] = ("allowed",)) -> dict[str, DataFrame]:
    """The stages of :func:`chat_messages_pipeline` from parsed messages on."""
    def stage(name: str, df: DataFrame) -> DataFrame:
        return keep(df) if keep and name in kept else df

    parsed = stage("parsed", parsed)
    recent = stage("recent", recent_chat_messages(parsed, as_of))
    allowed = stage("allowed", drop_blocked_messages(recent))
    latest = stage("latest", latest_copy_per_message(allowed))
    posts = stage("posts", chat_posts_with_contact(latest))
    return {"lines": lines, "parsed": parsed, "recent": recent, "allowed": allowed,
            "latest": latest, "posts": posts}


def chat_batch_stats(allowed: DataFrame, latest: DataFrame) -> DataFrame:
    """Batch sizes before and after de-duplication and the time range after it.

    One aggregate over a union, so both counts come from a single job.
    """
    tagged = allowed.select(F.lit(1).alias("b"), F.lit(0).alias("a"), F.lit(None).cast("timestamp").alias("ts")) \
        .unionByName(latest.select(F.lit(0).alias("b"), F.lit(1).alias("a"), "ts"))
    return tagged.agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_after"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


# The same results as plain SQL (DuckDB, tables as views), checked by the tests.
_WS_SQL = r"[\s\x{202F}\x{00A0}]"
SPLIT_CHAT_LINES_SQL = r"""
WITH f AS (
    SELECT file, string_split_regex(regexp_replace(body, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS l
    FROM chat_exports
    WHERE lower(file) LIKE '%.txt' AND regexp_matches(body, '[^\s\x{202F}\x{00A0}]')
)
SELECT file, CAST(generate_subscripts(l, 1) AS INTEGER) AS line_no, unnest(l) AS line FROM f
"""
_HEADER_SQL = r"^\[([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}),\s+([0-9]{1,2}):([0-9]{2}):([0-9]{2})" + _WS_SQL + r"+(AM|PM)\]" + _WS_SQL + r"+~\x{202F}?(.+?):" + _WS_SQL + r"+(.*)$"
_STRIP_SQL = r"regexp_replace({0}, '^[\s\x{{202F}}\x{{00A0}}]+|[\s\x{{202F}}\x{{00A0}}]+$', '', 'g')"
PARSE_CHAT_MESSAGES_SQL = f"""
WITH lines AS ({SPLIT_CHAT_LINES_SQL}),
h AS (
    SELECT *, regexp_matches(line, '{_HEADER_SQL}', 's') AS is_header,
           sum(CASE WHEN regexp_matches(line, '{_HEADER_SQL}', 's') THEN 1 ELSE 0 END)
               OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS msg_no
    FROM lines
),
g AS (
    SELECT file, msg_no,
           max(CASE WHEN is_header THEN line_no END) AS line_no,
           max(CASE WHEN is_header THEN line END) AS header,
           string_agg(CASE WHEN NOT is_header AND {_STRIP_SQL.format('line')} <> '' THEN {_STRIP_SQL.format('line')} END, ' ' ORDER BY line_no) AS rest
    FROM h WHERE msg_no > 0 GROUP BY file, msg_no
),
p AS (
    SELECT file, msg_no, line_no, rest,
           CAST(regexp_extract(header, '{_HEADER_SQL}', 1, 's') AS INTEGER) AS mo,
           CAST(regexp_extract(header, '{_HEADER_SQL}', 2, 's') AS INTEGER) AS dd,
           CAST(regexp_extract(header, '{_HEADER_SQL}', 3, 's') AS INTEGER) AS yy,
           CAST(regexp_extract(header, '{_HEADER_SQL}', 4, 's') AS INTEGER) AS hh,
           CAST(regexp_extract(header, '{_HEADER_SQL}', 5, 's') AS INTEGER) AS mi,
           CAST(regexp_extract(header, '{_HEADER_SQL}', 6, 's') AS INTEGER) AS ss,
           regexp_extract(header, '{_HEADER_SQL}', 7, 's') AS ampm,
           regexp_extract(header, '{_HEADER_SQL}', 8, 's') AS speaker,
           regexp_extract(header, '{_HEADER_SQL}', 9, 's') AS first
    FROM g
)
SELECT file, CAST(msg_no AS INTEGER) AS msg_no, CAST(line_no AS INTEGER) AS line_no,
       CAST(try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', 2000 + yy, mo, dd, hh % 12 + CASE WHEN ampm = 'PM' THEN 12 ELSE 0 END, mi, ss), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
       {_STRIP_SQL.format('speaker')} AS speaker,
       CASE WHEN rest IS NULL THEN {_STRIP_SQL.format('first')} ELSE {_STRIP_SQL.format('first')} || ' ' || rest END AS message
FROM p
WHERE hh BETWEEN 1 AND 12 AND mi < 60 AND ss < 60
  AND try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', 2000 + yy, mo, dd, hh % 12 + CASE WHEN ampm = 'PM' THEN 12 ELSE 0 END, mi, ss), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
RECENT_CHAT_MESSAGES_SQL = f"""
WITH m AS ({PARSE_CHAT_MESSAGES_SQL}),
s AS (SELECT file, max(msg_no) AS last_stale FROM m WHERE ts < TIMESTAMP '2024-01-28 12:00:00' GROUP BY file)
SELECT m.* FROM m LEFT JOIN s USING (file) WHERE m.msg_no > coalesce(s.last_stale, 0)
"""
_BLOCKED_SQL = r"(?i)(^|[^\pL\pN_])(you removed|plagiarism|assignment|assignments)([^\pL\pN_]|$)"
DROP_BLOCKED_MESSAGES_SQL = f"""
SELECT * FROM ({RECENT_CHAT_MESSAGES_SQL}) WHERE NOT regexp_matches(message, '{_BLOCKED_SQL}', 's')
"""
LATEST_COPY_PER_MESSAGE_SQL = f"""
SELECT file, msg_no, line_no, ts, speaker, message FROM (
    SELECT *, row_number() OVER (PARTITION BY message ORDER BY ts DESC, file, msg_no) AS r FROM ({DROP_BLOCKED_MESSAGES_SQL})
) WHERE r = 1
"""
CHAT_POSTS_WITH_CONTACT_SQL = f"""
SELECT *, file || '#' || CAST(line_no AS VARCHAR) AS post_ref FROM ({LATEST_COPY_PER_MESSAGE_SQL})
WHERE regexp_matches(message, '[0-9][-0-9\\s\\x{{202F}}\\x{{00A0}}()]{{7,}}[0-9]')
"""
CHAT_BATCH_STATS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({DROP_BLOCKED_MESSAGES_SQL})) AS n_before,
       (SELECT CAST(count(*) AS BIGINT) FROM ({LATEST_COPY_PER_MESSAGE_SQL})) AS n_after,
       (SELECT min(ts) FROM ({LATEST_COPY_PER_MESSAGE_SQL})) AS first_ts,
       (SELECT max(ts) FROM ({LATEST_COPY_PER_MESSAGE_SQL})) AS last_ts
"""
