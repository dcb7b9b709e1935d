"""Remove long passages that stand more than once in a corpus.

A passage is any run of 400 bytes; all bytes of all such runs that start at two
or more places are removed.  A suffix array over every byte would be many times
as large as the corpus, so it is kept sparse.  Each window of 400 bytes has an
anchor, its 32 bytes with the lowest hash.  Equal windows have equal anchors, so
only suffixes that start at anchors are needed, about one in 180.

Windows in a row with one anchor form a stretch.  Equal stretches are counted;
different stretches with the same anchor bytes are brought together, and their
suffixes are sorted to find how far they agree to the right of the anchor and
to the left of it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomscope.llm.arrow_rows import grouped_rows
from roomscope.llm.suffixes import common_prefix, sort_suffixes
from roomscope.session import reliable_checkpoint

PASSAGE_BYTES = 400
ANCHOR_BYTES = 32
# Bytes whose windows are hashed at once, in arrays of about twenty times as many
# bytes in all; longer texts are cut, with overlap.
BYTES_AT_ONCE = 1 << 17
# Texts from which passages are cut at once.
TEXTS_AT_ONCE = 512
# Stretches of one anchor that are sorted together; more are met in pairs of blocks.
STRETCHES_AT_ONCE = 5000

_BASE = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Windows:
    """Finds the stretches of many texts at once."""

    def __init__(self) -> None:
        size = BYTES_AT_ONCE + 2 * PASSAGE_BYTES
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
        self.inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)])

    def stretches(self, pieces: list[bytes]) -> tuple[np.ndarray, ...]:
        """Per stretch: its piece, first byte, number of windows, distance to
        the anchor, and the hashes of the anchor and of all its bytes."""
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:n], out=sums[1:])
        width = PASSAGE_BYTES - ANCHOR_BYTES + 1
        anchors = _mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * self.inverse[:n - ANCHOR_BYTES + 1])
        # The lowest hash in each window, the first of equal ones: the low bits hold its place.
        keyed = (anchors & ~np.uint64((1 << 20) - 1)) | np.arange(len(anchors), dtype=np.uint64)
        padded = np.full(-(-len(keyed) // width) * width, ~np.uint64(0))
        padded[:len(keyed)] = keyed
        table = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        n_windows = n - PASSAGE_BYTES + 1
        anchor_at = (np.minimum(behind[:n_windows], ahead[width - 1:width - 1 + n_windows]) & np.uint64((1 << 20) - 1)).astype(np.int64)
        ends = np.cumsum(lengths)
        piece = np.repeat(np.arange(len(pieces)), lengths)[:n_windows]
        inside = np.arange(n_windows) + PASSAGE_BYTES <= ends[piece]
        new = np.r_[True, (anchor_at[1:] != anchor_at[:-1]) | (piece[1:] != piece[:-1])] & inside
        last = np.r_[(anchor_at[1:] != anchor_at[:-1]) | (piece[1:] != piece[:-1]) | ~inside[1:], True] & inside
        first, final = np.flatnonzero(new), np.flatnonzero(last)
        whole = _mixed((sums[final + PASSAGE_BYTES] - sums[first]) * self.inverse[first] + (final - first).astype(np.uint64))
        return (piece[first], first - (ends - lengths)[piece[first]], final - first + 1, anchor_at[first] - first,
                anchors[anchor_at[first]].view(np.int64), whole.view(np.int64))


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows = _Windows()

    def found(rows: list[int], starts: list[int], pieces: list[bytes]) -> pa.RecordBatch:
        piece, at, n, to_anchor, anchor, whole = windows.stretches(pieces)
        return pa.RecordBatch.from_pydict({
            "row": np.array(rows)[piece], "at": np.array(starts)[piece] + at, "n": n.astype(np.int32),
            "to_anchor": to_anchor.astype(np.int32), "anchor": anchor, "whole": whole})

    for batch in batches:
        rows, starts, pieces, size = [], [], [], 0
        # Texts leave their batch one by one, for all of them as Python's strings take much memory.
        for row, text in zip(batch["row"].to_pylist(), batch["text"]):
            data = text.as_buffer().to_pybytes()
            for start in range(0, len(data) - PASSAGE_BYTES + 1, BYTES_AT_ONCE):
                piece = data[start:start + BYTES_AT_ONCE + PASSAGE_BYTES - 1]
                if size + len(piece) > BYTES_AT_ONCE + PASSAGE_BYTES and pieces:
                    yield found(rows, starts, pieces)
                    rows, starts, pieces, size = [], [], [], 0
                rows.append(row), starts.append(start), pieces.append(piece)
                size += len(piece)
        if pieces:
            yield found(rows, starts, pieces)


def repeated_parts(stretches: list[tuple[int, bytes]]) -> list[tuple[int, int] | None]:
    """For stretches around one anchor, each given as its distance to the anchor
    and its bytes, the part that passages shared with another one cover.

    Suffixes from the anchor are joined in descending order of their common
    prefix.  When two groups meet, they agree that far to the right, and the
    neighbours in the order of what lies to the left agree most there.
    """
    rights = [data[to:] for to, data in stretches]
    lefts = [data[:to][::-1] for to, data in stretches]
    order, shared = sort_suffixes(rights, ANCHOR_BYTES)
    by_left = sort_suffixes(lefts)[0]
    place = {i: n for n, i in enumerate(by_left)}
    group_of = list(range(len(order)))
    groups = [[place[i]] for i in order]
    left, right = [-1] * len(stretches), [-1] * len(stretches)

    def group(k: int) -> int:
        while group_of[k] != k:
            group_of[k] = group_of[group_of[k]]
            k = group_of[k]
        return k

    for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
        a, b = group(k), group(k + 1)
        if len(groups[a]) > len(groups[b]):
            a, b = b, a
        for rank in groups[a]:
            at = bisect_left(groups[b], rank)
            for near in groups[b][max(0, at - 1):at + 1]:
                i, j = by_left[rank], by_left[near]
                to_left = common_prefix(lefts[i], lefts[j])
                if to_left + shared[k] >= PASSAGE_BYTES:
                    for x in (i, j):
                        left[x], right[x] = max(left[x], to_left), max(right[x], shared[k])
            groups[b].insert(at, rank)
        group_of[a], groups[a] = b, []
    return [(to - n, to + m) if n >= 0 else None for (to, _), n, m in zip(stretches, left, right)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"row": pa.int64(), "at": pa.int64(), "start": pa.int64(), "end": pa.int64()})
    out: list[dict] = []
    for _, rows in grouped_rows(batches, 2):
        members = list(rows)
        for (_, _, row, at, *_), part in zip(members, repeated_parts([(m[4], m[5]) for m in members])):
            if part:
                out.append({"row": row, "at": at, "start": at + part[0], "end": at + part[1]})
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def _repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (``row``, ``start``, ``end``) that repeated passages cover."""
    found = reliable_checkpoint(texts.select("row", "text").mapInArrow(
        _find_stretches, "row long, at long, n int, to_anchor int, anchor long, whole long"))
    same = ["anchor", "whole"]
    distinct = found.groupBy(*same).agg(
        F.count("*").alias("times"), F.min(F.struct("row", "at", "n", "to_anchor")).alias("first"))
    anchor = Window.partitionBy("anchor")
    distinct = reliable_checkpoint(distinct.select(
        *same, "times", "first.*", F.count("*").over(anchor).alias("variants"), F.min("times").over(anchor).alias("fewest"),
    ).where("times > 1 or variants > 1"))
    length = F.col("n") - 1 + PASSAGE_BYTES
    # A stretch that stands elsewhere as a whole is covered as a whole.
    copied = found.join(distinct.where("times > 1").select(*same), same).select(
        "row", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    # Others are compared with all different stretches around the same anchor.
    blocks = F.ceil(F.col("variants") / STRETCHES_AT_ONCE)
    own = F.pmod(F.xxhash64("whole"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: F.least(own, b) * blocks + F.greatest(own, b))
    members = distinct.where("variants > 1 and fewest = 1").select(
        "anchor", F.explode(pairs).alias("pair"), "row", "at", "to_anchor", length.alias("length"))
    data = F.substring(F.col("text").cast("binary"), F.col("at").cast("int") + 1, F.col("length"))
    # The id comes along so that this join and the last one shuffle the same rows, which Spark does once.
    sliced = texts.join(members, "row").select("anchor", "pair", "row", "at", "to_anchor", data.alias("data"), "doc_id")
    compared = (sliced.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
                .mapInArrow(_compare, "row long, at long, start long, end long"))
    return copied.union(compared.select("row", "start", "end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and the spans ``found`` in them to what is removed and what is kept."""
    span = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for part in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
        sizes, spans, kept = [], [], []
        for text, found in zip(part["text"], part["found"].to_pylist()):
            data, merged = text.as_buffer().to_pybytes(), []
            for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            borders = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
            sizes.append(len(data)), spans.append(merged)
            kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
        yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                                          "spans": pa.array(spans, pa.list_(span)), "kept": pa.array(kept, pa.binary())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, its ``n_bytes``, the removed ``spans`` (start and
    end in bytes, merged and in order) and the ``kept`` bytes.

    Texts are judged as UTF-8 and as given, not as they are after removals; a
    passage may overlap its own repetition, and passages never cross documents.
    What is kept may begin or end inside a character.  Null texts are empty.
    Rows that repeat another one count as its copies.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = _repeated_spans(rows).groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("found"))

    columns = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n_bytes long, spans array<struct<start:long,end:long>>, kept binary")])
    return rows.join(spans, "row", "left").select("doc_id", "text", "found").mapInArrow(_cut, columns)


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What removing repeated passages takes from every stored document, and the
    ``text`` that stays, where characters cut in half become replacement marks."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
