"""Group near-duplicate documents by SimHash with Golay-code keys.

A document's fingerprint has 64 bits, each the majority over the hashes of its
word shingles.  Documents whose fingerprints differ in few bits are linked.

To find such pairs without comparing all, a fingerprint is cut into three
segments.  When at most three bits differ, two segments differ in at most one
bit each.  The binary Golay code assigns every segment to its nearest codeword;
a segment that differs in one bit lies within four bits of the same codeword.
So one side of a join uses the nearest codewords of two segments as its key,
the other side all codewords within four bits, and each joined pair is checked
by its true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.graph import connected_components
from roomscope.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# The segments' first bits and widths; each fits a codeword of 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code [23, 12, 7].
GOLAY = 0b101011100011
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned integer.

    Words are what ASCII white space separates, with A to Z in lower case; a
    text with fewer words than a shingle has one shingle, and one without
    words the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles)), np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Each text's fingerprint, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    """The words' remainders by the generator polynomial; zero for codewords."""
    for bit in range(22, 10, -1):
        words = words ^ (((words >> bit) & 1) * (GOLAY << (bit - 11)))
    return words


@cache
def _corrections() -> np.ndarray:
    """The error of at most three bits for each of the 2,048 remainders."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, dtype=np.int64)
    table[_remainders(errors)] = errors
    return table


def golay_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 23-bit word the index of its nearest codeword, and those of all
    codewords within four bits: a row of six, filled up with -1."""
    flips = np.array([0] + [1 << b for b in range(23)])
    near = words[:, None] ^ flips
    indices = (near ^ _corrections()[_remainders(near)]) >> 11
    own = indices[:, 0].copy()
    indices.sort(axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return own, -np.sort(-indices, axis=1)[:, :6]


def _search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per fingerprint three keys of nearest codewords, and the keys by which
    its neighbours' ones are found, filled up with -1."""
    bits = fingerprints.view(np.uint64)
    cut = [golay_keys(((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]
    own, probes = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        own.append((pair << 24) + (cut[i][0] << 12) + cut[j][0])
        left, right = cut[i][1][:, :, None], cut[j][1][:, None, :]
        keys = np.where((left < 0) | (right < 0), -1, (pair << 24) + (left << 12) + right)
        probes.append(keys.reshape(len(bits), -1))
    return np.stack(own, axis=1), np.concatenate(probes, axis=1)


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (``a``, ``b``), a < b, of distinct ``fingerprint`` values that
    differ in at most ``max_distance`` bits; the keys allow up to three."""
    if not 0 <= max_distance <= 3:
        raise ValueError("fingerprints are searched within at most three bits")

    def keyed(batches: Iterator[pd.DataFrame], probe: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch["fingerprint"].to_numpy()[start:start + 4096]
                keys = _search_keys(part)[probe]
                rows, cols = np.nonzero(keys >= 0)
                yield pd.DataFrame({"key": keys[rows, cols].astype(np.int32), "f": part[rows]})

    index = fingerprints.mapInPandas(partial(keyed, probe=False), "key int, f long").withColumnRenamed("f", "a")
    probes = fingerprints.mapInPandas(partial(keyed, probe=True), "key int, f long").withColumnRenamed("f", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return index.join(probes, (index["key"] == probes["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``:
    the smallest id among the documents that a chain of links leads to.

    Null and empty texts have the fingerprint zero and are linked like others.
    Rows without an id have a component only through a row that has one.
    Repeated rows stay; other columns are ignored.
    """
    rows = reliable_checkpoint(docs.select("doc_id", simhash_column(F.col("text"), shingle_words).alias("fingerprint")))
    # Copies share a fingerprint, so each group of copies is searched once.
    distinct = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = near_fingerprints(distinct.select("fingerprint"), max_distance)
    groups = connected_components(links)
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    first = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(first, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, fingerprints in hexadecimal."""
    groups = simhash_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.
    Rows that repeat an id are one document; rows without an id stay."""
    ids = simhash_groups(docs).groupBy("doc_id").agg(F.min("component_id").alias("kept"))
    return docs.join(ids.where("kept < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
