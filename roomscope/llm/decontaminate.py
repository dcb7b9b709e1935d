"""Find benchmark items in training documents.

The items form an inverted index with BM25 weights.  Every passage of every
document is a query; block-max WAND skips postings whose best possible score
stays under the threshold, so nearly all passages end at once, and yet every
item above the threshold is found.  A found item counts when enough of its
question and of its answer stands in the passage word by word, be it in runs of
words or in one stretch with a few words changed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
# Share of an item's score against itself from which a passage is checked.
MIN_SCORE = 0.7
# Word runs compared, and the share of them that must be found.
RUN_WORDS = 5
MIN_OVERLAP = 0.8
# Items whose postings share one upper bound per term.
BLOCK = 8
# Items in one index, which every task holds; more items form more indexes.
ITEMS_PER_INDEX = 2_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's parts: the answer is its last line, or its last sentence."""
    parts = text.strip().rsplit("\n", 1)
    if len(parts) < 2:
        parts = re.split(r"(?<=[.!?:])\s+(?=[^.!?:]*[.!?:]*$)", text.strip(), maxsplit=1)
    return (parts[0], parts[1]) if len(parts) == 2 else (text, text)


def _runs(words: list[str]) -> set[tuple[str, ...]]:
    n = min(RUN_WORDS, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def stretch_overlap(part: list[str], passage: list[str]) -> float:
    """The share of a part's words that stay in the passage's nearest stretch,
    where each changed, missing or added word costs one."""
    edits = [0] * (len(passage) + 1)
    for n, word in enumerate(part, 1):
        row = [n]
        for at, other in enumerate(passage):
            row.append(min(edits[at] + (word != other), edits[at + 1] + 1, row[at] + 1))
        edits = row
    return (len(part) - min(edits)) / len(part)


class ItemIndex:
    """BM25 index of items, scaled so that an item scores 1 against itself.

    If these are some of more items, ``frequency`` tells how many of all items
    hold each of their terms, ``n_items`` their number and ``mean`` their length.
    """

    def __init__(self, items: list[tuple[int | None, str]], frequency: dict[str, int] | None = None,
                 n_items: int | None = None, mean: float | None = None) -> None:
        # Items of one length lie together, for short ones have higher bounds.
        self.items = sorted(((i, words_of(text), text) for i, text in items if words_of(text)), key=lambda i: len(i[1]))
        counts = [Counter(words) for _, words, _ in self.items]
        frequency = frequency or Counter(term for c in counts for term in c)
        n_items = n_items or len(counts)
        mean = mean or sum(len(w) for _, w, _ in self.items) / max(1, len(self.items))
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for n, c in enumerate(counts):
            length = K1 * (1 - B + B * c.total() / mean)
            scores = {t: math.log(1 + (n_items - frequency[t] + 0.5) / (frequency[t] + 0.5)) * k * (K1 + 1) / (k + length)
                      for t, k in c.items()}
            whole = math.fsum(scores.values())
            for term, score in scores.items():
                postings[term].append((n, score / whole))
        self.terms = {term: n for n, term in enumerate(postings)}
        self.blocks: list[dict[int, list[tuple[int, float]]]] = [defaultdict(list) for _ in range(0, len(counts), BLOCK)]
        self.block_max = np.zeros((len(postings), len(self.blocks)), dtype=np.float32)
        for term, n in self.terms.items():
            for item, score in postings[term]:
                self.blocks[item // BLOCK][n].append((item, score))
                self.block_max[n, item // BLOCK] = max(self.block_max[n, item // BLOCK], score)
        # A passage is twice as long as the longest item and starts every item's
        # length, so each occurrence lies wholly in one.
        self.stride = max((len(w) for _, w, _ in self.items), default=1)
        self.part_words = [[words_of(p) for p in question_and_answer(text)] for _, _, text in self.items]
        self.parts = [[_runs(words) for words in parts] for parts in self.part_words]

    def search(self, terms: list[int], threshold: float = MIN_SCORE) -> Iterator[tuple[int, float]]:
        """All items that score at least ``threshold``, by block-max WAND: a
        block is opened only if its terms' best scores together reach it."""
        bounds = self.block_max[terms].sum(axis=0)
        for block in np.flatnonzero(bounds >= threshold - 1e-4).tolist():
            held = self.blocks[block]
            yield from self._search_block([(held[t], float(self.block_max[t, block])) for t in terms if t in held], threshold)

    @staticmethod
    def _search_block(postings: list[tuple[list[tuple[int, float]], float]], threshold: float) -> Iterator[tuple[int, float]]:
        """WAND over one block: lists are kept in order of their current item,
        and items before the pivot can't reach the threshold."""
        cursors = [[items[0][0], 0, items, bound] for items, bound in postings]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            total, pivot = 0.0, None
            for item, _, _, bound in cursors:
                total += bound
                if total >= threshold - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                return
            score = 0.0
            for cursor in cursors:
                _, at, items, _ = cursor
                while at < len(items) and items[at][0] < pivot:
                    at += 1
                if at < len(items) and items[at][0] == pivot:
                    score += items[at][1]
                    at += 1
                cursor[:2] = items[at][0] if at < len(items) else -1, at
            if score >= threshold:
                yield pivot, score
            cursors = [c for c in cursors if c[0] >= 0]

    def matches(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Items found in a text: score, question overlap and answer overlap."""
        words = words_of(text)
        found: dict[int, tuple[float, float, float]] = {}
        if not words:
            return found
        for start in range(0, max(1, len(words) - self.stride), self.stride):
            passage = words[start:start + 2 * self.stride]
            terms = [self.terms[w] for w in self.terms.keys() & set(passage)]
            for item, score in self.search(sorted(terms)):
                runs = {n: {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)}
                        for n in {len(next(iter(part))) for part in self.parts[item] if part}}
                overlaps = [len(part & runs[len(next(iter(part)))]) / len(part) if part else 1.0 for part in self.parts[item]]
                # One changed word breaks up to five runs.
                overlaps = [o if o >= MIN_OVERLAP else max(o, stretch_overlap(part, passage))
                            for o, part in zip(overlaps, self.part_words[item])]
                if min(overlaps) >= MIN_OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *overlaps))
        return found


def _item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most about ``ITEMS_PER_INDEX`` items, one after another.
    Their terms weigh what they do among all items, however these are divided."""

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    rows = items.where("text is not null").select("item_id", "text").distinct().withColumn("words", words("text")).where("size(words) > 0")
    n_items, mean = rows.agg(F.count("*"), F.avg(F.size("words"))).first()
    blocks = math.ceil(n_items / ITEMS_PER_INDEX)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))))
    terms = rows.select("block", F.explode(F.array_distinct("words")).alias("term"))
    frequency = terms.groupBy("term").count()
    for n in range(blocks):
        own = frequency.join(terms.where(F.col("block") == n).select("term"), "term", "left_semi").collect()
        held = rows.where(F.col("block") == n).select("item_id", "text").collect()
        yield ItemIndex(sorted(((r["item_id"], r["text"]) for r in held), key=lambda r: (r[0] is None, r[0] or 0, r[1])),
                        {r["term"]: r["count"] for r in own}, n_items, mean)


FOUND = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def found_items(index: ItemIndex, text: Column) -> Column:
    """The items of an index that each text contains, as an array."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[
            {"item_id": shared.value.items[item][0], "score": s, "question_overlap": q, "answer_overlap": a}
            for item, (s, q, a) in sorted(shared.value.matches(t).items())] for t in texts], dtype=object)

    return find(text)


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """A row per document and benchmark item that it contains: ``doc_id``,
    ``item_id``, ``score`` and both overlaps.

    ``items`` has ``item_id`` and ``text``; items without words match nothing,
    and neither do null or empty documents.  Repeated rows of ``docs`` are
    reported as often as they occur.
    """
    found = [docs.select("doc_id", F.explode(found_items(index, F.col("text"))).alias("m")).select("doc_id", "m.*")
             for index in _item_indexes(items)]
    empty = docs.limit(0).select("doc_id", F.explode(F.expr(f"cast(array() as {FOUND})")).alias("m")).select("doc_id", "m.*")
    return reduce(DataFrame.union, found, empty) if not found else reduce(DataFrame.union, found)


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    for index in _item_indexes(items):
        docs = docs.where(F.size(found_items(index, F.col("text"))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The stored benchmark items found in the stored documents."""
    return contaminated_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                                  spark.read.parquet(f"{tables}/benchmark.parquet"))
