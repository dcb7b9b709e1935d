"""Group spelling variants of a corpus's words.

Two words are near when one edit makes them equal: a character inserted, deleted
or replaced.  A word that has a near word many times as frequent is taken for a
misspelling of it.

Near words are found by permuterm rotations.  A mark ends every word, and each
word is written down in all rotations.  Rotated so that a given character comes
last, words that differ in that character alone share everything before it, and
that shared part is also a whole rotation of the word that lacks the character.
So all rotations are sorted, and near words stand in one group of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.llm.arrow_rows import grouped_rows
from roomscope.session import reliable_checkpoint

MIN_LENGTH = 7
MIN_COUNT = 2
# A correct form is at least this many times as frequent as its misspelling.
TIMES_AS_FREQUENT = 10
# Sorts before all letters.
END = "$"
# Words that a task counts before it hands its counts on.
WORDS_AT_ONCE = 500_000

# Letters in Latin-1, A to Z in lower case; everything else separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The corpus's words (``word``) and how often each occurs (``n``).

    Words are maximal runs of the letters A to Z and U+00C0 to U+00FF, with only
    A to Z in lower case.  Shorter and rarer ones are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Characters beyond Latin-1 become question marks, which separate words too.
                words = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update(word for word in words if len(word) >= min_length)
                if len(counts) > WORDS_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of near words, in both directions, with the
    near word's ``near_n``.  ``words`` holds different words and their ``n``.

    A group of rotations holds words that differ in one given character, so it is
    never larger than the alphabet, and every pair in it is a pair of near words.
    """

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                marked = word + END
                for i in range(len(marked)):
                    rotation = marked[i:] + marked[:i]
                    out.append((rotation, "none", word, n))
                    # Deleting any of several equal characters in a row gives the same word; the first stands for all.
                    if i:
                        out.append((rotation[:-1], "later" if word[i - 1] == word[i - 2:i - 1] else "first", word, n))
            columns = list(zip(*out)) or [(), (), (), ()]
            types = [pa.string(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shared", "skipped", "word", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def found() -> pa.RecordBatch:
            columns = list(zip(*out)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                ["word", "near", "near_n"])

        for _, rows in grouped_rows(batches, 1):
            group = list(rows)
            for _, skipped, word, _ in group if len(group) > 1 else ():
                for _, other_skipped, other, n in group:
                    if word != other and {skipped, other_skipped} != {"none", "later"}:
                        out.append((word, other, n))
            if len(out) > 50_000:
                yield found()
                out.clear()
        yield found()

    rotations = words.select("word", "n").mapInArrow(rotate, "shared string, skipped string, word string, n long")
    return (rotations.repartition("shared").sortWithinPartitions("shared")
            .mapInArrow(scan, "word string, near string, near_n long"))


def _followed(forms: DataFrame) -> DataFrame:
    """The last ``form`` that each ``word`` leads to.  A form is many times as
    frequent as its word, so no chain is a circle and all are short."""
    forms = reliable_checkpoint(forms)
    while True:
        further = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        joined = reliable_checkpoint(forms.join(further, "form", "left").select("word", F.coalesce("next", "form").alias("form"), "next"))
        forms = joined.select("word", "form")
        if joined.where("next is not null").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      times_as_frequent: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Each word of the corpus with the word that it is a misspelling of.

    ``n`` counts a ``word``, ``n_near`` its near words.  ``form`` is the most
    frequent of these, of equally frequent ones the first in code-point order, if
    it is frequent enough; else it and its count ``form_n`` are null.  ``root`` is
    where the forms lead: the spelling that stands for the whole group.

    Null and empty texts have no words, and repeated rows count each time.  Other
    columns than ``text`` are ignored.
    """
    words = reliable_checkpoint(count_words(docs, min_length, min_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    frequent = -F.col("best.less") >= times_as_frequent * F.col("n")
    variants = reliable_checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _followed(variants.where("form is not null").select("word", "form")).withColumnRenamed("form", "root")
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
