"""Fingerprint documents as Merkle trees of paragraphs and sections.

Leaves are the hashes of a text's paragraphs: lines, and inside long lines
pieces that end where the text itself says so, so that an edit moves no border
but its own.  A run of leaves forms a section; its last leaf is one whose hash
is a multiple of eight, which again depends on the text alone.  A section's
hash covers its leaves and the root covers the sections.  Equal roots mean
equal texts; different texts are compared branch by branch.

Everything runs as Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Paragraph borders: after a line break, and after the space behind a mark of
# punctuation or behind a word that ends in one of a few common letters.
PARAGRAPH_END = r"(?<=\n)|(?<=[.,;:!?|dt] )|(?<=[。！？、，])"


def fingerprint(text: Column) -> Column:
    """A text's tree as one string: ``root/section:leaf leaf;section:leaf``.

    The root has up to 16 hexadecimal digits and the other hashes up to eight.
    A null text counts as empty; the empty text has one empty paragraph.
    """
    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), _short_hash)
    # A section ends after a leaf whose last digit is 0 or 8.
    runs = F.split(F.array_join(leaves, " "), "(?<=[08]) ")
    sections = F.array_join(F.transform(runs, lambda s: F.concat(_short_hash(s), F.lit(":"), s)), ";")
    return F.lower(F.concat(F.hex(F.xxhash64(sections)), F.lit("/"), sections))


def _short_hash(value: Column) -> Column:
    return F.right(F.hex(F.xxhash64(value)), F.lit(8))


def _leaves(tree: Column) -> Column:
    return F.split(F.regexp_replace(F.substring_index(tree, "/", -1), "(^|;)[0-9a-f]+:", " "), " +")


def likeness(a: Column, b: Column) -> Column:
    """How much of two fingerprinted texts agrees, from 0 to 1: the share of
    paragraphs that both trees hold.  Equal roots give exactly 1."""
    left, right = F.array_distinct(_leaves(a)), F.array_distinct(_leaves(b))
    # Each list starts with one empty string, which isn't a paragraph.
    common = F.size(F.array_intersect(left, right)) - 1
    return F.when(F.substring_index(a, "/", 1) == F.substring_index(b, "/", 1), F.lit(1.0)).otherwise(
        F.least(2.0 * common / (F.size(left) + F.size(right) - 2), F.lit(0.999999)))


def differing_sections(a: Column, b: Column) -> Column:
    """Where the second text departs from the first: the positions, from 0, of
    the first tree's sections that the second doesn't hold."""
    def sections(tree: Column) -> Column:
        return F.split(F.substring_index(tree, "/", -1), ";")

    return F.filter(
        F.transform(sections(a), lambda s, i: F.when(~F.array_contains(sections(b), s), i)),
        lambda i: i.isNotNull())


def with_next_document(docs: DataFrame, value: dict[str, Column]) -> DataFrame:
    """Add columns taken from the next document in descending id order; after
    the last document comes the first.

    Ids are cut into ranges of about equal size, four per shuffle partition, so
    no task orders the whole table.  The document that follows a range is
    copied into it as its end marker.  Rows with one id follow each other in
    the order of their text.
    """
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.where(F.col("doc_id").isNotNull()).approxQuantile(
        "doc_id", [i / n for i in range(1, n)], 1 / (4 * n))))
    cuts = F.array(*[F.lit(b) for b in bounds]) if bounds else F.expr("cast(array() as array<double>)")
    part = F.size(F.filter(cuts, lambda c: c <= F.col("doc_id")))
    rows = docs.withColumns({"_part": part, "_marker": F.lit(False)})
    # One id a range, so these steps handle no more rows than there are ranges.
    tops = rows.groupBy("_part").agg(F.max("doc_id").alias("_top"))
    ends = tops.select("_top", F.coalesce(
        F.lead("_part").over(Window.orderBy("_part")), F.min("_part").over(Window.partitionBy())).alias("_part"))
    markers = (docs.join(F.broadcast(ends), F.col("doc_id").eqNullSafe(F.col("_top")))
               .groupBy("_part", "doc_id").agg(F.max("text").alias("text")).withColumn("_marker", F.lit(True)))
    order = Window.partitionBy("_part").orderBy(
        F.col("_marker"), F.col("doc_id").desc_nulls_last(), F.col("text").desc_nulls_last())
    both = rows.unionByName(markers, allowMissingColumns=True)
    following = both.select("*", *[F.lead(v).over(order).alias(k) for k, v in value.items()])
    return following.where(~F.col("_marker")).drop("_part", "_marker")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every stored document and of an edited copy, whose last
    third comes from the next document, with the likeness of both to it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, keep = F.length("text"), F.length("text") - F.floor(F.length("text") / 3)
    edited = F.concat(F.expr("left(text, length(text) - floor(length(text) / 3))"),
                      F.expr("left(next_text, floor(length(text) / 3))"))
    pairs = with_next_document(docs, {"next_text": F.col("text")})
    trees = pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"))
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
