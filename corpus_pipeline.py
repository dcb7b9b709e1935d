"""From stored documents to token files for language-model training.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that its predecessor kept and the folder of tables, and returns documents; the
last returns the place and size of each document in the token files.

No stage fails on null or empty texts, null ids or sources, or repeated rows; its
docstring says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.decontaminate import without_benchmark_items
from roomscope.llm.simhash import without_near_duplicates
from roomscope.llm.source_mixing import mix_sources
from roomscope.llm.token_files import token_count, tokenise
from roomscope.llm.toxicity import without_toxic_documents
from roomscope.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model accepts.  Null and empty texts are scored
    like others, repeated rows alike."""
    return without_toxic_documents(spark, docs, tables)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.
    Null and empty texts are copies of each other.  Rows without an id stay, as do
    rows that repeat an id that stays."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark.  Null and empty texts hold
    none, and of repeated rows all stay or none."""
    return without_benchmark_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of small sources repeated to the sources' weights, in the order of
    training.  Null sources are one source; null and empty texts stay, and repeated
    rows count each time."""
    mixed = mix_sources(docs, tokens=token_count(F.col("text")))
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids in files, in the order in which ``docs`` is stored as
    Parquet; a row for each document in them.  Null and empty texts are an end id
    alone."""
    return tokenise(docs, order=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents.  Each stage's result is
    written below the session's shared folder and read from there by the next."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
