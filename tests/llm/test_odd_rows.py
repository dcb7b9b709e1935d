"""Every corpus operator on null, empty, repeated and clashing input."""

import pytest
from pyspark.sql import functions as F

from roomscope.llm import (
    chat_format, decontaminate, license_scan, merkle, repeated_passages, secret_scan, simhash, source_mixing,
    token_files, toxicity,
)

LONG = "some words that go on and on " * 3000
ROWS = [
    (1, "one two three four five six", "a"), (1, "one two three four five six", "a"), (2, "", None), (3, None, "b"),
    (None, "no id", "a"), (None, None, None), (4, LONG, "b"), (5, "\x00 é\U0001f600", "a"), (5, "other text, same id", "a"),
]
# Names that the operators use themselves.
EXTRA = ["row", "score", "fingerprint", "component_id", "key", "at", "kept", "mix_pass", "spans", "_part", "anchor", "block",
         "_source", "_block", "_place", "_passes", "its_source", "its_block", "place", "passes", "hash", "missing"]


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.withColumns({name: F.lit("extra") for name in EXTRA})


def items(spark):
    return spark.createDataFrame([(1, "one two three four five six"), (2, None), (None, "")], "item_id long, text string")


def labels(spark):
    return spark.createDataFrame([(1, 1), (1, 0), (4, 0), (None, 1), (2, None)], "doc_id long, toxic int")


def scored(spark, docs):
    return docs.select("doc_id", toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels(spark)), F.col("text")))


ONE_ROW_EACH = {
    "secrets": lambda s, d: secret_scan.find_secrets(d),
    "licences": lambda s, d: license_scan.scan_licenses(d),
    "passages": lambda s, d: repeated_passages.remove_repeated_passages(d),
    "next document": lambda s, d: merkle.with_next_document(d.select("doc_id", "text"), {"next_text": F.col("text")}),
    "toxicity": scored,
    "near duplicates": lambda s, d: simhash.simhash_groups(d),
    "token files": lambda s, d: token_files.tokenise(d),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_each_row(spark, name):
    assert ONE_ROW_EACH[name](spark, documents(spark, ROWS)).count() == len(ROWS)
    assert ONE_ROW_EACH[name](spark, documents(spark, [])).count() == 0


def test_mixing_keeps_every_row_and_column(spark):
    docs = documents(spark, ROWS)
    mixed = source_mixing.mix_sources(docs)
    assert mixed.count() >= len(ROWS)
    assert set(docs.columns) <= set(mixed.columns)
    assert mixed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text").union(docs.select("doc_id", "text"))).count() == 0
    assert source_mixing.mix_sources(documents(spark, [])).count() == 0


def test_benchmark_items_in_odd_rows(spark):
    docs = documents(spark, ROWS)
    found = decontaminate.contaminated_documents(docs, items(spark))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 1), (1, 1)]
    kept = decontaminate.without_benchmark_items(docs, items(spark))
    assert kept.count() == len(ROWS) - 2 and kept.columns == docs.columns
    assert decontaminate.contaminated_documents(docs, items(spark).limit(0)).count() == 0


def test_near_duplicate_filter_keeps_columns(spark):
    docs = documents(spark, ROWS)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    # The null text of document 3 equals the empty one of document 2.
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {None, 1, 2, 4, 5}


def test_odd_turns(spark):
    # Made-up turns: no role, no text, no number, a repeated row and an unknown speaker.
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, None, "hello"), (2, None, "system", None),
            (None, 3, "user", "x"), (3, 0, "narrator", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("part", F.lit("extra"))
    rows = sorted(chat_format.format_chats(turns).collect(), key=lambda r: r["position"])
    assert {r["conv_id"] for r in rows} == {1, 2, 3, None}
    assert "".join(r["text"] for r in rows if r["conv_id"] == 1) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert chat_format.format_chats(turns.limit(0)).count() == 0
