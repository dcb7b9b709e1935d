"""Near words and spelling variants against brute force, and odd texts."""

import random

from pyspark.sql import functions as F

from roomscope.llm import spelling


def one_edit(word, letters):
    """All words that one edit makes of it."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (edits | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_near_words_equal_all_edits(spark):
    rng = random.Random(3)
    letters = "abé"
    words = {"".join(rng.choices(letters, k=rng.randint(1, 6))): i for i in range(400)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = [(r["word"], r["near"], r["near_n"]) for r in spelling.near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(w, v, words[v]) for w in words for v in one_edit(w, letters) & set(words)}


def test_forms_lead_to_one_root(spark):
    # Made-up misspellings, each rarer than the one it comes from.
    text = "neighbour " * 2000 + "Neighbor " * 200 + "neighbot " * 20 + "neihbot " * 2 + "neighbours " * 300 + "once-only-word "
    docs = spark.createDataFrame([(1, text, "x"), (1, None, "x"), (None, "", None)], "doc_id long, text string, word string")
    docs = docs.withColumn("n", F.lit(1))
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "neighbour": (None, "neighbour", 2000, 2, None), "neighbours": (None, "neighbours", 300, 1, None),
        "neighbor": ("neighbour", "neighbour", 200, 2, 2000), "neighbot": ("neighbor", "neighbour", 20, 2, 200),
        "neihbot": ("neighbot", "neighbour", 2, 1, 20)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["ÉCOLIERÉ ÉcolierÉ", "abcdefgāabcdefg", "ABCDEFG7abcdefg×", "short"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, min_count=1).collect()}
    assert got == {"ÉcolierÉ": 2, "abcdefg": 3, "abcdefg×": 1}
