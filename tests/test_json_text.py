"""Strict reading of JSON objects with open fields."""

import json

import pytest
from pyspark.sql import functions as F

from roomscope.functions.json_text import json_object, json_text, value_text

# Deliberately corrupted or unusual texts, made up for this test.
REJECTED = ['{"price":1}}', '{"price":1} {"price":2}', '{"price":1} sorry }', '{"a":1},{"b":2}', '{"a":1}] {}', "[1]", '"x"',
            '{"a":01}', "{'a':1}", '{"a":1,}', '{"a":NaN}', '{"a":"l\n"}', '{"a":1', "", None]


def test_only_whole_objects_count(spark):
    rows = spark.createDataFrame([(t,) for t in REJECTED], "t string").select("t", json_object(F.col("t")).alias("m")).collect()
    assert [r["t"] for r in rows if r["m"] is not None] == []


@pytest.mark.parametrize("text, value", [
    ("1.0", "1.0"), ("1.50", "1.50"), ("1e2", "1e2"), ("-7", "-7"), ("9" * 50, "9" * 50), ("true", "true"), ("null", None),
    ('"1.50"', "1.50"), ('"say \\"12\\" or 3"', 'say "12" or 3'), ('{"x":[1.50,"2"]}', '{"x":[1.50,"2"]}'), ("[]", "[]"),
])
def test_values_keep_their_text(spark, text, value):
    field = json_object(F.col("t"))["a"]
    row = spark.createDataFrame([(f' {{"a":0,"b":"c 5","a":{text}}}\n',)], "t string").select(
        value_text(field).alias("v"), json_text(field).alias("j")).first()
    assert row["v"] == value
    assert row["j"] is None if value is None else json.loads(row["j"]) == json.loads(text)
