"""The whole corpus pipeline: its order of training and odd documents."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from roomscope.llm.source_mixing import mix_sources
from roomscope.llm.token_files import token_count


def test_tokens_are_written_in_the_order_of_mixing(spark, tmp_path):
    rows = [(i, f"text number {i} of many", "small" if i % 10 == 0 else "large") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    assert stored.columns == docs.columns
    ids = [r["doc_id"] for r in corpus_pipeline.write_tokens(spark, stored, "").orderBy("start").collect()]
    wanted = mix_sources(docs, tokens=token_count(F.col("text"))).orderBy("mix_position").collect()
    assert ids == [r["doc_id"] for r in wanted]
    # Repeated documents lie apart, and every part of the files has the mixture's weights.
    places = {}
    for place, doc_id in enumerate(ids):
        places.setdefault(doc_id, []).append(place)
    apart = [b - a for a, b in (p for p in places.values() if len(p) == 2)]
    assert len(apart) >= 150 and sorted(apart)[len(apart) // 10] > 100
    share = sum(i % 10 == 0 for i in ids) / len(ids)
    for start in range(0, len(ids) - 500, 500):
        assert abs(sum(i % 10 == 0 for i in ids[start:start + 500]) / 500 - share) < 0.06


def test_pipeline_takes_odd_documents(spark, small_tables, tmp_path):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    odd = [(None, None, None, None, None), (None, "", "en", None, 0), (10**9, None, "en", "web", 0), (10**9 + 1, "word " * 30_000, "en", None, 1)]
    odd += [odd[-1]]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{small_tables}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    out = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert out[None] >= 2 and set(out) <= {r["doc_id"] for r in docs.collect()}
    assert len(out) > 0.5 * docs.count()
