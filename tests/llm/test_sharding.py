"""Shards of a ring with bounded loads: balance, movement and odd rows."""

import pytest
from pyspark.sql import functions as F

from roomscope.llm import sharding


def walked(counts, shards):
    """The same rule, one row at a time around the ring."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    nodes = sharding.ring(shards)
    out = []
    for (point, part), n in sorted(counts.items()):
        for place in range(n):
            shard = next(s for _, s in [x for x in nodes if x[0] >= point] + nodes if room[s])
            room[shard] -= 1
            out.append((point, part, place, shard))
    return out


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_points_are_dealt_as_rows_would_be(shards):
    counts = {(37 * i % sharding.POINTS, i % 3): (i * i) % 5 + (i == 20) * 90 for i in range(120)}
    dealt = sharding.deal_points(counts, shards)
    assert [(p, q, place, s) for p, q, first, end, s, _ in dealt for place in range(first, end)] == walked(counts, shards)


def check(rows, n, shards):
    held = {}
    for r in rows:
        held.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == n
    assert all(sorted(slots) == list(range(len(slots))) for slots in held.values())
    sizes = [len(held.get(s, [])) for s in range(shards)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"))
    eight, nine = (sharding.assign_shards(docs, n).collect() for n in (8, 9))
    check(eight, 20_000, 8)
    check(nine, 20_000, 9)
    before = {r["doc_id"]: r["shard"] for r in eight}
    moved = sum(before[r["doc_id"]] != r["shard"] for r in nine)
    assert moved < 0.35 * 20_000  # dealing by remainders moves 0.89
    again = sharding.assign_shards(docs.repartition(5), 8)
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again.collect()} == {(r["doc_id"], r["shard"], r["slot"]) for r in eight}


def test_odd_rows(spark):
    rows = [(None, "a"), (None, None), (1, None), (1, None), (2, ""), (3, "long " * 50_000)] + [(7, str(i)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("extra") for c in ("shard", "slot", "point", "part", "row", "place", "own", "ranges", "order")})
    docs = docs.withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    placed = sharding.assign_shards(docs)
    check(placed.collect(), len(rows), 8)
    assert set(placed.columns) == set(docs.columns)
    assert placed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_written_shards(spark, tmp_path):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    stored = sharding.write_shards(docs, f"{tmp_path}/shards", 4, rows_per_file=100)
    check(stored.collect(), 1000, 4)
    assert stored.where("text = doc_id").count() == 1000
