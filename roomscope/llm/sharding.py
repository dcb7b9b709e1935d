"""Deal rows over shards by a consistent-hash ring with bounded loads.

The ring has a fixed number of points.  Every shard stands at several of them,
as virtual nodes, and a row belongs at the point that its id hashes to.  It goes
to the next shard clockwise, or, when that one is full, to the next one after it
that has room.  All shards together have room for exactly all rows, so their
numbers of rows differ by one at most, and yet most rows stay where they are when
a shard is added.

Rows of one point are interchangeable: how many of them each shard takes follows
from the points' numbers of rows alone, and a row's place among those of its
point then tells its shard and its slot there.
"""

from __future__ import annotations

import bisect
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
VIRTUAL_NODES = 64
# Points of the ring, and parts into which the rows of a point are cut, so that
# no id that many rows share is one task.
POINTS = 1 << 13
PARTS = 8


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The virtual nodes as (point, shard), in order.  A shard's nodes depend on
    its number alone, but for points that a lower shard has taken."""
    if shards * virtual_nodes > POINTS:
        raise ValueError(f"the ring has {POINTS} points, too few for {shards} shards of {virtual_nodes} nodes")
    taken: dict[int, int] = {}
    for shard in range(shards):
        places = random.Random(shard)
        for _ in range(virtual_nodes):
            point = places.randrange(POINTS)
            while point in taken:
                point = (point + 1) % POINTS
            taken[point] = shard
    return sorted(taken.items())


def deal_points(counts: dict[tuple[int, int], int], shards: int,
                virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int, int]]:
    """Which shards take the rows of each (point, part), given their numbers.

    Returns ranges of rows (``point``, ``part``, ``first``, ``end``, ``shard``,
    ``slot``), where ``slot`` is the first one's in that shard.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    nodes = ring(shards, virtual_nodes)
    points = [point for point, _ in nodes]
    dealt = []
    for (point, part), n in sorted(counts.items()):
        first, node = 0, bisect.bisect_left(points, point)
        while first < n:
            shard = nodes[node % len(nodes)][1]
            taken = min(n - first, room[shard] - used[shard])
            if taken:
                dealt.append((point, part, first, first + taken, shard, used[shard]))
                used[shard] += taken
                first += taken
            else:
                # A full shard leaves the ring, so that nobody walks past it again.
                nodes = [entry for entry in nodes if entry[1] != shard]
                points = [at for at, _ in nodes]
                node = bisect.bisect_left(points, point)
    return dealt


def assign_shards(rows: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with their ``shard``, from 0, and their ``slot`` in it, without gaps.

    The id is the column ``doc_id``; rows without one are treated like rows that
    share one.  Such rows may be in several shards, as may rows of equal text.
    The same rows always get the same places, whatever their order; equal rows
    are interchangeable.  Columns of ``rows`` with the names of the new ones are
    replaced.  Only the numbers of rows at the ring's points come to the driver.
    """
    rows = rows.drop("shard", "slot")
    # Maps have no hash and no order.
    hashed = F.xxhash64(*[rows[f.name] for f in rows.schema if "map<" not in f.dataType.simpleString()])
    placed = rows.select(
        F.struct("*").alias("row"), F.pmod(F.xxhash64("doc_id"), F.lit(POINTS)).cast("int").alias("point"),
        F.pmod(hashed, F.lit(PARTS)).cast("int").alias("part"), hashed.alias("order"))
    counts = {(r["point"], r["part"]): r["count"] for r in placed.groupBy("point", "part").count().collect()}
    ranges = rows.sparkSession.createDataFrame(
        deal_points(counts, shards, virtual_nodes), "point int, part int, first long, end long, shard int, slot long")
    ranges = ranges.groupBy("point", "part").agg(F.collect_list(F.struct("first", "end", "shard", "slot")).alias("ranges"))
    place = F.row_number().over(Window.partitionBy("point", "part").orderBy("order")) - 1
    own = F.filter("ranges", lambda r: (r["first"] <= F.col("place")) & (F.col("place") < r["end"]))[0]
    return placed.withColumn("place", place).join(ranges, ["point", "part"]).select("row", "place", own.alias("own")).select(
        "row.*", "own.shard", (F.col("own.slot") + F.col("place") - F.col("own.first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, rows_per_file: int = 1 << 17) -> DataFrame:
    """Write ``docs`` as Parquet below the new ``folder``, a subfolder for each
    shard, with files in the order of ``slot``; returns them as stored."""
    placed = assign_shards(docs, shards)
    (placed.repartition("shard", F.floor(F.col("slot") / rows_per_file)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every stored document, with its size in bytes, line
    end included, and its text's checksum.  Shards differ by one row at most
    (``law`` is "rows"); where a row goes in a larger set of shards depends on all
    rows, so ``grown_shard`` is null."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
