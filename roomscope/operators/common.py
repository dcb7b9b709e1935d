"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that a Python function turns into others at a time.
SLICE_ROWS = 512


def slices(batches: Iterator[pd.DataFrame | pd.Series], rows: int = SLICE_ROWS) -> Iterator[pd.DataFrame | pd.Series]:
    """Batches cut into pieces, where the results of a whole batch would take much
    more memory than its rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan over the cluster before Python-heavy work.

    A Parquet file with one row group is read by one task, so parsing pages
    or embedding texts would run on one core.  When the plan has fewer
    partitions than the cluster's default parallelism it is repartitioned;
    a large table already has many partitions and is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows over as many tasks as a shuffle has partitions, before model
    calls that take long for few bytes; Spark would merge such small partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ranked(df: DataFrame, partition: list[str | Column], order: list[Column], k: int | None,
           name: str = "rank") -> DataFrame:
    """Number rows per partition in ``order`` and keep the first ``k``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot partition key does not ship all of its rows.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(name) <= k)
    return out


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order``.

    Written as a ``min_by`` aggregate over a struct so that the work is
    combined map-side; a key holding a large share of the rows costs no more
    than any other.
    """
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    sort_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, sort_key).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
    )
