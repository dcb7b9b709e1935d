"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table folder, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        msg = str(exc)
        if "PATH_NOT_FOUND" in msg or "does not exist" in msg or "UNABLE_TO_INFER" in msg:
            return None
        raise


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows written by :func:`write_batch`, from the latest attempt of each batch.

    A batch that ran again after a failure wrote a second attempt; only that
    one counts, so nothing is read twice and nothing had to be deleted.
    """
    df = read_table_or_none(spark, path)
    if df is None:
        return None
    latest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(latest, ["batch_id", "attempt"], "left_semi").drop("attempt")


def other_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What all other batches wrote to ``path``; a retried batch ignores its own first try."""
    df = read_batches(spark, path)
    if df is None:
        return None
    return df.where(F.col("batch_id") != F.lit(batch_id))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of its ``batch_id``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .withColumn("attempt", F.lit(time.time_ns() // 1000))
        .write.mode("append")
        .partitionBy("batch_id", "attempt")
        .parquet(path)
    )


def of_unseen_keys(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps, of a stream, the rows whose ``keys`` no earlier batch held: all of
    the first batch that does.

    The stream's state has the rows of each key and the times of the first and last
    batch that held it; only an unseen key has one time.  A batch that runs again
    after a stop keeps its time.  State is kept by key, so a batch only touches that
    of its own keys, and a restart finds it again.
    """
    def select(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        seen = rows.withColumn("_time", F.current_timestamp()).groupBy(*keys).agg(
            F.collect_list(F.struct(*others)).alias("_rows"), F.min("_time").alias("_first"), F.max("_time").alias("_last"))
        return seen.where("_first = _last").select(*keys, F.inline("_rows")).select(*rows.columns)

    return select


def prepare_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The rows that ``build`` gives, written below ``path`` by the first run
    that finishes; later runs read them.

    Each try has a folder of its own and is noted when complete, so a run that
    was stopped while writing leaves nothing that a restart would read.
    """
    done = read_table_or_none(spark, f"{path}/complete")
    if done is None:
        folder = uuid.uuid4().hex
        build().write.parquet(f"{path}/tries/{folder}")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{path}/complete")
        done = spark.read.parquet(f"{path}/complete")
    return spark.read.parquet(f"{path}/tries/{done.agg(F.min('folder')).first()[0]}")


def run_available(spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
                  handle: Callable[[DataFrame, int], None], files_per_batch: int = 16,
                  name: str | None = None, select: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Process every file now in ``landing`` and stop.

    ``files_per_batch`` bounds how many new files one micro-batch takes.
    ``select`` is applied to the stream itself and may keep state.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = select(stream).writeStream.foreachBatch(handle).outputMode("update").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
