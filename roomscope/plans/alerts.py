"""The daily alert run: preferences and fresh listings to an outbox table."""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.operators import alerts
from roomscope.session import run_dir


def send_alert_digests(spark: SparkSession, prefs: DataFrame, cities: DataFrame, listings: DataFrame,
                       outbox_path: str, as_of: date = C.AS_OF_DATE) -> DataFrame:
    """Write one digest per user with matches into the outbox for ``as_of``.

    The outbox is partitioned by run date and run; readers of a date see only
    its latest run (:func:`outbox_for`), so a rerun for the same date replaces
    that day's messages instead of adding copies, and nothing is deleted.
    """
    top = alerts.top_alerts(prefs, cities, listings, as_of)
    digests = alerts.alert_digest_text(top, listings)
    (
        digests.withColumn("as_of", F.lit(as_of))
        .withColumn("run", F.lit(time.time_ns() // 1000))
        .write.mode("append")
        .partitionBy("as_of", "run")
        .parquet(outbox_path)
    )
    return outbox_for(spark, outbox_path, as_of)


def outbox_for(spark: SparkSession, outbox_path: str, as_of: date) -> DataFrame:
    """The outbox messages of ``as_of`` from its latest run."""
    day = spark.read.parquet(outbox_path).where(F.col("as_of") == F.lit(as_of))
    latest = day.select(F.max("run")).first()[0]
    return day.where(F.col("run") == F.lit(latest)).select("user_email", "n", "room_ids", "body")


def replay_alert_days(spark: SparkSession, runs: list[tuple[date, DataFrame]], cities: DataFrame,
                      listings: DataFrame) -> DataFrame:
    """Run the alerts of several days, as (``as_of``, preferences) in order, into
    one new outbox, and return it.

    A later run of a day replaces that whole day, also when it finds nothing, and
    leaves the other days alone.  The outbox is a folder that this call makes, so
    it may overwrite its days, and a plain read shows each message once.
    """
    outbox = run_dir(spark, "alert-outbox")
    for as_of, prefs in runs:
        digests = alerts.alert_digest_text(alerts.top_alerts(prefs, cities, listings, as_of), listings)
        digests.write.mode("overwrite").parquet(f"{outbox}/as_of={as_of.isoformat()}")
    schema = "user_email string, n int, room_ids array<bigint>, body string, as_of date"
    return spark.read.schema(schema).parquet(outbox).select("as_of", "user_email", "n", "room_ids", "body")
