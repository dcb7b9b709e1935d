"""The report run: record accepted reports, reject repeats, update counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.operators import users


def process_room_reports(spark: SparkSession, reports: DataFrame, listings: DataFrame,
                         feedback_path: str, rejects_path: str, counts_path: str,
                         feedback: DataFrame | None = None) -> DataFrame:
    """Accept first reports, append them to the feedback table, write the
    rejects and the new report counts, and return the rooms that changed.

    Pairs already in ``feedback`` are rejected, so replaying the same
    requests on the updated state accepts nothing more.  Decisions are
    written once and read back, so the outputs agree even if a stage is
    recomputed.
    """
    decided = users.accept_reports(reports, feedback)
    decided_path = f"{feedback_path}_decisions"
    decided.write.mode("errorifexists").parquet(decided_path)
    decided = spark.read.parquet(decided_path)
    accepted = decided.where("accepted")
    accepted.select("seq", "user_email", "room_id", "comments").write.mode("append").parquet(feedback_path)
    decided.where(~F.col("accepted")).write.mode("errorifexists").parquet(rejects_path)
    users.apply_report_counts(listings, accepted).write.mode("errorifexists").parquet(counts_path)
    return users.report_outcomes(listings, accepted)
