"""Everything stored about a user, to answer requests for one's own data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders into which the documents are dealt by their user's email.
BUCKETS = 64


def user_documents(signups: DataFrame, prefs: DataFrame, changes: DataFrame, reports: DataFrame, questions: DataFrame) -> DataFrame:
    """One JSON document per user, with the user's rows of each table in their
    order, and how many there are.

    Emails compare exactly.  A report that was delivered twice counts once;
    rejected ones are included.  Null columns are left out of the JSON.
    """
    sections = {
        "signups": (signups, "seq"), "saved_searches": (prefs, None), "edits": (changes, "seq"),
        "reports": (reports.distinct(), "seq"), "questions": (questions, "query_id"),
    }
    rows = reduce(DataFrame.union, [
        table.where("user_email is not null").select(
            "user_email", F.lit(name).alias("section"), (F.col(order) if order else F.lit(None).cast("long")).alias("place"),
            F.to_json(F.struct(*table.columns)).alias("row"))
        for name, (table, order) in sections.items()])
    users = rows.groupBy("user_email").agg(
        *[F.count_if(F.col("section") == name).alias(name) for name in sections],
        F.sort_array(F.collect_list(F.struct("section", "place", "row"))).alias("rows"))

    def json_list(name: str) -> Column:
        own = F.filter("rows", lambda r: r["section"] == name)
        return F.concat(F.lit(f'"{name}":['), F.array_join(F.transform(own, lambda r: r["row"]), ","), F.lit("]"))

    document = F.concat(F.lit("{"), F.concat_ws(",", *[json_list(name) for name in sections]), F.lit("}"))
    return users.select("user_email", *sections, document.alias("document"))


def _bucket(email: Column | str) -> Column:
    return F.pmod(F.xxhash64(email), F.lit(BUCKETS)).cast("int")


def store_documents(documents: DataFrame, folder: str) -> None:
    """Write the documents into a new ``folder``, so that :func:`stored_document`
    reads one user's without the others'."""
    (documents.withColumn("bucket", _bucket("user_email")).repartition("bucket").sortWithinPartitions("bucket", "user_email")
     .write.partitionBy("bucket").parquet(folder))


def stored_document(spark: SparkSession, folder: str, user_email: str) -> DataFrame:
    """One user's stored document.  Only its bucket is read, and there only the
    parts of the files whose range of emails includes this one."""
    bucket = spark.range(1).select(_bucket(F.lit(user_email))).first()[0]
    return spark.read.parquet(folder).where((F.col("bucket") == bucket) & (F.col("user_email") == user_email)).drop("bucket")
