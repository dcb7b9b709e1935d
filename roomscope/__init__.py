"""roomscope: a Spark-native engine for room-rental listings.

Stored web pages, group-chat exports and extraction-model replies are turned
into one clean, deduplicated listings table, in batch or as a stream, and the
table answers filtered and similarity searches, saved-preference alerts,
report handling, nearby-place lookups and market summaries.

Every operator is a function from DataFrames to DataFrames built on Spark's
DataFrame, SQL and Structured Streaming APIs.  Whole jobs that read a folder
of Parquet tables live in :mod:`roomscope.jobs`.
"""

__all__ = ["AS_OF"]

from roomscope.constants import AS_OF
