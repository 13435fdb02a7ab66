"""Reconstruct table snapshots from a transaction log of added and removed data files.

The inputs are two DataFrames: the rows of every file ever written, tagged with ``file_id``, and the
log with ``file_id``, ``version`` and ``action``. A table format's native log needs its connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.operators.lookup import Lookup


def get_active_files(log_df: DataFrame, version: int | None = None) -> DataFrame:
    """Return files whose latest action as of ``version`` is an add, with its version as ``added_in``.

    Entries are ordered by version only, so duplicates and arrival order do not affect the result.
    """
    entries_df = (
        log_df if version is None else log_df.filter(F.col("version") <= version)
    )
    added_in = F.max(F.when(F.col("action") == "add", F.col("version"))).alias(
        "added_in"
    )
    file_versions_df = entries_df.groupBy("file_id").agg(
        added_in, F.max("version").alias("last")
    )
    return file_versions_df.filter("added_in = last").drop("last")


def get_snapshot(
    df: DataFrame, log_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Return the table's rows as of ``version``, which defaults to the latest."""
    joined_df = Lookup.measure(get_active_files(log_df, version), "file_id").join_to(df)
    return joined_df.filter(F.col("added_in").isNotNull()).select(*df.columns)
