"""Incrementally refresh a photo cache by upserting new and updated photos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.sources.tables import select_labelled
from trainfeed.sources.upserts import KeyedTable

KEPT = "kept"
REPLACED = "replaced"
ADDED = "added"


def open_photo_cache(spark: SparkSession, path: str) -> KeyedTable:
    """Open the cache under ``path``. Each photo is versioned by ``sent_at`` and ``upload_id``."""
    return KeyedTable(spark, path, ["photo_id"])


def create_photo_cache(photos_df: DataFrame, path: str) -> KeyedTable:
    """Run the initial load of the cache, unless a previous run has completed it."""
    cache = open_photo_cache(photos_df.sparkSession, path)
    if not cache.exists():
        version_cols = {
            "upload_id": F.lit(None).cast("long"),
            "sent_at": F.lit(None).cast("timestamp"),
            "origin": F.lit(KEPT),
        }
        cache.upsert(select_labelled(photos_df, "photo_id").withColumns(version_cols))
    return cache


def merge_uploads(cache: KeyedTable, uploads_df: DataFrame) -> None:
    """Upsert each photo's latest upload, unless the cache has the same or a newer version.

    The merge is therefore idempotent and independent of arrival order. Only the cache's keys and
    versions are read, and only changed photos are written.
    """
    upload_struct = F.struct("content", "label", "upload_id", "sent_at")
    latest_df = (
        uploads_df.groupBy("photo_id")
        .agg(F.max_by(upload_struct, _version()).alias("upload"))
        .select("photo_id", "upload.*")
    )
    stored_versions_df = cache.read().select(
        "photo_id",
        _version().alias("stored"),
        (F.col("origin") != ADDED).alias("is_original"),
    )
    cache.upsert(
        latest_df.join(stored_versions_df, "photo_id", "left")
        .filter(F.col("stored").isNull() | (_version() > F.col("stored")))
        .withColumn("origin", F.when(F.col("is_original"), REPLACED).otherwise(ADDED))
        .drop("stored", "is_original")
    )


def _version() -> Column:
    """Return the version sort key. Nulls sort first, so any upload supersedes the original."""
    return F.struct("sent_at", "upload_id")
