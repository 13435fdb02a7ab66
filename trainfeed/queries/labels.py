"""Label indexing and encoding for photos and uploads."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.operators.labels import (
    NO_LABEL,
    LabelDictionary,
    label_error_reason,
    labels_of,
)
from trainfeed.plans.datasets import QUARANTINE
from trainfeed.queries import inputs
from trainfeed.queries.inputs import DICTIONARY_SQL
from trainfeed.sources import folders
from trainfeed.sources.cache import CachedDataset, cache_dataset

DISTINCT_LABELS_SQL = "SELECT DISTINCT label FROM photos WHERE label IS NOT NULL"


def distinct_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct non-null photo labels."""
    return labels_of(inputs.photos(spark, sf_dir))


SORT_LABELS_SQL = f"{DISTINCT_LABELS_SQL} ORDER BY label"


def sort_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels in ascending code point order, which is also their index order."""
    return distinct_labels(spark, sf_dir).orderBy("label")


CLASS_COUNT_SQL = "SELECT count(DISTINCT label) AS n_classes FROM photos"


def class_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct labels, which gives the classifier's output dimension."""
    return distinct_labels(spark, sf_dir).agg(F.count("*").alias("n_classes"))


LABEL_DICTIONARY_SQL = (
    f"SELECT *, (count(*) OVER ())::int AS n_classes FROM ({DICTIONARY_SQL})"
)


def label_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct photo labels, indexed from 0 in code point order, with the class count.

    A label's index is the position of its score in a classifier's output. It does not depend on
    label frequency.
    """
    dictionary = LabelDictionary.build(inputs.photos(spark, sf_dir))
    return dictionary.table.withColumn("n_classes", F.lit(dictionary.n_classes))


ENCODE_LABELS_SQL = f"""
    SELECT photo_id, label_index FROM photos JOIN ({DICTIONARY_SQL}) USING (label)
"""


def encode_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode labels with the table's own dictionary; see ``last_quarantine`` for null labels."""
    photos_df = inputs.photos(spark, sf_dir).drop("content")
    is_unlabelled = F.col("label").isNull()
    _write_quarantine(
        photos_df.filter(is_unlabelled).withColumn("reason", F.lit(NO_LABEL)), "photos"
    )
    return (
        LabelDictionary.build(photos_df)
        .encode(photos_df.filter(~is_unlabelled))
        .drop("label")
    )


ENCODE_LABELS_SAVED_SQL = """
    SELECT DISTINCT upload_id,
           CASE WHEN u.label IS NULL THEN 'no_label'
                WHEN class_index IS NULL THEN 'unknown_label' ELSE 'ok' END AS status,
           class_index AS label_index
    FROM photo_uploads u LEFT JOIN classifier_heads h ON h.head = 'current' AND h.label = u.label
"""


def encode_labels_saved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode uploads with the current head's dictionary, quarantining null or unknown labels.

    A saved model's classes are fixed, so each upload's status is ok, no_label or unknown_label. To
    fail on the last two instead, use ``LabelDictionary.encode`` with ``strict``.
    """
    heads_df = inputs.table(spark, sf_dir, "classifier_heads")
    current_head_df = heads_df.filter(F.col("head") == inputs.CURRENT_HEAD)
    dictionary = LabelDictionary.of(
        current_head_df.withColumnRenamed("class_index", "label_index")
    )
    uploads_df = (
        inputs.table(spark, sf_dir, "photo_uploads")
        .select("upload_id", "label")
        .distinct()
    )
    encoded_df = dictionary.encode(uploads_df).withColumn(
        "reason", label_error_reason()
    )
    _write_quarantine(
        encoded_df.filter(F.col("reason").isNotNull()).drop("label_index"),
        "photo_uploads",
    )
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return encoded_df.select("upload_id", status, "label_index")


def last_quarantine(spark: SparkSession, table: str) -> CachedDataset:
    """Open the latest encoding run's rejected ``photos`` or ``photo_uploads`` rows and reasons."""
    for path in folders.iter_committed_dirs(spark, _quarantine_dir(spark), f"{table}-"):
        return CachedDataset.open(spark, path)
    raise FileNotFoundError(f"{_quarantine_dir(spark)} holds no quarantine of {table}")


def _write_quarantine(invalid_df: DataFrame, table: str) -> None:
    cache_dataset(
        invalid_df,
        _quarantine_dir(invalid_df.sparkSession),
        f"{table}-{time.time_ns()}",
    )


def _quarantine_dir(spark: SparkSession) -> str:
    return f"{folders.cache_root(spark).rstrip('/')}/{QUARANTINE}"
