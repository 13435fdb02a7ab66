"""Reading, validating, splitting and caching the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.functions.vectors import is_valid_row
from trainfeed.operators.labels import NO_LABEL, LabelDictionary
from trainfeed.operators.sampling import (
    TRAIN,
    VAL,
    assign_split,
    limit_by_key,
    partition_splits,
)
from trainfeed.plans import datasets, preprocess, refresh
from trainfeed.queries import inputs
from trainfeed.queries.inputs import DICTIONARY_SQL, VALID_VECTOR_SQL, SPLIT_SQL
from trainfeed.sources import folders
from trainfeed.sources.cache import cache_splits
from trainfeed.sources.tables import read_labelled, select_labelled
from trainfeed.sources.versioned import get_snapshot

SUBSET_SIZES = (1000, 100)

SCAN_TABLE_SQL = "SELECT photo_id, content, label FROM photos"


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the key, binary content and label of every photo, unchanged.

    Every photo job starts from this scan. It fails fast if a required column is missing.
    """
    return read_labelled(
        spark, inputs.table_path(sf_dir, "photos"), "photo_id", "parquet"
    )


SCAN_VERSIONED_TABLE_SQL = """
    SELECT row_id, picture_id, content, label FROM album_rows WHERE file_id IN (
        SELECT file_id FROM album_log GROUP BY file_id HAVING arg_max(action, version) = 'add'
    )
"""


def scan_versioned_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the album's current snapshot: rows from files whose latest log action is ``add``."""
    album_df, log_df = (
        inputs.table(spark, sf_dir, name) for name in ("album_rows", "album_log")
    )
    return get_snapshot(album_df, log_df).drop("file_id")


def cache_photo_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cache the valid photos as two shards per split, and read each shard back separately.

    Each row includes the photo's position within its shard and the size of its cached split.
    """
    photos_df = inputs.photos(spark, sf_dir)
    prepared = datasets.prepare_datasets(photos_df, "photo_id", workers=inputs.WORKERS)
    shard_dfs = (
        dataset.read(spark, shard).select(
            *(
                "photo_id",
                F.lit(split).alias("split"),
                "shard",
                "local_pos",
                "label_index",
            ),
            *("content", F.lit(len(dataset)).cast("long").alias("set_size")),
        )
        for split, dataset in ((TRAIN, prepared.train), (VAL, prepared.val))
        for shard in range(dataset.n_shards)
    )
    return reduce(DataFrame.union, shard_dfs)


SELECT_COLUMNS_SQL = "SELECT upload_id, content, label FROM photo_uploads"


def select_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the upload columns needed for training: key, binary content and label."""
    return select_labelled(inputs.table(spark, sf_dir, "photo_uploads"), "upload_id")


def validate_photos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the photos up front to catch records that would break training.

    Writes both the valid and the quarantined photos. Returns one row per photo with its content
    status (ok, missing, empty, not_png or corrupt) and the ``has_label`` and ``usable`` flags.
    """
    valid, quarantine = preprocess.validate(inputs.photos(spark, sf_dir), "photo_id")
    reason = F.col("reason")
    return (
        valid.read(spark)
        .unionByName(quarantine.read(spark))
        .select(
            "photo_id",
            F.when(reason != NO_LABEL, reason).otherwise("ok").alias("content_status"),
            F.col("label").isNotNull().alias("has_label"),
            reason.isNull().alias("usable"),
        )
    )


PREPARE_DATASETS_SQL = f"""
    SELECT label, label_index, count(content) AS n_rows,
           coalesce(sum(octet_length(content)), 0)::bigint AS n_bytes,
           count(content) FILTER ({SPLIT_SQL} = 'train') AS n_train,
           count(content) FILTER ({SPLIT_SQL} = 'val') AS n_val
    FROM ({DICTIONARY_SQL}) JOIN photos USING (label)
    GROUP BY ALL
"""


def prepare_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cache the label dictionary and a 90/10 split of the photos for downstream jobs.

    Files are not decoded; only photos without a label or content are quarantined. Returns the row
    and byte counts written per label, which reveals classes that are missing from a split.
    """
    prepared = datasets.prepare_datasets(
        inputs.photos(spark, sf_dir), "photo_id", codec=None
    )
    counts_df = (
        prepared.read(spark, TRAIN)
        .unionByName(prepared.read(spark, VAL))
        .groupBy("label_index")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.length("content")).alias("n_bytes"),
            *(
                F.count_if(F.col("split") == split).alias(f"n_{split}")
                for split in (TRAIN, VAL)
            ),
        )
    )
    label_counts_df = prepared.labels.read(spark).join(counts_df, "label_index", "left")
    return label_counts_df.select("label", *counts_df.columns).fillna(
        0, counts_df.columns
    )


MATERIALIZE_SQL = """
    SELECT sample_id, split, label_index, features, count(*) OVER (PARTITION BY split) AS set_size
    FROM feature_vectors WHERE split IN ('train', 'val')
"""


def materialize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cache the training and validation vectors, and read both cached datasets back.

    Values are returned unchanged, including invalid ones, along with each dataset's reported size.
    """
    columns = ["sample_id", "split", "label_index", "features"]
    vectors_df = inputs.table(spark, sf_dir, "feature_vectors").select(*columns)
    split_dfs = (
        dataset.read(spark)
        .withColumn("split", F.lit(split))
        .select(*columns, F.lit(len(dataset)).cast("long").alias("set_size"))
        for split, dataset in cache_splits(vectors_df, [TRAIN, VAL]).items()
    )
    return reduce(DataFrame.unionByName, split_dfs)


REFRESH_CACHE_SQL = """
    WITH latest AS (
        SELECT * FROM photo_uploads
        QUALIFY row_number() OVER (
            PARTITION BY photo_id ORDER BY sent_at DESC NULLS LAST, upload_id DESC) = 1
    )
    SELECT photo_id, label, content, NULL::bigint AS upload_id, 'kept' AS origin
    FROM photos ANTI JOIN latest USING (photo_id)
    UNION ALL
    SELECT photo_id, label, content, upload_id,
           CASE WHEN photo_id IN (SELECT photo_id FROM photos) THEN 'replaced' ELSE 'added' END
    FROM latest
"""


def refresh_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cache the photos, upsert each photo's latest upload into the cache, and read it back.

    Uploads are ranked by ``sent_at``, with ties broken by highest ``upload_id``, so arrival order
    does not matter. ``origin`` records whether a photo was kept, replaced or added.
    """
    path = folders.new_dir_path(spark, "photos", folders.cache_root(spark))
    cache = refresh.create_photo_cache(inputs.photos(spark, sf_dir), path)
    refresh.merge_uploads(cache, inputs.table(spark, sf_dir, "photo_uploads"))
    return cache.read().select("photo_id", "label", "content", "upload_id", "origin")


RANDOM_SPLIT_SQL = f"SELECT photo_id, label, {SPLIT_SQL} AS split FROM photos"


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign photos to a deterministic 90/10 train/validation split without a shuffle."""
    split = assign_split("photo_id").alias("split")
    return inputs.photos(spark, sf_dir).select("photo_id", "label", split)


LIMIT_ROWS_SQL = " UNION ALL ".join(f"""
    (SELECT {size} AS row_limit, photo_id, label, label_index, octet_length(content) AS n_bytes
     FROM photos LEFT JOIN ({DICTIONARY_SQL}) USING (label) ORDER BY photo_id LIMIT {size})
    """ for size in SUBSET_SIZES)


def limit_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return subsets of the first 1,000 and 100 photos by ID, for quick experiments.

    Labels are indexed over the whole table, so a subset's class indices match those of a full run.
    """
    photos_df = inputs.photos(spark, sf_dir)
    sizes_df = photos_df.select(
        "photo_id", "label", F.length("content").cast("long").alias("n_bytes")
    )
    subset_dfs = (
        limit_by_key(sizes_df, "photo_id", size).withColumn("row_limit", F.lit(size))
        for size in SUBSET_SIZES
    )
    encoded_df = LabelDictionary.build(photos_df).encode(
        reduce(DataFrame.unionByName, subset_dfs)
    )
    return encoded_df.select("row_limit", "photo_id", "label", "label_index", "n_bytes")


DATASET_SIZE_SQL = f"""
    SELECT split, count(*) AS n_rows, count(class) AS n_sound, count(DISTINCT class) AS n_classes
    FROM (
        SELECT split,
               CASE WHEN label_index BETWEEN 0 AND 29 AND {VALID_VECTOR_SQL} THEN label_index END
                   AS class
        FROM feature_vectors WHERE split IS NOT NULL
    )
    GROUP BY split
"""


def dataset_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows, valid rows and classes per split, which determine step count and head size."""
    valid_class = F.when(
        is_valid_row(inputs.FEATURE_DIM, inputs.N_CLASSES), F.col("label_index")
    )
    return (
        inputs.table(spark, sf_dir, "feature_vectors")
        .filter(F.col("split").isNotNull())
        .select("split", valid_class.alias("class"))
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("class").alias("n_sound"),
            F.count_distinct("class").alias("n_classes"),
        )
    )


def repartition_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition each split into one partition per worker, and report each row's partition ID."""
    vectors_df = inputs.table(spark, sf_dir, "feature_vectors")
    vectors_df = vectors_df.withColumn("n_values", F.array_size("features"))
    partition_id = F.spark_partition_id().alias("partition_index")
    partitioned_dfs = (
        split_df.select("sample_id", "split", "n_values", partition_id)
        for split_df in partition_splits(
            vectors_df, [TRAIN, VAL], inputs.WORKERS
        ).values()
    )
    return reduce(DataFrame.unionByName, partitioned_dfs)
