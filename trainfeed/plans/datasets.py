"""Build a label dictionary and cached training and validation sets from a labelled photo table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.functions.draws import DEFAULT_SEED
from trainfeed.operators.feeding import cache_shards
from trainfeed.operators.labels import LabelDictionary
from trainfeed.operators.pictures.codecs import PNG, Codec, validate_photos
from trainfeed.operators.pictures.stage import augmentation_seed
from trainfeed.operators.positions import random_sort_columns, with_random_offsets
from trainfeed.operators.sampling import DEFAULT_SPLIT_WEIGHTS, TRAIN, VAL, assign_split
from trainfeed.runtime import TASKS_PER_CORE, estimate_size_bytes, repartition_if_small
from trainfeed.sources import folders
from trainfeed.sources.cache import CachedDataset, cache_splits
from trainfeed.sources.tables import select_labelled

QUARANTINE = "quarantine"
CHUNK_BYTES = 256 << 20
# Use multiple chunks per core only if each chunk still has about this many rows.
SMALL_CHUNK_ROWS = 1_024

_DATASET_NAMES = ("labels", TRAIN, VAL, QUARANTINE)


@dataclass(frozen=True)
class Datasets:
    """Handles to the cached datasets, which downstream jobs open by ``path``.

    ``labels`` holds the label dictionary. The other three hold the key, the raw file bytes,
    ``label`` and ``label_index``. The quarantine adds a ``reason``. The training and validation
    sets are stored by ``shard`` and ``local_pos``, and add each photo's augmentation ``seed``.
    """

    path: str
    key: str
    seed: int
    labels: CachedDataset
    train: CachedDataset
    val: CachedDataset
    quarantine: CachedDataset

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Datasets:
        """Open the datasets that ``prepare_datasets`` committed under ``path``."""
        manifest = folders.read_manifest(spark, path)
        datasets = [
            CachedDataset.open(spark, f"{path}/{manifest[name]}")
            for name in _DATASET_NAMES
        ]
        return cls(path, manifest["key"], manifest["seed"], *datasets)

    @property
    def n_classes(self) -> int:
        """The number of labels in the source table, including those with no valid photo."""
        return len(self.labels)

    @property
    def n_rows(self) -> int:
        """The number of valid photos."""
        return len(self.train) + len(self.val)

    def read(self, spark: SparkSession, split: str) -> DataFrame:
        """Return a split's ``split``, key, ``content``, ``label_index`` and read ``position``."""
        dataset = {TRAIN: self.train, VAL: self.val}[split]
        position_col = (F.col("local_pos") * dataset.n_shards + F.col("shard")).alias(
            "position"
        )
        split_col = F.lit(split).alias("split")
        photos_df = dataset.read_in_short_tasks(spark)
        return photos_df.select(
            split_col, self.key, "content", "label_index", position_col
        )

    def reading_order(self, spark: SparkSession) -> DataFrame:
        """Return ``split``, key, ``position`` and ``group_size`` without reading image bytes."""
        photos_df = self.read(spark, TRAIN).unionByName(self.read(spark, VAL))
        split_size = F.when(F.col("split") == TRAIN, len(self.train)).otherwise(
            len(self.val)
        )
        return photos_df.select(
            "split", self.key, "position", split_size.cast("long").alias("group_size")
        )

    def delete(self, spark: SparkSession) -> None:
        """Delete all four datasets. Only the run that wrote them may do so."""
        folders.remove_owned_dir(spark, self.path)


def prepare_datasets(
    table: DataFrame,
    key: str,
    cache_dir: str | None = None,
    codec: Codec | None = PNG,
    weights: Mapping[str, float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    workers: int = 2,
) -> Datasets:
    """Encode the labels, quarantine invalid photos, split the rest and cache the results.

    Each split is randomly ordered and sharded round-robin across ``workers``, so shard sizes differ
    by at most one row. Split and order depend only on ``seed`` and ``key``, which must be unique.
    Images stay encoded and are shuffled once. Without a codec they are not validated.
    """
    if set(weights) != {TRAIN, VAL}:
        raise ValueError(
            f"there must be a weight for {TRAIN!r} and for {VAL!r}: {dict(weights)}"
        )
    spark = table.sparkSession
    photos_df = select_labelled(table, key)
    split_col = F.when(
        F.col("reason").isNull(), assign_split(key, weights, seed)
    ).otherwise(QUARANTINE)
    path = folders.new_dir_path(
        spark, "datasets", cache_dir or folders.cache_root(spark)
    )

    label_dict = LabelDictionary.build(photos_df)
    validated_df = validate_photos(
        label_dict.encode(repartition_if_small(photos_df)), codec
    ).withColumn("split", split_col)
    with folders.temporary_dir(spark, "screened") as staging_dir:
        validated_df = folders.write_and_read_back(validated_df, staging_dir, "split")
        datasets = cache_splits(validated_df, [QUARANTINE], path)
        datasets |= _cache_by_shard(
            validated_df.drop("reason"), key, seed, workers, path
        )
    datasets["labels"] = label_dict.write(folders.subdir_path(path, "labels"))

    relative_paths = {
        name: dataset.path.removeprefix(f"{path}/")
        for name, dataset in datasets.items()
    }
    folders.write_manifest(spark, path, {"key": key, "seed": seed, **relative_paths})
    return Datasets(path, key, seed, **datasets)


def _cache_by_shard(
    validated_df: DataFrame, key: str, seed: int, workers: int, path: str
) -> dict[str, CachedDataset]:
    """Cache both splits by shard, in chunks of bounded size with at least one chunk per core."""
    usable_df = validated_df.filter(F.col("split") != QUARANTINE)
    n_rows = usable_df.count()
    n_cores = usable_df.sparkSession.sparkContext.defaultParallelism
    n_small_chunks = min(TASKS_PER_CORE * n_cores, n_rows // SMALL_CHUNK_ROWS)
    chunk_rows = (
        n_rows
        // max(
            n_cores, n_small_chunks, estimate_size_bytes(validated_df) // CHUNK_BYTES
        )
        + 1
    )
    seeded_df = usable_df.withColumn("seed", augmentation_seed(key, seed=seed))
    with_offsets_df = with_random_offsets(
        seeded_df, key, seed, ["split"], n_rows, chunk_rows // 2 + 1
    )
    return cache_shards(
        with_offsets_df,
        random_sort_columns(key, seed),
        [TRAIN, VAL],
        workers,
        chunk_rows,
        path,
    )
