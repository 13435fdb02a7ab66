"""Check that expensive image jobs run in enough tasks to use every core. Photos are synthetic."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.photos import TINY_CHANNEL_FIRST, MeanColourNetwork
from tests.support.sized import write_photos
from trainfeed import runtime
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting import feeds
from trainfeed.operators.transforms import Field
from trainfeed.plans import classifier
from trainfeed.plans.batches import Consumer, tensor_batches
from trainfeed.plans.datasets import prepare_datasets
from trainfeed.plans.preprocess import store_features
from trainfeed.queries import classifiers, inputs
from trainfeed.settings import default_settings

N_PHOTOS = 20_000


@pytest.fixture(scope="module")
def photos_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("photos")
    write_photos(data_dir, N_PHOTOS)
    return str(data_dir)


def assert_small_tasks(df, task_id_col):
    """Assert that every task processes less than half the average number of rows per core."""
    sizes = [
        size
        for _, size in df.select(task_id_col.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(sizes) < sum(sizes) / df.sparkSession.sparkContext.defaultParallelism / 2


@pytest.mark.parametrize(
    "query",
    [
        classifiers.train_classifier_chw,
        classifiers.tune_classifier_chw,
    ],
)
def test_training_features_are_extracted_in_small_tasks(
    spark, photos_dir, monkeypatch, query
):
    def check_and_store(numbered_df, *args, **kwargs):
        assert_small_tasks(numbered_df, F.spark_partition_id())
        return store_feed(numbered_df, *args, **kwargs)

    store_feed = classifier.store_feed
    monkeypatch.setattr(classifier, "store_feed", check_and_store)
    monkeypatch.setattr(classifiers, "CHANNEL_FIRST", TINY_CHANNEL_FIRST)
    monkeypatch.setattr(inputs, "network", lambda *_: MeanColourNetwork())
    assert query(spark, photos_dir).first().n_rows == N_PHOTOS


def test_each_feature_segment_is_packed_in_separate_task(spark, tmp_path, monkeypatch):
    def pack_segments_spy(*args):
        blocks_df = pack_segments(*args)
        assignments.update(
            blocks_df.select(
                F.spark_partition_id(), "split", "lap", "segment"
            ).collect()
        )
        return blocks_df

    pack_segments = feeds.pack_segments
    assignments = set()
    monkeypatch.setattr(feeds, "pack_segments", pack_segments_spy)
    monkeypatch.setattr(feeds, "rows_within", lambda *_: 100)
    write_photos(tmp_path, 300)
    assert classifiers.tune_classifier_chw(spark, str(tmp_path)).first().n_rows == 300
    assert (
        len({partition_id for partition_id, *_ in assignments})
        == len(assignments)
        == 5 * 3 + 1
    )


def test_batches_are_built_in_small_tasks_and_preserve_order(spark, photos_dir):
    splits = prepare_datasets(inputs.photos(spark, photos_dir), "photo_id")
    size_consumer = Consumer(lambda _, labels: [len(labels)], [Field("size", np.int32)])
    batches_df = tensor_batches(
        spark, splits, TINY_CHANNEL_FIRST, Schedule(1, 32, 2), consumer=size_consumer
    )
    assert_small_tasks(batches_df, F.spark_partition_id())
    shard_batches = sorted(
        batches_df.filter("split = 'train' AND shard = 1")
        .select("step", "keys")
        .collect()
    )
    stored_keys = [
        key
        for batch in splits.train.read_batches(999, 1)
        for key in batch["photo_id"].tolist()
    ]
    assert [key for _, keys in shard_batches for key in keys] == stored_keys[
        : len(splits.train) // 64 * 32
    ]


def test_large_table_features_are_stored_in_small_tasks(spark, photos_dir, monkeypatch):
    class PartitionIdNetwork(MeanColourNetwork):
        def pooled(self, tensor):
            return np.float32([TaskContext.get().partitionId()])

    monkeypatch.setattr(runtime, "FULL_TASK_BYTES", 0)
    photos_df = inputs.photos(spark, photos_dir)
    with default_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        stored = store_features(
            photos_df,
            "photo_id",
            TINY_CHANNEL_FIRST,
            PartitionIdNetwork(),
            augmented_epochs=2,
        )
    assert stored.features.count() == 2 * N_PHOTOS
    assert_small_tasks(stored.features, F.col("features")[0])
