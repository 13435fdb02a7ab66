"""Test sharded dataset caching and user-defined batch transforms."""

from itertools import cycle, islice

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import descent
from tests.support.compare import collect_by_key, read_table_records
from tests.support.photos import usable
from trainfeed.operators.batching import Schedule
from trainfeed.operators.feeding import cache_in_key_order, transformed_batches
from trainfeed.operators.transforms import Field, tensor_shape
from trainfeed.plans.datasets import prepare_datasets
from trainfeed.queries import inputs
from trainfeed.queries.datasets import cache_photo_shards
from trainfeed.settings import default_settings


@pytest.fixture(scope="module")
def sets(spark):
    df = spark.range(60).selectExpr("id", "if(id < 57, 'train', 'val') AS split")
    return cache_in_key_order(df, "id", ["train", "val"], workers=2, stretch_rows=8)


def test_photo_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, small_dir
):
    actual = collect_by_key(cache_photo_shards(spark, small_dir), "photo_id")
    contents = {
        row["photo_id"]: row["content"]
        for row in read_table_records(small_dir, "photos")
    }
    expected = {
        key: (index, contents[key]) for key, (index, _) in usable(small_dir).items()
    }
    assert {
        key: (row["label_index"], row["content"]) for key, row in actual.items()
    } == expected

    repartitioned = prepare_datasets(
        inputs.photos(spark, small_dir).repartition(7), "photo_id"
    )
    for split, handle in (("train", repartitioned.train), ("val", repartitioned.val)):
        for shard in range(2):
            batches = handle.read_batches(32, shard)
            keys = [key for batch in batches for key in batch["photo_id"].tolist()]
            assert len(keys) == len(range(shard, len(handle), 2))
            columns = "split", "shard", "local_pos", "set_size"
            assignments = [[actual[key][column] for column in columns] for key in keys]
            assert assignments == [
                [split, shard, pos, len(handle)] for pos in range(len(keys))
            ]


@pytest.mark.parametrize(
    "schedule", [Schedule(12, 3, 2), Schedule(3, 13, 2), Schedule(2, 5, 3)]
)
def test_batches_span_files_and_scans_and_wrap_around_shard(spark, sets, schedule):
    def scale(batch, factor):
        return batch.assign(scaled=batch["id"] * factor)

    transform_args = [Field("scaled", np.int64)], ["scaled"], {"factor": 10}
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        batches_df = transformed_batches(
            spark, sets, schedule, scale, *transform_args, shard=1
        )
        batches = sorted(batches_df.collect())
    assert tensor_shape(batches_df, "scaled") == ()
    for split, ids in (("train", range(57)), ("val", range(57, 60))):
        id_cycle, steps = cycle(ids[1 :: schedule.workers]), schedule.steps(
            split, len(ids)
        )
        assert [tuple(batch) for batch in batches if batch.split == split] == [
            (
                split,
                epoch,
                1,
                step,
                [10 * key for key in islice(id_cycle, schedule.batch_size)],
            )
            for epoch, step in np.ndindex(schedule.epochs, steps)
        ]


@pytest.mark.parametrize(
    ("cell", "message"),
    [([1.0] * 3, "declared with shape"), (None, "not null"), (["a"] * 4, "cast")],
)
def test_transform_output_violating_schema_raises(spark, sets, cell, message):
    def add_grid_column(batch):
        return batch.assign(grid=[cell] * len(batch))

    transform_args = [Field("grid", np.float32, (2, 2))], ["grid"]
    with pytest.raises(PySparkException, match=message):
        transformed_batches(
            spark, sets, Schedule(1, 4, 2), add_grid_column, *transform_args
        ).collect()
