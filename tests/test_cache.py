import pickle
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from trainfeed.plans.datasets import prepare_datasets
from trainfeed.queries import inputs
from trainfeed.runtime import ship_package
from trainfeed.sources import folders
from trainfeed.sources.cache import CachedDataset, cache_dataset, cache_splits
from trainfeed.sources.tables import TableError, read_labelled, select_labelled


@pytest.fixture
def handles(spark, tmp_path):
    df = spark.range(10).select(
        "id",
        F.when(F.col("id") < 7, "train").when(F.col("id") < 9, "val").alias("split"),
        (F.col("id") % 2).cast("int").alias("shard"),
        F.expr("id % 7 div 2").alias("local_pos"),
        F.expr("id div 4").alias("stretch"),
    )
    df = df.repartition("stretch")
    return cache_splits(df, ["train", "val", "test"], str(tmp_path), n_shards=2)


def test_handles_report_row_counts_and_reopen_without_source(spark, handles):
    sizes = {name: len(handle) for name, handle in handles.items()}
    assert sizes == {"train": 7, "val": 2, "test": 0}
    for handle in handles.values():
        assert CachedDataset.open(spark, handle.path) == handle
        assert pickle.loads(pickle.dumps(handle)) == handle
        assert handle.read(spark).count() == len(handle)


def test_shard_is_read_from_its_partition_directory(spark, handles):
    rows = (
        handles["train"]
        .read(spark, shard=1)
        .select("id", F.input_file_name())
        .collect()
    )
    assert sorted(key for key, _ in rows) == [1, 3, 5]
    assert all("/shard=1/" in file_name for _, file_name in rows)
    for shard in (-1, 2):
        with pytest.raises(ValueError, match="does not exist"):
            handles["train"].read(spark, shard)


def test_workers_read_shards_through_handle(spark, handles):
    train = handles["train"]

    def read_shard_ids(shard):
        batches = train.read_batches(2, shard)
        return [key for batch in batches for key in batch["id"].to_pylist()]

    ship_package(spark)
    assert spark.sparkContext.range(2).map(read_shard_ids).collect() == [
        [0, 2, 4, 6],
        [1, 3, 5],
    ]


def test_delete_removes_only_the_dataset_directory(spark, handles, tmp_path):
    handles["train"].delete(spark)
    assert not Path(handles["train"].path).exists()
    assert handles["val"].read(spark).count() == 2
    for non_cache_path in (str(tmp_path), f"{handles['val'].path}/.."):
        with pytest.raises(PermissionError):
            replace(handles["val"], path=non_cache_path).delete(spark)


def test_open_rejects_incomplete_write(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "stopped"))
    with pytest.raises(FileNotFoundError, match="never finished"):
        CachedDataset.open(spark, str(tmp_path / "stopped"))


def test_cache_dir_is_configurable_and_defaults_to_checkpoint_dir(spark, tmp_path):
    assert cache_dataset(spark.range(1)).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    spark.conf.set(folders.CACHE_DIR_SETTING, tmp_path.as_uri())
    try:
        assert cache_dataset(spark.range(1)).path.startswith(tmp_path.as_uri())
    finally:
        spark.conf.unset(folders.CACHE_DIR_SETTING)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_invalid_format_or_schema_raises_table_error(spark, small_dir):
    photos_df = inputs.photos(spark, small_dir)
    for table_format in ("no_such_format", "orc"):
        with pytest.raises(TableError, match=table_format):
            read_labelled(
                spark, inputs.table_path(small_dir, "photos"), "photo_id", table_format
            )
    with pytest.raises(TableError, match="lacks .*label"):
        select_labelled(photos_df.drop("label"), "photo_id")
    with pytest.raises(TableError, match="must be binary"):
        select_labelled(photos_df.withColumn("content", F.lit("text")), "photo_id")


def test_temporary_checkpoints_are_deleted_on_exit_even_after_error(spark):
    def all_exist(files):
        return all(folders.exists(spark, path) for path in files)

    before = folders.checkpoint_table(spark.range(3), "before").inputFiles()
    with pytest.raises(RuntimeError, match="stopped"), folders.temporary_checkpoints(
        spark
    ):
        with folders.temporary_checkpoints(spark):
            inner = folders.checkpoint_table(spark.range(3), "inner").inputFiles()
        outer = folders.checkpoint_table(spark.range(3), "outer").inputFiles()
        assert all_exist(outer) and not all_exist(inner)
        raise RuntimeError("stopped")
    after = folders.checkpoint_table(spark.range(3), "after").inputFiles()
    assert all_exist(before) and all_exist(after) and not all_exist(outer)
