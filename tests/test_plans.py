"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re
from dataclasses import replace

import pytest

from tests.support.compare import get_physical_plan
from trainfeed import runtime
from trainfeed.operators.batching import Schedule
from trainfeed.operators.pictures.steps import Step
from trainfeed.plans.batches import tensor_batches
from trainfeed.plans.datasets import prepare_datasets
from trainfeed.plans.preprocess import preprocess
from trainfeed.plans.recipes import CHANNEL_FIRST
from trainfeed.queries import datasets, inputs, labels, pictures, runs, scoring, tuning
from trainfeed.settings import default_settings
from trainfeed.sources import folders


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Disable small-table optimisations in both Spark and the library."""
    monkeypatch.setattr(runtime, "FULL_TASK_BYTES", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        datasets.random_split,
        datasets.limit_rows,
        datasets.refresh_cache,
        labels.encode_labels,
        pictures.image_decode,
        pictures.image_random_resized_crop,
        scoring.linear_logits,
        scoring.cross_entropy,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, small_dir, query):
    assert count_shuffles(get_physical_plan(query(spark, small_dir))) == 0


def test_tensor_plan_uses_one_python_stage_and_one_broadcast_join(spark, small_dir):
    prepared = preprocess(
        inputs.photos(spark, small_dir), "photo_id", CHANNEL_FIRST, "train"
    )
    plan = get_physical_plan(prepared.tensors)
    assert (plan.count("MapInArrow"), plan.count("BroadcastHashJoin")) == (1, 1)
    assert count_shuffles(plan) == 0


def test_tensors_are_computed_lazily(spark, small_dir):
    class FailingStep(Step):
        def __call__(self, planes, rng):
            raise AssertionError("a tensor was made")

    recipe = replace(CHANNEL_FIRST, eval_steps=(FailingStep(),))
    assert (
        preprocess(
            inputs.photos(spark, small_dir), "photo_id", recipe
        ).quarantine.count()
        > 0
    )


def test_images_are_shuffled_once_between_source_table_and_worker_batches(
    spark, small_dir, monkeypatch
):
    def write_table_spy(df, *args):
        write_plans.append(get_physical_plan(df))
        write_table(df, *args)

    write_plans, write_table = [], folders.write_table
    monkeypatch.setattr(folders, "write_table", write_table_spy)
    splits = prepare_datasets(inputs.photos(spark, small_dir), "photo_id")
    plan = get_physical_plan(
        tensor_batches(spark, splits, CHANNEL_FIRST, Schedule(workers=2), shard=1)
    )
    assert (sum(map(count_shuffles, write_plans)), count_shuffles(plan)) == (1, 0)
    pruned_scans = re.findall(r"PartitionFilters: \[[^]]*shard#\d+ = 1", plan)
    assert len(pruned_scans) == plan.count("FileScan") == 2


@pytest.mark.parametrize("query", [datasets.random_split, labels.encode_labels])
def test_label_queries_prune_content_column(spark, small_dir, query):
    assert "content" not in get_physical_plan(query(spark, small_dir))


def test_limit_rows_pushes_filter_down_to_scan(spark, small_dir):
    assert "LessThanOrEqual(photo_id" in get_physical_plan(
        datasets.limit_rows(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.evaluate_sharded,
        scoring.head_gradient,
        runs.training_history,
        tuning.propose_next_rates,
    ],
)
def test_plan_has_no_single_partition_stage_or_cross_join(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(
        r"SinglePartition|Coalesce 1\b|CartesianProduct|NestedLoopJoin", plan
    )


def test_default_settings_respect_session_config_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "1m"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "1m",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
