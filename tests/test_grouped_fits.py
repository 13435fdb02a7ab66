import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import descent
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_records,
)
from trainfeed.kernels.momentum import Optimizer
from trainfeed.operators import lookup
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting import grouped_full_batch
from trainfeed.operators.fitting.grouped import fit_groups
from trainfeed.queries.fitting import fit_collections_full_batch, fit_per_collection
from trainfeed.settings import default_settings
from trainfeed.sources import folders


def fit_groups_sequentially(rows, batch=32, **options):
    heads, summary = {}, []
    for collection_id in {row["collection_id"] for row in rows} - {None}:
        group_rows = [row for row in rows if row["collection_id"] == collection_id]
        train, val = (
            [row for row in group_rows if row["split"] == split]
            for split in ("train", "val")
        )
        if len(train) >= batch:
            heads[collection_id], history = descent.fit(
                train, train[:1], batch=batch, **options
            )
            val_loss = (
                descent.evaluate_head(heads[collection_id], val)[0] if val else None
            )
            (final_metrics,) = descent.select_columns(
                history[-1:], ["train_loss", "weight_norm"]
            )
            sizes = {
                "collection_id": collection_id,
                "n_train": len(train),
                "n_val": len(val),
            }
            summary.append(sizes | final_metrics | {"val_loss": val_loss})
    return heads, summary


@pytest.mark.parametrize("broadcast_rows", [lookup.BROADCAST_ROWS, 1])
def test_multi_segment_groups_match_sequential_fits(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    rows = []
    for group, sizes in enumerate(
        [(39, 45), (20, 0), (31, 3), (19, 25), (4, 1), (3, 30), (0, 2)]
    ):
        for split, size in zip(("train", "val"), sizes):
            seed = len(rows)
            rows += descent.make_blobs(
                size, split, seed, first_id=10 * seed, collection_id=group
            )
    df = descent.create_features_df(spark, rows, ", collection_id bigint")
    options = {
        "optimizer": Optimizer(0.1),
        "schedule": Schedule(3, 4),
        "segment_bytes": 320,
    }
    fits = fit_groups(df, "collection_id", "sample_id", 5, 3, **options)

    heads, expected = fit_groups_sequentially(
        rows, batch=4, rate=0.1, epochs=3, n_classes=3
    )
    assert_same_rows(collect_records(fits.summary), expected)
    actual = collect_by_key(fits.heads, "collection_id")
    assert actual.keys() == heads.keys()
    for group, head in actual.items():
        np.testing.assert_allclose(
            np.column_stack([head["weights"], head["biases"]]), heads[group]
        )


def assert_full_batch_fits(heads_df, rows, **options):
    actual = collect_by_key(heads_df, "collection_id")
    assert actual.keys() == {row["collection_id"] for row in rows} - {None}
    for group, head in actual.items():
        group_rows = [row for row in rows if row["collection_id"] == group]
        params, history = descent.fit(
            group_rows, group_rows, 0.01, batch=len(group_rows), **options
        )
        np.testing.assert_allclose(
            np.c_[head["weights"], head["biases"]], params, atol=1e-12
        )
        assert head["n_train"] == len(group_rows)
        assert head["train_loss"] == pytest.approx(history[-1]["train_loss"])


def test_large_group_gradient_is_aggregated_across_tasks(spark, monkeypatch):
    def spy_sum_by_group(sums_df, *args):
        task_counts.append(
            sums_df.filter("group = 1")
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
        return sum_by_group(sums_df, *args)

    task_counts = []
    sum_by_group = grouped_full_batch.map_sorted_groups
    monkeypatch.setattr(grouped_full_batch, "map_sorted_groups", spy_sum_by_group)
    rows = descent.make_blobs(200, "train", collection_id=1) + descent.make_blobs(
        1, "train", collection_id=2
    )
    df = descent.create_features_df(spark, rows, ", collection_id bigint")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        heads_df = grouped_full_batch.fit_groups_full_batch(
            df, "collection_id", "sample_id", 5, 3, n_steps=2, slice_bytes=320
        )
    assert_full_batch_fits(heads_df, rows, epochs=2, n_classes=3)
    assert len(task_counts) == 2 and min(task_counts) > 2


def test_extra_steps_add_no_shuffles_or_writes_for_small_groups(spark, monkeypatch):
    def spy_write_table(output_df, *args):
        shuffle_counts.append(
            get_physical_plan(output_df).count("Exchange hashpartitioning")
        )
        write_table(output_df, *args)

    write_table = folders.write_table
    shuffles_by_steps = {1: [], 4: []}
    monkeypatch.setattr(folders, "write_table", spy_write_table)
    rows = [
        row | {"collection_id": i % 7}
        for i, row in enumerate(descent.make_blobs(60, "train"))
    ]
    df = descent.create_features_df(spark, rows, ", collection_id bigint")
    for n_steps, shuffle_counts in shuffles_by_steps.items():
        heads_df = grouped_full_batch.fit_groups_full_batch(
            df, "collection_id", "sample_id", 5, 3, n_steps
        )
        assert_full_batch_fits(heads_df, rows, epochs=n_steps, n_classes=3)
    assert shuffles_by_steps[1] == shuffles_by_steps[4]
