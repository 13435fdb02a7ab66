"""Test mini-batch training against a sequential reference implementation."""

import math
from dataclasses import asdict
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from tests.support import descent
from tests.support.compare import assert_same_rows
from trainfeed.kernels.momentum import MomentumState, Optimizer
from trainfeed.operators import heads
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting import sums, workers
from trainfeed.operators.fitting.feeds import (
    read_blocks,
    store_feed,
    store_in_key_order,
)
from trainfeed.operators.fitting.minibatch import fit_head, fit_heads
from trainfeed.settings import default_settings

TRAIN = descent.make_blobs(53, "train")
VAL = descent.make_blobs(17, "val", seed=1, first_id=1)
ROW_BYTES = 32
SCHEDULE = Schedule(epochs=3, batch_size=4, workers=2)


def make_small_feed(spark, rows=TRAIN + VAL, n_shards=2, segment_rows=1000):
    df = descent.create_features_df(spark, rows)
    return store_in_key_order(df, "sample_id", 5, 3, n_shards, segment_rows * ROW_BYTES)


def assert_matches_reference(fit, schedule, **options):
    params, history = descent.fit(
        TRAIN,
        VAL,
        fit.optimizer.rate,
        schedule.epochs,
        schedule.workers,
        schedule.batch_size,
        n_classes=3,
        decay_every=fit.optimizer.decay_every,
        **options,
    )
    np.testing.assert_allclose(fit.head.params, params, atol=1e-12)
    reports = [asdict(report) for report in fit.epochs]
    assert_same_rows(reports, descent.select_columns(history, reports[0]))


def test_two_steps_produce_expected_weights():
    model = MomentumState.at_zero(2, 2)
    features = np.eye(2)[None]
    losses = [
        model.train(features, np.array([[0, 1]]), 0.1, 0.9)[0] / 2 for _ in range(2)
    ]
    np.testing.assert_allclose(losses, [0.693147, 0.668460], atol=1e-6)
    np.testing.assert_allclose(model.params[0, 0], 0.071875, atol=1e-6)


@pytest.mark.parametrize(
    ("schedule", "segment_rows", "method"),
    [
        pytest.param(Schedule(3, 4, 1), 7, "relay", id="relay"),
        pytest.param(Schedule(3, 4, 2), 7, "workers", id="uneven shards"),
        pytest.param(Schedule(2, 7, 3), 11, "workers", id="repeated validation rows"),
        pytest.param(Schedule(2, 40, 1), 5, "workers", id="batches wider than a task"),
    ],
)
def test_multi_segment_fit_matches_reference(spark, schedule, segment_rows, method):
    optimizers = [Optimizer(0.05), Optimizer(0.2, decay_every=1)]
    with make_small_feed(spark, n_shards=6, segment_rows=segment_rows) as feed:
        fits = fit_heads(feed, optimizers, schedule, method=method)
    assert not Path(feed.path).exists()
    for fit in fits:
        assert_matches_reference(fit, schedule)


def test_each_step_runs_one_task_per_worker_reading_only_its_shard(
    spark, monkeypatch, tmp_path
):
    def spy_sum_of_tasks(spark, assignments, task_fn, length):
        def record_and_run(assignment):
            blocks = [
                block for _, path in assignment.files for block in read_blocks(path)
            ]
            shard_ids = {
                int(position) % 3 for block in blocks for position in block.positions
            }
            task = TaskContext.get()
            Path(tmp_path, f"{task.stageId():09d}-{task.partitionId()}").write_text(
                str(shard_ids)
            )
            return task_fn(assignment)

        return sums.sum_of_tasks(spark, assignments, record_and_run, length)

    monkeypatch.setattr(workers, "sum_of_tasks", spy_sum_of_tasks)
    with make_small_feed(spark, n_shards=3) as feed:
        fits = fit_heads(feed, [Optimizer(0.1), Optimizer(0.2)], Schedule(2, 8, 3))
        with pytest.raises(ValueError, match="one worker"):
            fit_head(feed, schedule=Schedule(2, 8, 3), method="relay")
    assert_matches_reference(fits[1], Schedule(2, 8, 3))
    n_steps, n_validations = 4, 1
    shards_read = [path.read_text() for path in sorted(tmp_path.iterdir())]
    assert shards_read == ["{0}", "{1}", "{2}"] * (n_steps + n_validations)


def test_tree_aggregated_gradients_match_reference(spark, monkeypatch):
    monkeypatch.setattr(sums, "MAX_COLLECTED_VALUES", 0)
    with make_small_feed(spark, n_shards=6) as feed:
        assert_matches_reference(
            fit_head(feed, Optimizer(0.1), Schedule(1, 4, 6)), Schedule(1, 4, 6)
        )


def test_heads_exceeding_parameter_limit_are_fitted_in_groups(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(heads, "MAX_PARAMETERS", 2 * 18)
    optimizers = [Optimizer(n / 50) for n in range(1, 6)]
    schedule = Schedule(2, 26, 2)
    with make_small_feed(spark) as feed:
        fits = fit_heads(feed, optimizers, schedule, str(tmp_path))
    assert [fit.optimizer for fit in fits] == optimizers
    for fit in fits:
        assert_matches_reference(fit, schedule)


def test_range_read_selects_only_overlapping_segments(spark):
    with make_small_feed(spark, segment_rows=10) as feed:
        segment_reads = [
            r.stored_as(feed.cycles["train"])
            for r in feed.visits("train", range(24, 28), 2)
        ]
        paths = [
            path for read in segment_reads for path in feed.paths("train", read, [0])
        ]
    assert [Path(path).parts[-3] for path in paths] == [
        "segment=4",
        "segment=5",
        "segment=0",
    ]


@pytest.mark.parametrize("segment_rows", [9, 1000])
def test_each_pass_reads_its_own_augmented_rows(spark, segment_rows):
    rows_by_pass = [
        descent.make_blobs(53, "train", seed=10 + pass_index) for pass_index in range(3)
    ]
    rows = []
    for pass_index, pass_rows in enumerate(rows_by_pass):
        rows += [
            row | {"lap": pass_index, "position": pos}
            for pos, row in enumerate(pass_rows)
        ]
    rows += [row | {"lap": 0, "position": pos} for pos, row in enumerate(VAL)]
    df = descent.create_features_df(spark, rows, ", lap int, position bigint")
    with store_feed(df, 5, 3, 2, segment_rows * ROW_BYTES) as feed:
        assert_matches_reference(
            fit_head(feed, Optimizer(0.1), SCHEDULE), SCHEDULE, laps=rows_by_pass
        )


def test_task_retry_does_not_change_fit(spark, monkeypatch):
    class FailOnceOptimizer(Optimizer):
        def rate_at(self, epoch, workers=1):
            task = TaskContext.get()
            if task and task.attemptNumber() == 0 and epoch == 1:
                raise RuntimeError("lost halfway")
            return super().rate_at(epoch, workers)

    def sum_with_worker_failure(spark, assignments, task_fn, length):
        def run_or_fail(assignment):
            if (assignment.worker, TaskContext.get().attemptNumber()) == (1, 0):
                raise RuntimeError("lost")
            return task_fn(assignment)

        return sums.sum_of_tasks(spark, assignments, run_or_fail, length)

    monkeypatch.setattr(workers, "sum_of_tasks", sum_with_worker_failure)
    with make_small_feed(spark) as feed:
        for schedule, method in (
            (Schedule(3, 4), "relay"),
            (Schedule(2, 12, 2), "workers"),
        ):
            assert_matches_reference(
                fit_head(feed, FailOnceOptimizer(0.1), schedule, method=method),
                schedule,
            )


def test_rejects_checkpoint_when_features_differ_but_labels_match(spark, tmp_path):
    modified_train = [*TRAIN[:-1], TRAIN[-1] | {"features": [0.0] * 5}]
    with make_small_feed(spark) as feed:
        fit_head(feed, Optimizer(0.1), Schedule(1, 26, 2), str(tmp_path))
    with make_small_feed(spark, modified_train + VAL) as feed, pytest.raises(
        ValueError, match="another run"
    ):
        fit_head(feed, Optimizer(0.1), Schedule(1, 26, 2), str(tmp_path))


def test_rerun_resumes_from_last_complete_checkpoint(spark, tmp_path):
    with make_small_feed(spark) as feed:
        fit_head(feed, Optimizer(0.1), Schedule(2, 4, 2), str(tmp_path))
        incomplete_dir = tmp_path / "epoch-000003-stopped"
        incomplete_dir.mkdir()
        (incomplete_dir / "state.npy").write_bytes(b"")
        for schedule in (SCHEDULE, SCHEDULE, Schedule(1, 4, 2)):
            assert_matches_reference(
                fit_head(feed, Optimizer(0.1), schedule, str(tmp_path)), schedule
            )
        complete_dirs = set(tmp_path.iterdir()) - {incomplete_dir}
        epochs = sorted(path.name.split("-")[1] for path in complete_dirs)
        assert epochs == ["000001", "000002", "000003"]
        with pytest.raises(ValueError, match="another run"):
            fit_head(feed, Optimizer(0.2), SCHEDULE, str(tmp_path))


def test_fit_resumes_with_different_block_boundaries(spark, tmp_path):
    with make_small_feed(spark) as feed:
        fit_head(feed, Optimizer(0.1), Schedule(2, 4, 2), str(tmp_path))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        rechunked_feed = make_small_feed(spark, segment_rows=8)
    with rechunked_feed as feed:
        assert_matches_reference(
            fit_head(feed, Optimizer(0.1), SCHEDULE, str(tmp_path)), SCHEDULE
        )


def test_diverging_fit_does_not_affect_other_fits(spark):
    with make_small_feed(spark) as feed:
        diverged, stable = fit_heads(
            feed, [Optimizer(math.inf), Optimizer(0.1)], SCHEDULE
        )
    assert not math.isfinite(diverged.epochs[-1].val_loss)
    assert_matches_reference(stable, SCHEDULE)


@pytest.mark.parametrize(
    ("rows", "n_shards", "message"),
    [
        ([], 2, "do not fill a step"),
        (TRAIN[:7] + VAL, 2, "do not fill a step"),
        (TRAIN + VAL[:1], 2, "empty shard"),
        (TRAIN + VAL, 3, "cannot share"),
    ],
)
def test_too_few_rows_or_incompatible_shard_count_raises(
    spark, rows, n_shards, message
):
    with make_small_feed(spark, rows, n_shards) as feed, pytest.raises(
        ValueError, match=message
    ):
        fit_head(feed, schedule=SCHEDULE)
