"""Test synchronous data-parallel training with many small steps per job, using synthetic data."""

import math
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import BarrierTaskContext, BarrierTaskInfo, TaskContext

from tests.support import descent
from tests.support.sized import count_jobs, write_archive, write_photos
from tests.test_minibatch import (
    ROW_BYTES,
    SCHEDULE,
    VAL,
    assert_matches_reference,
    make_small_feed,
)
from trainfeed.kernels.momentum import Optimizer
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting import lockstep
from trainfeed.operators.fitting.feeds import read_blocks, store_feed
from trainfeed.operators.fitting.minibatch import fit_head, fit_heads
from trainfeed.queries import classifiers, fitting, tuning
from trainfeed.runtime import run_tasks_together


@pytest.mark.parametrize(
    "schedule", [Schedule(3, 4, 2), Schedule(2, 7, 3), Schedule(1, 4, 6)]
)
def test_fit_matches_reference_across_worker_and_job_counts(
    spark, monkeypatch, schedule
):
    monkeypatch.setattr(lockstep, "STEPS_PER_JOB", 7)
    optimizers = [Optimizer(math.inf), Optimizer(0.2, decay_every=1)]
    with make_small_feed(spark, n_shards=6, segment_rows=7) as feed:
        diverged, stable = fit_heads(feed, optimizers, schedule, method="lockstep")
    assert not math.isfinite(diverged.epochs[-1].val_loss)
    assert_matches_reference(stable, schedule)


def test_one_task_per_worker_reads_only_its_shard_on_every_pass(
    spark, monkeypatch, tmp_path
):
    def spy_run_tasks_together(spark, shards, task_fn):
        def record_and_run(shard):
            blocks = [
                b
                for _, paths in shard.segments
                for path in paths
                for b in read_blocks(path)
            ]
            shard_ids = {
                int(position) % 2 for block in blocks for position in block.positions
            }
            Path(tmp_path, str(TaskContext.get().taskAttemptId())).write_text(
                str(shard_ids)
            )
            return task_fn(shard)

        return run_tasks_together(spark, shards, record_and_run)

    monkeypatch.setattr(lockstep, "run_tasks_together", spy_run_tasks_together)
    rows_by_pass = [
        descent.make_blobs(53, "train", seed=10 + pass_index) for pass_index in range(3)
    ]
    rows = [
        row | {"lap": pass_index, "position": pos}
        for pass_index, pass_rows in [*enumerate(rows_by_pass), (0, VAL)]
        for pos, row in enumerate(pass_rows)
    ]
    df = descent.create_features_df(spark, rows, ", lap int, position bigint")
    with store_feed(df, 5, 3, 2, 26 * ROW_BYTES) as feed:
        fit = fit_head(feed, Optimizer(0.1), SCHEDULE, method="lockstep")
    assert_matches_reference(fit, SCHEDULE, laps=rows_by_pass)
    assert sorted(path.read_text() for path in tmp_path.iterdir()) == ["{0}", "{1}"]


@pytest.mark.parametrize(("hosts", "n_files"), [("aaa", 1), ("aab", 300)])
def test_only_multi_host_exchange_creates_one_file_per_step(
    spark, tmp_path, hosts, n_files
):
    def run_worker(worker):
        task_infos = [BarrierTaskInfo(f"{host}:{i}") for i, host in enumerate(hosts)]
        paths = set()
        with (
            patch.object(BarrierTaskContext, "getTaskInfos", return_value=task_infos),
            lockstep._Exchange(tmp_path.as_uri(), worker) as exchange,
        ):
            for step in range(300):
                gathered = exchange.gather(np.full((2, 3_000), 3.0 * step + worker))
                assert (gathered.T == 3 * step + np.arange(3)).all()
                paths.update(Path(exchange.home).iterdir())
        return len(paths)

    assert run_tasks_together(spark, range(3), run_worker).collect() == [n_files] * 3


def test_worker_failure_mid_training_does_not_change_fit(spark, tmp_path):
    class FailOnceOptimizer(Optimizer):
        def rate_at(self, epoch, workers=1):
            task = TaskContext.get()
            if (
                task
                and (task.partitionId(), epoch) == (1, 1)
                and not failure_marker.exists()
            ):
                failure_marker.touch()
                raise RuntimeError("lost halfway")
            return super().rate_at(epoch, workers)

    failure_marker = tmp_path / "lost"
    with make_small_feed(spark) as feed:
        assert_matches_reference(
            fit_head(feed, FailOnceOptimizer(0.1), SCHEDULE, method="lockstep"),
            SCHEDULE,
        )
    assert failure_marker.exists()


@pytest.mark.parametrize(
    ("query", "write"),
    [
        (fitting.fit_data_parallel, write_archive),
        (fitting.resume_training, write_archive),
        (tuning.tune_then_fit, write_archive),
        (classifiers.workflow_hwc, write_photos),
        (classifiers.train_distributed_chw, write_photos),
        (classifiers.train_distributed_hwc, write_photos),
        (classifiers.workflow_chw, write_photos),
    ],
)
def test_two_worker_fits_run_fewer_jobs_than_steps(spark, tmp_path, query, write):
    write(tmp_path, 2_000)
    assert (
        count_jobs(spark, lambda: query(spark, str(tmp_path)).collect())
        < 5 * 1_700 // 64
    )
