"""Exact mini-batch gradient descent over a stored feed, with one or more workers and learning rates.

The caller chooses the execution method, which does not affect the result: ``"workers"`` runs one
job per step across all workers, ``"lockstep"`` runs many synchronized steps per job, and
``"relay"`` runs many steps per task on a single worker. Validation is always a parallel scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

import numpy as np

from trainfeed.kernels.momentum import MomentumState, Optimizer
from trainfeed.operators import heads
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting import lockstep, relay, workers
from trainfeed.operators.fitting.feeds import Feed
from trainfeed.operators.fitting.learner import Learner
from trainfeed.operators.fitting.progress import Checkpoints, EpochReport, Fit
from trainfeed.operators.sampling import TRAIN, VAL

Method = Literal["workers", "lockstep", "relay"]

_STEP_RUNNERS = {
    "workers": workers.take_steps,
    "lockstep": lockstep.take_steps,
    "relay": relay.take_steps,
}


def fit_head(
    feed: Feed,
    optimizer: Optimizer = Optimizer(),
    schedule: Schedule = Schedule(),
    checkpoint_dir: str | None = None,
    method: Method = "workers",
) -> Fit:
    """Fit one head; see ``fit_heads``."""
    return fit_heads(feed, [optimizer], schedule, checkpoint_dir, method)[0]


def fit_heads(
    feed: Feed,
    optimizers: Sequence[Optimizer],
    schedule: Schedule = Schedule(),
    checkpoint_dir: str | None = None,
    method: Method = "workers",
) -> list[Fit]:
    """Fit one zero-initialized head per optimizer concurrently, validating every epoch.

    Heads are fitted in groups if together they are too large to send to a task. A fit that diverges
    reports non-finite losses without affecting the others. With ``checkpoint_dir``, every epoch is
    checkpointed and a rerun resumes from the latest checkpoint.
    """
    schedule.check_trainable(feed.cycles[TRAIN].n_rows, feed.cycles[VAL].n_rows)
    return _fit_in_groups(feed, optimizers, schedule, checkpoint_dir, method, schedule)


def fit_heads_on_all_validation_rows(
    feed: Feed,
    optimizers: Sequence[Optimizer],
    schedule: Schedule,
    checkpoint_dir: str | None,
) -> list[Fit]:
    """Fit heads as ``fit_heads`` does with ``"workers"``, but score each validation row once."""
    n_val = feed.cycles[VAL].n_rows
    if not n_val:
        raise ValueError("there are no validation rows")
    schedule.check_trainable(feed.cycles[TRAIN].n_rows, max(n_val, schedule.workers))
    val_schedule = Schedule(schedule.epochs, batch_size=n_val)
    return _fit_in_groups(
        feed, optimizers, schedule, checkpoint_dir, "workers", val_schedule
    )


def _fit_in_groups(
    feed: Feed,
    optimizers: Sequence[Optimizer],
    schedule: Schedule,
    checkpoint_dir: str | None,
    method: Method,
    val_schedule: Schedule,
) -> list[Fit]:
    if feed.n_shards % schedule.workers:
        raise ValueError(
            f"{schedule.workers} workers cannot share {feed.n_shards} shards"
        )
    max_heads = heads.MAX_PARAMETERS // (feed.n_classes * (feed.width + 1))
    completed_fits = []
    batch_configs = [(s.workers, s.batch_size) for s in (schedule, val_schedule)]
    for start in range(0, len(optimizers), max_heads):
        group, checkpoints = list(optimizers[start : start + max_heads]), None
        fits = [
            Fit(opt, MomentumState.at_zero(feed.n_classes, feed.width)) for opt in group
        ]
        if checkpoint_dir is not None:
            group_dir = (
                f"{checkpoint_dir}/heads-from-{start}" if start else checkpoint_dir
            )
            checkpoints = Checkpoints(
                feed.spark, group_dir, f"{feed.describe()}, {batch_configs}, {group}"
            )
            fits = checkpoints.restore(group, schedule.epochs) or fits

        # Without checkpoints, the weights of several epochs are validated in one scan.
        epochs_per_scan = 1 if checkpoints else max_heads // len(group)
        while (next_epoch := len(fits[0].epochs)) < schedule.epochs:
            epochs = range(
                next_epoch, min(next_epoch + epochs_per_scan, schedule.epochs)
            )
            _run_epochs(feed, fits, schedule, epochs, method, val_schedule)
            if checkpoints:
                checkpoints.save(fits)
        completed_fits += fits
    return completed_fits


def _run_epochs(
    feed: Feed,
    fits: Sequence[Fit],
    schedule: Schedule,
    epochs: range,
    method: Method,
    val_schedule: Schedule,
) -> None:
    """Train each fit in place for the given epochs and append its epoch reports."""
    n_train = feed.cycles[TRAIN].n_rows
    steps = schedule.steps_in(epochs, TRAIN, n_train)
    learners = [
        Learner(fit.optimizer, schedule, n_train, fit.descent, steps) for fit in fits
    ]
    learners = _STEP_RUNNERS[method](feed, learners)
    for fit, learner, scores in zip(
        fits, learners, _validate(feed, learners, val_schedule, epochs)
    ):
        fit.descent = learner.descent
        for epoch, val_metrics in zip(epochs, scores.tolist()):
            lr = fit.optimizer.rate_at(epoch, schedule.workers)
            train_metrics = learner.means(epoch).tolist()
            weight_norm = float(np.hypot.reduce(learner.params[epoch].ravel()))
            fit.epochs.append(
                EpochReport(epoch, lr, *train_metrics, *val_metrics, weight_norm)
            )


def _validate(
    feed: Feed, learners: Sequence[Learner], schedule: Schedule, epochs: range
) -> np.ndarray:
    """Return validation loss and accuracy by learner and epoch, as unweighted means over workers."""
    n_val = feed.cycles[VAL].n_rows
    read_ranges = {
        e: schedule.reads(schedule.steps_in(range(e, e + 1), VAL, n_val))
        for e in epochs
    }
    requests = [
        workers.ScoreRequest(learner.params[e], read_ranges[e])
        for learner in learners
        for e in epochs
    ]
    metrics, _ = workers.scan(feed, VAL, requests, schedule.workers)
    return (metrics.mean(axis=1) / len(requests[0].reads)).reshape(
        len(learners), len(epochs), 2
    )
