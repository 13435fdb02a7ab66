"""Data-parallel training with one Spark job per step.

A step requires no shuffle. Each task opens only the files of its worker's shard that the step
needs, and sums the gradient of every head over its rows. A batch too large for one task is split
across several, so parallelism scales with the batch size.
Every task is a pure function of stored files and the weights it receives, so Spark can retry it on
any executor.

Starting a job takes tens of milliseconds, so choose a batch size that gives only a few steps per
epoch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from trainfeed.kernels import softmax
from trainfeed.operators.batching import shard_size
from trainfeed.operators.fitting.feeds import (
    SEGMENTS_PER_TASK,
    StoredSplit,
    Feed,
    read_blocks,
)
from trainfeed.operators.fitting.learner import Learner
from trainfeed.operators.fitting.sums import sum_of_tasks
from trainfeed.operators.sampling import TRAIN


class ScoreRequest(NamedTuple):
    """Model weights and the range of read offsets that each worker scores with them."""

    params: np.ndarray
    reads: range


class TaskInput(NamedTuple):
    """One task's input files from a single worker's shard, each paired with its pass index."""

    worker: int
    files: list[tuple[int, str]]


def take_steps(feed: Feed, learners: Sequence[Learner]) -> Sequence[Learner]:
    """Train the learners together, sharing one scan of the feed per step."""
    schedule = learners[0].schedule
    for step in learners[0].steps:
        read_range = schedule.reads(range(step, step + 1))
        requests = [
            ScoreRequest(learner.descent.params, read_range) for learner in learners
        ]
        for learner, metrics, gradient in zip(
            learners, *scan(feed, TRAIN, requests, schedule.workers)
        ):
            learner.apply(gradient, metrics)
    return learners


def scan(
    feed: Feed, split: str, probes: Sequence[ScoreRequest], workers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score every request in ``probes`` in a single scan.

    For each request, returns each worker's total loss and correct prediction count, plus the
    summed gradient if ``split`` is the training split.
    """
    read_range = range(
        min(p.reads.start for p in probes), max(p.reads.stop for p in probes)
    )
    n_gradients = probes[0].params.size if split == TRAIN else 0
    sums = sum_of_tasks(
        feed.spark,
        list(_plan_task_inputs(feed, split, read_range, workers)),
        partial(_score_task_input, feed.cycles[split], probes, workers, n_gradients),
        len(probes) * (2 * workers + n_gradients),
    )
    metrics, gradients = np.hsplit(sums.reshape(len(probes), -1), [2 * workers])
    return metrics.reshape(len(probes), workers, 2), gradients


def _plan_task_inputs(
    feed: Feed, split: str, read_range: range, workers: int
) -> Iterator[TaskInput]:
    stored_split = feed.cycles[split]
    segments_per_task = SEGMENTS_PER_TASK * workers
    segments = sorted(
        {
            segment.stored_as(stored_split)
            for segment in feed.visits(split, read_range, workers)
        }
    )
    for worker in range(workers):
        for start in range(0, len(segments), segments_per_task):
            files = [
                (segment.lap, path)
                for segment in segments[start : start + segments_per_task]
                for path in feed.paths(
                    split, segment, range(worker, feed.n_shards, workers)
                )
            ]
            yield TaskInput(worker, files)


def _score_task_input(
    cycle: StoredSplit,
    probes: Sequence[ScoreRequest],
    workers: int,
    n_gradients: int,
    share: TaskInput,
) -> np.ndarray:
    """Compute one task's partial sums for ``scan``, counting a row each time a request reads it."""
    metrics = np.zeros((len(probes), workers, 2))
    gradients = np.zeros((len(probes), n_gradients))
    n_shard_rows = shard_size(cycle.n_rows, share.worker, workers)
    for pass_index, block in (
        (pass_index, block)
        for pass_index, path in share.files
        for block in read_blocks(path)
    ):
        offsets = pass_index * n_shard_rows + block.positions // workers
        period = cycle.n_laps * n_shard_rows
        for index, (params, read_range) in enumerate(probes):
            repeats = (offsets - read_range.start) // period - (
                offsets - read_range.stop
            ) // period
            if repeats.any():
                rows = block[np.repeat(np.arange(len(block)), repeats)]
                with np.errstate(over="ignore", invalid="ignore"):
                    totals = softmax.compute_totals(
                        params, rows.features, rows.labels, n_gradients > 0
                    )
                    metrics[index, share.worker] += totals.loss, totals.n_correct
                    gradients[index] += totals.gradient.ravel()[:n_gradients]
    return np.hstack([metrics.reshape(len(probes), -1), gradients]).ravel()
