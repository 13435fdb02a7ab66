"""Sequential single-worker training for steps too small to justify a Spark job each.

Each step depends on the previous step's weights, and a step of 32 rows takes microseconds. The
model is therefore sent to the data: a task reads a few feed segments, runs all their steps, and
returns the model for the next task. Memory is bounded, but each fit is limited to one core; only
fits with different learning rates run in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

from trainfeed.operators.fitting.blocks import Block, reassemble_blocks
from trainfeed.operators.fitting.feeds import SEGMENTS_PER_TASK, Feed, read_blocks
from trainfeed.operators.fitting.learner import Learner
from trainfeed.operators.sampling import TRAIN
from trainfeed.runtime import run_tasks


def take_steps(feed: Feed, learners: Sequence[Learner]) -> Sequence[Learner]:
    """Train the learners in a sequence of jobs, each with one task per learner."""
    schedule = learners[0].schedule
    train_split = feed.cycles[TRAIN]
    shards = range(feed.n_shards)
    if schedule.workers != 1:
        raise ValueError("a relay has one worker; several must share their steps")
    segments = feed.visits(TRAIN, schedule.reads(learners[0].steps), workers=1)
    while task_segments := list(islice(segments, SEGMENTS_PER_TASK)):
        task_input = [
            (seg.lap, feed.paths(TRAIN, seg.stored_as(train_split), shards))
            for seg in task_segments
        ]
        learners = run_tasks(
            feed.spark, learners, partial(_train_on_segments, task_input)
        ).collect()
    return learners


def _train_on_segments(
    leg: Sequence[tuple[int, list[str]]], learner: Learner
) -> Learner:
    """Train on each segment in order while prefetching and deserializing the next one."""
    with ThreadPoolExecutor(1) as pool:
        futures = (pool.submit(_read_segment, paths) for _, paths in leg)
        next_future = next(futures)
        for pass_index, _ in leg:
            current_future, next_future = next_future, next(futures, None)
            for rows in reassemble_blocks(current_future.result()):
                learner.read(pass_index, rows)
    return learner


def _read_segment(paths: Sequence[str]) -> list[Block]:
    return [block for path in paths for block in read_blocks(path)]
