"""Synchronous data-parallel training that runs thousands of small steps per Spark job.

The workers are the tasks of a barrier stage, so they run concurrently and are retried together.
Each holds a replica of the learners and reads only its own shard. In every step it writes its
gradient to a shared directory and sums all workers' gradients in the same order, which keeps the
replicas identical.

Each worker writes one small file per step, so the directory should be on a low-latency file system.
If all workers run on one host and the directory is local, they reuse open files instead.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyarrow.fs import LocalFileSystem
from pyspark import BarrierTaskContext
from pyspark.sql import SparkSession

from trainfeed.kernels import softmax
from trainfeed.operators.batching import Schedule, shard_size
from trainfeed.operators.fitting import workers
from trainfeed.operators.fitting.blocks import Block, reassemble_blocks
from trainfeed.operators.fitting.feeds import Feed, read_blocks
from trainfeed.operators.fitting.learner import Learner
from trainfeed.operators.sampling import TRAIN
from trainfeed.runtime import run_tasks_together
from trainfeed.sources import folders

# Limits the number of steps to recompute after a worker failure.
STEPS_PER_JOB = 1 << 15
MAX_WAIT_SECONDS = 600

_BUSY_WAIT_SECONDS = 0.002
_STAMP_BYTES = 8


class _Shard(NamedTuple):
    """One worker's input for a job: the pass index and file paths of each segment, in order."""

    worker: int
    segments: list[tuple[int, list[str]]]


def take_steps(feed: Feed, learners: Sequence[Learner]) -> Sequence[Learner]:
    """Train the learners together, falling back to one job per step if no barrier stage can run."""
    spark, schedule = feed.spark, learners[0].schedule
    if not _can_run_barrier_stage(spark, schedule.workers):
        return workers.take_steps(feed, learners)
    with folders.temporary_dir(spark, "gradients") as folder:
        while steps := learners[0].steps[:STEPS_PER_JOB]:
            worker_fn = partial(
                _run_worker, learners, steps, folders.qualify_path(spark, folder)
            )
            results = run_tasks_together(
                spark, _plan_shard_reads(feed, schedule, steps), worker_fn
            )
            (learners,) = filter(None, results.collect())
    return learners


def _can_run_barrier_stage(spark: SparkSession, n_tasks: int) -> bool:
    conf = spark.sparkContext.getConf()
    n_slots = spark.sparkContext.defaultParallelism // int(
        conf.get("spark.task.cpus", "1")
    )
    uses_dynamic_allocation = (
        conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return n_tasks <= n_slots and not uses_dynamic_allocation


def _plan_shard_reads(feed: Feed, schedule: Schedule, steps: range) -> list[_Shard]:
    shards = [_Shard(worker, []) for worker in range(schedule.workers)]
    for segment in feed.visits(TRAIN, schedule.reads(steps), schedule.workers):
        stored_segment = segment.stored_as(feed.cycles[TRAIN])
        for worker, segments in shards:
            shard_ids = range(worker, feed.n_shards, schedule.workers)
            segments.append((segment.lap, feed.paths(TRAIN, stored_segment, shard_ids)))
    return shards


def _run_worker(
    learners: Sequence[Learner], steps: range, folder: str, shard: _Shard
) -> Sequence[Learner] | None:
    """Run the steps on one worker. Replicas are identical, so only worker 0 returns its learners."""
    batches = _iter_batches(shard, learners[0].schedule, learners[0].n_rows, steps)
    local_sums = np.empty((len(learners), 2 + learners[0].descent.params.size))
    with _Exchange(folder, shard.worker) as exchange, np.errstate(
        over="ignore", invalid="ignore"
    ):
        for _, batch in zip(steps, batches):
            for learner, sums in zip(learners, local_sums):
                params = learner.descent.params
                sums[0], sums[1], gradient = softmax.compute_totals(
                    params, batch.features, batch.labels
                )
                sums[2:] = gradient.ravel()
            for learner, sums in zip(
                learners, exchange.gather(local_sums).swapaxes(0, 1)
            ):
                learner.apply(np.add.reduce(sums[:, 2:]), sums[:, :2])
    return None if shard.worker else learners


def _iter_batches(
    shard: _Shard, schedule: Schedule, n_rows: int, steps: range
) -> Iterator[Block]:
    """Yield a worker's batches, starting at the first step in ``steps``."""
    n_shard_rows = shard_size(n_rows, shard.worker, schedule.workers)
    offset = schedule.reads(steps).start
    buffer = []
    for pass_index, paths in shard.segments:
        for rows in reassemble_blocks(
            block for path in paths for block in read_blocks(path)
        ):
            n_seen = (
                offset
                - pass_index * n_shard_rows
                - rows.positions[0] // schedule.workers
            )
            if n_seen < 0:
                raise ValueError(
                    f"rows are missing before position {rows.positions[0]}"
                )
            offset += len(rows[n_seen:])
            rows = Block.concatenate([*buffer, rows[n_seen:]])
            n_ready = len(rows) - len(rows) % schedule.batch_size
            for start in range(0, n_ready, schedule.batch_size):
                yield rows[start : start + schedule.batch_size]
            buffer = [rows[n_ready:]]
    raise ValueError(f"rows are missing at the end of shard {shard.worker}")


class _Exchange(ExitStack):
    """File-based all-gather of same-shaped arrays across the tasks of a barrier stage.

    Spark's ``allGather`` is far too slow to call in every step, so it is only used to share the
    task directories. These are unique per attempt, so a retried stage never reads stale files.
    """

    def __init__(self, folder: str, worker: int) -> None:
        super().__init__()
        context = BarrierTaskContext.get()
        self.filesystem, root = folders.resolve_arrow_path(folder)
        self.worker, self.turns = worker, count()
        self.home = f"{root}/task-{context.taskAttemptId()}"
        self.filesystem.create_dir(self.home)
        hosts = {info.address.rsplit(":", 1)[0] for info in context.getTaskInfos()}
        # Writes to a file that is still open are only guaranteed to be visible on the same host.
        keep_files_open = len(hosts) == 1 and isinstance(
            self.filesystem, LocalFileSystem
        )
        if keep_files_open:
            open(f"{self.home}/slots", "xb").close()
        self.homes = context.allGather(self.home)
        paths = (
            [f"{task_dir}/slots" for task_dir in self.homes] if keep_files_open else []
        )
        self.files = [
            self.enter_context(open(path, "r+b", buffering=0)) for path in paths
        ]

    def gather(self, local_array: np.ndarray) -> np.ndarray:
        """Return all workers' arrays for this step, stacked in worker order."""
        step = next(self.turns)
        gathered = np.empty((len(self.homes), *local_array.shape))
        (self._through_slots if self.files else self._through_new_files)(
            step, local_array, gathered
        )
        return gathered

    def _through_slots(
        self, step: int, local_array: np.ndarray, gathered: np.ndarray
    ) -> None:
        """Exchange arrays through open, double-buffered files.

        No worker can get two steps ahead, so two slots suffice. A slot's sequence number is
        written after its data to mark it as complete.
        """
        start = step % 2 * (_STAMP_BYTES + local_array.nbytes)
        file = self.files[self.worker]
        seq_number = (step + 1).to_bytes(_STAMP_BYTES)
        for offset, content in (
            (start + _STAMP_BYTES, local_array.tobytes()),
            (start, seq_number),
        ):
            file.seek(offset)
            if file.write(content) != len(content):
                raise OSError(f"{file.name} was written only in part")
        for file, values in zip(self.files, gathered):
            for _ in _poll_with_backoff(file.name):
                file.seek(start)
                if (
                    file.read(_STAMP_BYTES) == seq_number
                    and file.readinto(values) == local_array.nbytes
                ):
                    break

    def _through_new_files(
        self, step: int, local_array: np.ndarray, gathered: np.ndarray
    ) -> None:
        with self.filesystem.open_output_stream(
            f"{self.home}/{step}", compression=None
        ) as file:
            file.write(local_array.tobytes())
        for worker, task_dir in enumerate(self.homes):
            gathered[worker] = (
                local_array
                if worker == self.worker
                else self._await(f"{task_dir}/{step}", local_array)
            )
        if step:
            # All workers have written this step's file, so they have finished reading the last one.
            self.filesystem.delete_file(f"{self.home}/{step - 1}")

    def _await(self, path: str, template: np.ndarray) -> np.ndarray:
        for _ in _poll_with_backoff(path):
            try:
                with self.filesystem.open_input_stream(path, compression=None) as file:
                    content = file.read(template.nbytes)
            except FileNotFoundError:
                content = b""
            if len(content) == template.nbytes:
                return np.frombuffer(content).reshape(template.shape)


def _poll_with_backoff(path: str) -> Iterator[None]:
    """Yield once per polling attempt, busy-waiting at first and then backing off until timeout."""
    start = time.monotonic()
    while (elapsed := time.monotonic() - start) < MAX_WAIT_SECONDS:
        yield
        if elapsed > _BUSY_WAIT_SECONDS:
            time.sleep(min(elapsed / 10, 1))
    raise TimeoutError(f"no worker wrote {path} within {MAX_WAIT_SECONDS} seconds")
