"""Test, without Spark, that the `relay` and `workers` methods are independent of partitioning."""

from itertools import pairwise
from threading import Event
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import descent
from trainfeed.kernels.momentum import MomentumState, Optimizer
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting import relay, sums, workers
from trainfeed.operators.fitting.blocks import Block
from trainfeed.operators.fitting.feeds import StoredSplit, Feed
from trainfeed.operators.fitting.learner import Learner


def make_block(rows):
    return Block.of_rows(pa.Table.from_pylist(rows), width=5)


class InMemoryFeed(Feed):
    def paths(self, split, stored, shards):
        return [(stored.segment, shard) for shard in shards]


def run_locally(_, items, function):
    return SimpleNamespace(collect=lambda: list(map(function, items)))


@settings(max_examples=150, deadline=None, database=None)
@given(
    schedule=st.builds(
        Schedule, st.integers(1, 6), st.integers(1, 5), st.integers(1, 4)
    ),
    spare_rows=st.integers(0, 30),
    shards_per_worker=st.integers(1, 2),
    rows_per_shard=st.integers(1, 6),
    stop_after=st.integers(0, 6),
    method=st.sampled_from([relay, workers]),
)
def test_fit_matches_reference_for_any_partitioning_and_resume_epoch(
    schedule, spare_rows, shards_per_worker, rows_per_shard, stop_after, method
):
    rows = descent.make_blobs(schedule.step_rows + spare_rows, "train")
    n_shards = schedule.workers * shards_per_worker
    segment_rows = n_shards * rows_per_shard
    feed = InMemoryFeed(
        None, "", 5, 3, n_shards, segment_rows, {"train": StoredSplit(len(rows))}, {}
    )

    def read_blocks(path):
        shard_blocks = block[path[0] * segment_rows :][:segment_rows].pieces(n_shards)
        return [
            Block.unpack(b.pack())
            for b in shard_blocks
            if b.positions[0] % n_shards == path[1]
        ]

    block = make_block(rows)
    state = MomentumState.at_zero(3, 5)
    method = method if schedule.workers == 1 else workers
    for epoch_bounds in pairwise(
        sorted({0, min(stop_after, schedule.epochs), schedule.epochs})
    ):
        steps = schedule.steps_in(range(*epoch_bounds), "train", len(rows))
        learner = Learner(Optimizer(0.05), schedule, len(rows), state, steps)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(method, "read_blocks", read_blocks)
            patch.setattr(
                sums if method is workers else relay, "run_tasks", run_locally
            )
            (learner,) = method.take_steps(feed, [learner])
        assert not learner.steps
        state = Learner.from_bytes(learner.to_bytes()).descent

    schedule_args = schedule.epochs, schedule.workers, schedule.batch_size
    expected, _ = descent.fit(rows, rows, 0.05, *schedule_args, n_classes=3)
    np.testing.assert_allclose(state.params, expected, atol=1e-9)


def test_gap_in_row_positions_raises():
    block = make_block(descent.make_blobs(20, "train"))
    learner = Learner(
        Optimizer(), Schedule(1, 4), 20, MomentumState.at_zero(3, 5), range(5)
    )
    learner.read(0, block[:6])
    with pytest.raises(ValueError, match="missing before position 7"):
        learner.read(0, block[7:])


def test_relay_prefetches_one_segment(monkeypatch):
    block = make_block(descent.make_blobs(4, "train"))
    read_events = [Event() for _ in range(4)]
    seen = []

    def read_blocks(segment):
        read_events[segment].set()
        return [block[segment : segment + 1]]

    def check_prefetch(pass_index, rows):
        assert read_events[min(len(seen) + 1, 3)].wait(5)
        assert not any(event.is_set() for event in read_events[len(seen) + 2 :])
        seen.extend(rows.positions)

    monkeypatch.setattr(relay, "read_blocks", read_blocks)
    relay._train_on_segments(
        [(0, [segment]) for segment in range(4)], SimpleNamespace(read=check_prefetch)
    )
    assert seen == [0, 1, 2, 3]
