"""Train a separate head for each group, distributing even the largest group across the cluster.

Each step uses all of a group's rows as one batch. The rows are split into slices of bounded size. A
single-slice group is trained entirely within one task. The slices of larger groups are cached once.
In each step, every slice is joined to a copy of its group's head and the gradients are summed by
group. Only those heads and gradients are shuffled again, and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.kernels import softmax
from trainfeed.kernels.arrays import buffers, to_lists
from trainfeed.kernels.momentum import MomentumState, Optimizer
from trainfeed.operators.fitting.blocks import (
    BLOCK_SCHEMA,
    CACHED_BLOCK_SETTINGS,
    Block,
    rows_within,
)
from trainfeed.operators.heads import check_head_size
from trainfeed.operators.lookup import Lookup
from trainfeed.runtime import map_batches, map_groups, map_sorted_groups
from trainfeed.settings import default_settings
from trainfeed.sources import folders

SLICE_BYTES = 8 << 20

_STATE_SCHEMA = (
    "group bigint, n_slices bigint, n_train bigint, train_loss double, state binary"
)
_SUMS_SCHEMA = "group bigint, slice bigint, n_slices bigint, state binary, sums binary"
_FIT_SCHEMA = """
    group bigint, n_train bigint, train_loss double, weight_norm double,
    weights array<array<double>>, biases array<double>
"""


def fit_groups_full_batch(
    df: DataFrame,
    group: str,
    key: str,
    width: int,
    n_classes: int,
    n_steps: int,
    optimizer: Optimizer = Optimizer(0.01),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Fit a zero-initialized head for each group with full-batch gradient descent.

    Input rows must be valid, ``group`` must be an integer column and ``key`` must be unique.
    Returns one row per group with ``n_train``, the ``train_loss`` before the last step, and the
    final ``weight_norm``, ``weights`` and ``biases``. Rows with a null group are dropped.
    """
    if n_steps < 1:
        raise ValueError("a fit needs at least one step")
    check_head_size(n_classes * (width + 1))
    spark = df.sparkSession
    trainer = _FullBatchTrainer(width, n_classes, optimizer, n_steps)
    df = df.select(
        F.col(group).cast("long").alias("group"),
        F.col(key).alias("key"),
        "label_index",
        "features",
    ).dropna(subset="group")
    n_slices = F.ceil(F.count("*") / rows_within(slice_bytes, width)).alias("n_slices")
    with (
        default_settings(spark, CACHED_BLOCK_SETTINGS),
        folders.temporary_checkpointer(spark, "group-states") as checkpoint,
    ):
        slice_counts = checkpoint(df.groupBy("group").agg(n_slices))
        large_groups = slice_counts.filter("n_slices > 1")
        joined = Lookup.measure(large_groups, "group").join_to(df)
        states = map_groups(
            joined.filter("n_slices IS NULL"), ["group"], trainer.fit, _STATE_SCHEMA
        )
        if not large_groups.isEmpty():
            states = states.union(
                _fit_in_slices(
                    joined.filter("n_slices > 1"), large_groups, trainer, checkpoint
                )
            )
        fitted = folders.checkpoint_table(
            map_batches(states, trainer.report, _FIT_SCHEMA), "group-heads"
        )
    return fitted.withColumnRenamed("group", group)


def _fit_in_slices(
    df: DataFrame,
    slice_counts: DataFrame,
    trainer: _FullBatchTrainer,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Train the groups that are too large for one task and return their final states."""
    slice_id = F.pmod(F.xxhash64("key"), "n_slices")
    keys = ["group", "slice"]
    schema = f"group bigint, slice bigint, {BLOCK_SCHEMA}"
    blocks = map_groups(df.withColumn("slice", slice_id), keys, trainer.pack, schema)
    blocks = blocks.repartition(*keys).sortWithinPartitions(*keys).persist()
    try:
        states = slice_counts.withColumn("state", F.lit(None).cast("binary"))
        for _ in range(trainer.n_steps):
            all_slice_ids = F.explode(
                F.sequence(F.lit(0), F.col("n_slices") - 1)
            ).alias("slice")
            slice_states = states.select("group", "n_slices", "state", all_slice_ids)
            sums = map_batches(
                blocks.join(slice_states.hint("merge"), keys),
                trainer.measure,
                _SUMS_SCHEMA,
            )
            states = checkpoint(
                map_sorted_groups(
                    sums, ["group"], "slice", trainer.update, _STATE_SCHEMA
                )
            )
    finally:
        blocks.unpersist()
    return states


@dataclass(frozen=True)
class _FullBatchTrainer:
    width: int
    n_classes: int
    optimizer: Optimizer
    n_steps: int

    def fit(self, rows: pa.Table) -> pa.Table:
        """Run all training steps for a single-slice group."""
        block = Block.of_rows(rows, self.width)
        momentum_state = self._descent(None)
        for _ in range(self.n_steps):
            loss, _, gradient = softmax.compute_totals(
                momentum_state.params, block.features, block.labels
            )
            momentum_state.update(
                gradient / len(block), self.optimizer.rate, self.optimizer.momentum
            )
        state = np.stack([momentum_state.params, momentum_state.velocity]).tobytes()
        row = {"group": rows["group"][0].as_py(), "n_slices": 1, "n_train": len(block)}
        return pa.Table.from_pylist(
            [row | {"train_loss": loss / len(block), "state": state}]
        )

    def pack(self, rows: pa.Table) -> pa.Table:
        """Serialize one slice as a block."""
        slice_key = {name: rows[name][0].as_py() for name in ("group", "slice")}
        return pa.Table.from_pylist(
            [slice_key | Block.of_rows(rows, self.width).pack()]
        )

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each slice's row count, loss and gradient. Only slice 0 retains the state."""
        for batch in batches:
            state_indices, sums = [], []
            for record in buffers(batch):
                block = Block.unpack(record)
                params = self._descent(record["state"]).params
                totals = softmax.compute_totals(params, block.features, block.labels)
                sums.append(
                    np.append([len(block), totals.loss], totals.gradient).tobytes()
                )
                state_indices.append(None if record["slice"] else len(state_indices))
            states = batch["state"].take(pa.array(state_indices, pa.int32()))
            output = batch.select(["group", "slice", "n_slices"]).append_column(
                "state", states
            )
            yield output.append_column("sums", pa.array(sums, pa.binary()))

    def update(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate one group's slice gradients and apply one optimizer step."""
        records = (record for batch in batches for record in buffers(batch))
        first = next(records)
        sums = sum(np.frombuffer(record["sums"]) for record in chain([first], records))
        momentum_state = self._descent(first["state"])
        n_rows = int(sums[0])
        gradient = sums[2:].reshape(momentum_state.params.shape) / n_rows
        momentum_state.update(gradient, self.optimizer.rate, self.optimizer.momentum)
        state = np.stack([momentum_state.params, momentum_state.velocity]).tobytes()
        row = {
            "group": first["group"],
            "n_slices": first["n_slices"],
            "n_train": n_rows,
        }
        yield pa.RecordBatch.from_pylist(
            [row | {"train_loss": sums[1] / n_rows, "state": state}]
        )

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert the final states to output rows with weights and biases as array columns."""
        for batch in batches:
            params = np.stack(
                [self._descent(record["state"]).params for record in buffers(batch)]
            )
            weights_by_class = to_lists(params[:, :, :-1].reshape(-1, self.width))
            offsets = np.arange(len(params) + 1, dtype=np.int32) * self.n_classes
            yield pa.record_batch(
                {
                    **{
                        name: batch[name] for name in ("group", "n_train", "train_loss")
                    },
                    "weight_norm": np.linalg.norm(params, axis=(1, 2)),
                    "weights": pa.ListArray.from_arrays(offsets, weights_by_class),
                    "biases": to_lists(params[:, :, -1]),
                }
            )

    def _descent(self, state: pa.Buffer | None) -> MomentumState:
        if state is None:
            return MomentumState.at_zero(self.n_classes, self.width)
        return MomentumState(
            *np.frombuffer(state).reshape(2, self.n_classes, -1).copy()
        )
