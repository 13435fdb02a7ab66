"""Shard numbered rows across workers and build the batches that each worker reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainfeed.functions.scalars import div
from trainfeed.operators.sampling import TRAIN

BATCH_KEYS = ("split", "epoch", "shard", "step")


@dataclass(frozen=True)
class Schedule:
    """Batch schedule for a training run. ``batch_size`` is per worker.

    Each worker cycles through its shard indefinitely, and each epoch resumes where the previous
    one stopped. An epoch has as many full steps as the split's rows allow; validation has at
    least one, so a small validation set repeats rows.
    """

    epochs: int = 5
    batch_size: int = 32
    workers: int = 1

    def __post_init__(self) -> None:
        if min(self.epochs, self.batch_size, self.workers) < 1:
            raise ValueError(
                f"epochs, batch size and workers must be at least 1: {self}"
            )

    @classmethod
    def wide(
        cls, n_train: int, workers: int, steps: int = 4, epochs: int = 5
    ) -> Schedule:
        """Create a schedule whose batch size covers ``n_train`` rows in about ``steps`` steps."""
        if n_train < workers * steps:
            raise ValueError(
                f"{n_train} training rows do not fill {steps} steps of all workers"
            )
        return cls(epochs, n_train // (workers * steps), workers)

    @property
    def step_rows(self) -> int:
        """The global batch size: the number of rows read across all workers in one step."""
        return self.batch_size * self.workers

    def steps(self, split: str, n_rows: int) -> int:
        """Return the number of steps per epoch for a split of ``n_rows`` rows."""
        return max(int(split != TRAIN), n_rows // self.step_rows)

    def steps_in(self, epochs: range, split: str, n_rows: int) -> range:
        """Return the range of global steps covered by consecutive epochs."""
        steps_per_epoch = self.steps(split, n_rows)
        return range(epochs.start * steps_per_epoch, epochs.stop * steps_per_epoch)

    def reads(self, steps: range) -> range:
        """Return the offsets each worker reads in consecutive steps, before shard wraparound."""
        return range(steps.start * self.batch_size, steps.stop * self.batch_size)

    def check_trainable(self, n_train: int, n_val: int) -> None:
        """Raise ValueError if there is no full training step or a worker has no validation rows."""
        if n_train < self.step_rows:
            raise ValueError(
                f"{n_train} training rows do not fill a step of {self.step_rows}"
            )
        if n_val < self.workers:
            raise ValueError(
                f"{n_val} validation rows leave a worker with an empty shard"
            )

    def steps_column(self, split: Column, n_rows: Column) -> Column:
        """Return the equivalent of ``steps`` as a Column expression."""
        return F.greatest((split != TRAIN).cast("long"), div(n_rows, self.step_rows))


def shard_size(n_rows: int, shard: int, workers: int) -> int:
    """Return the size of a shard when ``n_rows`` rows are assigned round-robin."""
    return len(range(shard, n_rows, workers))


def assign_shards(numbered_df: DataFrame, workers: int) -> DataFrame:
    """Assign rows to workers round-robin. Adds ``shard``, ``local_pos`` and ``shard_size``."""
    if workers < 1:
        raise ValueError(f"there must be at least one worker, not {workers}")
    shard = F.col("position") % workers
    return numbered_df.withColumns(
        {
            "shard": shard.cast("int"),
            "local_pos": div(F.col("position"), workers),
            "shard_size": div(F.col("group_size") - shard + workers - 1, workers),
        }
    )


def explode_reads(sharded_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Explode each row into one row per scheduled read.

    Adds ``lap`` (the pass over the shard) and the read's ``epoch``, ``step`` and batch ``slot``.
    These are derived from each row's own position, so no join is needed.
    """
    steps = schedule.steps_column(F.col("split"), F.col("group_size"))
    remaining_reads = steps * (schedule.epochs * schedule.batch_size) - F.col(
        "local_pos"
    )
    pass_indices = F.sequence(
        F.lit(0), div(remaining_reads - 1, F.col("shard_size")).cast("int")
    )
    read_offset = F.col("lap") * F.col("shard_size") + F.col("local_pos")
    global_step = div(read_offset, schedule.batch_size)
    return sharded_df.withColumn(
        "lap", F.explode(F.when(remaining_reads > 0, pass_indices))
    ).withColumns(
        {
            "epoch": div(global_step, steps).cast("int"),
            "step": global_step % steps,
            "slot": read_offset % schedule.batch_size,
        }
    )


def stack(
    df: DataFrame, keys: Sequence[str], order_col: str, array_cols: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per batch, with aligned arrays sorted by ``order_col``.

    ``keys`` must identify a single batch, which bounds the group size. ``array_cols`` maps each
    output array to its source column.
    """
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(F.col(order_col).alias("_order"), *array_cols.values()))
    )
    return (
        df.groupBy(*keys)
        .agg(sorted_rows.alias("_members"))
        .select(
            *keys,
            *(
                F.col("_members")[column].alias(name)
                for name, column in array_cols.items()
            ),
        )
    )


def single_pass_batches(
    sharded_df: DataFrame,
    batch_size: int,
    array_cols: Mapping[str, str],
    drop_last: bool = False,
) -> DataFrame:
    """Batch each shard's rows once. A shard's last batch may be partial unless ``drop_last``.

    No shuffle is needed for rows from ``number_in_even_chunks`` whose chunks hold whole steps.
    """
    batched_df = sharded_df.withColumn("batch_id", div(F.col("local_pos"), batch_size))
    if drop_last:
        batched_df = batched_df.filter(
            F.col("batch_id") < div(F.col("shard_size"), batch_size)
        )
    keys = [
        name
        for name in ("split", "stretch", "shard", "batch_id")
        if name in batched_df.columns
    ]
    return stack(batched_df, keys, "local_pos", array_cols).drop("stretch")
