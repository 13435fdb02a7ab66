"""Fit a separate head for each group of a table, in parallel.

A group small enough for one task is trained and validated in that task. Larger groups are split
into segments and trained in waves: each wave trains every large group's model on its next segment,
in parallel across groups. No task holds more than one segment, regardless of data skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainfeed.functions.scalars import div
from trainfeed.kernels import softmax
from trainfeed.kernels.arrays import buffers, to_lists
from trainfeed.kernels.momentum import MomentumState, Optimizer
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.blocks import (
    STORED_BLOCK_SETTINGS,
    Block,
    reassemble_blocks,
    pack_segments,
    rows_within,
)
from trainfeed.operators.fitting.learner import Learner
from trainfeed.operators.heads import check_head_size
from trainfeed.operators.lookup import Lookup
from trainfeed.operators.positions import with_key_offsets
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.runtime import create_local_dataframe, map_cogroups, map_groups
from trainfeed.settings import default_settings
from trainfeed.sources import folders

SEGMENT_BYTES = 64 << 20

_SUMMARY_COLUMNS = ("n_train", "n_val", "train_loss", "val_loss", "weight_norm")
_FIT_SCHEMA = """
    group bigint, n_train bigint, n_val bigint, train_loss double, val_loss_sum double,
    weight_norm double, weights array<array<double>>, biases array<double>
"""
_LEARNER_STATE_SCHEMA = "group bigint, learner binary, lap_done boolean"


class GroupFits(NamedTuple):
    """Per-group results: row counts, losses, weight norm, and per-class ``weights`` and ``biases``.

    Small groups are fitted lazily on each read, so materialise the table before reusing it.
    """

    table: DataFrame

    @property
    def heads(self) -> DataFrame:
        """Each group's ``weights`` and ``biases``."""
        return self.table.drop(*_SUMMARY_COLUMNS)

    @property
    def summary(self) -> DataFrame:
        """Each group's row counts, final training loss, validation loss and weight norm."""
        return self.table.drop("weights", "biases")


def fit_groups(
    df: DataFrame,
    group: str,
    key: str,
    width: int,
    n_classes: int,
    optimizer: Optimizer = Optimizer(),
    schedule: Schedule = Schedule(),
    segment_bytes: int = SEGMENT_BYTES,
) -> GroupFits:
    """Fit each group on its training rows in ``key`` order, then score its validation rows once.

    Expects valid rows with integer ``group`` and ``key`` columns. Rows with a null group and groups
    with less than one batch of training rows are dropped.
    """
    if schedule.workers != 1:
        raise ValueError("each group is fitted by one worker")
    check_head_size(n_classes * (width + 1))
    trainer = _Trainer(
        width, n_classes, optimizer, schedule, rows_within(segment_bytes, width)
    )
    df = df.filter(F.col(group).isNotNull() & F.col("split").isin(TRAIN, VAL)).select(
        F.col(group).cast("long").alias("group"),
        F.col(key).alias("key"),
        (F.col("split") == VAL).alias("is_val"),
        "label_index",
        "features",
    )

    sizes_df = df.groupBy("group").agg(
        F.count("*").alias("n"), F.count_if("is_val").alias("n_val")
    )
    large_groups = Lookup.measure(
        sizes_df.filter(F.col("n") > trainer.segment_rows), "group"
    )
    if large_groups.n_rows:
        df = large_groups.join_to(df)
        fits_df = _fit_small(df.filter("n is null"), trainer)
        fits_df = fits_df.unionByName(_fit_large(df, large_groups.table, trainer))
    else:
        fits_df = _fit_small(df, trainer)
    fits_df = fits_df.withColumn("val_loss", F.try_divide("val_loss_sum", "n_val"))
    return GroupFits(
        fits_df.select(
            F.col("group").alias(group), *_SUMMARY_COLUMNS, "weights", "biases"
        )
    )


def _fit_small(df: DataFrame, trainer: _Trainer) -> DataFrame:
    """Fit each small group in a single task.

    Groups that cannot fill a batch may be numerous, so they are filtered out before the Python UDF.
    """
    n_train = F.count_if(~F.col("is_val")).over(Window.partitionBy("group"))
    trainable_df = df.withColumn("n_train", n_train).filter(
        F.col("n_train") >= trainer.schedule.batch_size
    )
    return map_groups(trainable_df, ["group"], trainer.fit_whole, _FIT_SCHEMA)


def _fit_large(df: DataFrame, sizes_df: DataFrame, trainer: _Trainer) -> DataFrame:
    """Fit the groups in ``sizes_df``. Both inputs need the group row counts ``n`` and ``n_val``."""
    spark = df.sparkSession
    n_train = F.col("n") - F.col("n_val")
    df, sizes_df = (
        table.filter(n_train >= trainer.schedule.batch_size) for table in (df, sizes_df)
    )
    (max_train_rows,) = sizes_df.agg(F.max(n_train)).first()
    if max_train_rows is None:
        return create_local_dataframe(spark, [], _FIT_SCHEMA)
    with folders.temporary_dir(spark, "waves") as temp_dir:
        n_waves = len(range(0, max_train_rows, trainer.segment_rows))
        learners_df = _fit_in_waves(df.filter("not is_val"), trainer, n_waves, temp_dir)
        fits_df = _validate_in_slices(
            learners_df.join(sizes_df, "group"), df.filter("is_val"), trainer
        )
        return folders.checkpoint_table(fits_df, "group-heads")


def _fit_in_waves(
    train_df: DataFrame, trainer: _Trainer, n_waves: int, temp_dir: str
) -> DataFrame:
    """Train each group's learner on its segments in order, making one pass per epoch."""
    spark = train_df.sparkSession
    blocks_path = f"{temp_dir}/blocks"
    offset_df = with_key_offsets(train_df, "key", ["group"], trainer.segment_rows)
    blocks_df = pack_segments(
        offset_df, ["group", "group_size"], trainer.width, trainer.segment_rows
    )
    folders.write_table(blocks_df, blocks_path, "segment")

    def read_learners(*paths: str) -> DataFrame:
        return spark.read.schema(_LEARNER_STATE_SCHEMA).parquet(*paths)

    def train_segment(segment: int, lap: int, learners_df: DataFrame) -> DataFrame:
        reader = spark.read.schema(blocks_df.schema).option("basePath", blocks_path)
        segment_df = reader.parquet(f"{blocks_path}/segment={segment}").withColumn(
            "lap", F.lit(lap)
        )
        return map_cogroups(
            segment_df, learners_df, ["group"], trainer.visit, _LEARNER_STATE_SCHEMA
        )

    learners_df = create_local_dataframe(spark, [], _LEARNER_STATE_SCHEMA)
    with default_settings(spark, STORED_BLOCK_SETTINGS):
        for lap in range(trainer.schedule.epochs):
            wave_paths = [
                f"{temp_dir}/lap-{lap}-wave-{wave}" for wave in range(n_waves)
            ]
            for segment, path in enumerate(wave_paths):
                folders.write_table(train_segment(segment, lap, learners_df), path)
                learners_df = read_learners(path).filter("not lap_done")
            learners_df = read_learners(*wave_paths).filter("lap_done")
    return learners_df


def _validate_in_slices(
    learners_df: DataFrame, val_df: DataFrame, trainer: _Trainer
) -> DataFrame:
    """Score validation rows in hash-partitioned slices, replicating the group's head to each."""
    n_slices = div(F.col("n_val"), trainer.segment_rows) + 1
    all_slice_ids = F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice")
    slice_id = F.pmod(F.xxhash64("key"), n_slices).alias("slice")
    scored_df = map_cogroups(
        learners_df.select("group", "learner", all_slice_ids),
        val_df.select("group", "label_index", "features", slice_id),
        ["group", "slice"],
        trainer.validate,
        _FIT_SCHEMA,
    )
    sum_columns = ("n_val", "val_loss_sum")
    return scored_df.groupBy("group").agg(
        *(
            (F.sum if name in sum_columns else F.first)(name).alias(name)
            for name in scored_df.columns[1:]
        )
    )


@dataclass(frozen=True)
class _Trainer:
    """Training and validation functions that run on the executors."""

    width: int
    n_classes: int
    optimizer: Optimizer
    schedule: Schedule
    segment_rows: int

    def fit_whole(self, group: pa.Table) -> pa.Table:
        """Fit and validate an entire group in a single task."""
        sort_indices = pc.sort_indices(
            group, [("is_val", "ascending"), ("key", "ascending")]
        )
        block = Block.of_rows(
            group.select(["label_index", "features"]).take(sort_indices), self.width
        )
        learner = self._new_learner(group["n_train"][0].as_py())
        for lap in range(self.schedule.epochs):
            for piece in block[: learner.n_rows].pieces():
                learner.read(lap, piece)
        return self._report(group, learner, block[learner.n_rows :])

    def visit(self, blocks: pa.Table, learner_state: pa.Table) -> pa.Table:
        """Train a group's learner on one segment, creating it if there is no previous state."""
        records = list(buffers(blocks))
        if len(learner_state):
            learner = Learner.from_bytes(learner_state["learner"][0].as_py())
        else:
            learner = self._new_learner(records[0]["group_size"])
        for block in reassemble_blocks(map(Block.unpack, records)):
            learner.read(records[0]["lap"], block)
        lap_done = (records[0]["segment"] + 1) * self.segment_rows >= learner.n_rows
        next_state = {"learner": [learner.to_bytes()], "lap_done": [lap_done]}
        return pa.table({"group": blocks["group"][:1], **next_state})

    def validate(self, learner_state: pa.Table, val_rows: pa.Table) -> pa.Table:
        """Score one slice of a group's validation rows."""
        learner = Learner.from_bytes(learner_state["learner"][0].as_py())
        return self._report(learner_state, learner, Block.of_rows(val_rows, self.width))

    def _new_learner(self, n_train: int) -> Learner:
        steps = self.schedule.steps_in(range(self.schedule.epochs), TRAIN, n_train)
        initial_state = MomentumState.at_zero(self.n_classes, self.width)
        return Learner(self.optimizer, self.schedule, n_train, initial_state, steps)

    def _report(self, group: pa.Table, learner: Learner, val_block: Block) -> pa.Table:
        params = learner.descent.params
        losses, _ = learner.means(self.schedule.epochs - 1)
        totals = softmax.compute_totals(
            params, val_block.features, val_block.labels, with_gradient=False
        )
        columns = {
            "group": group["group"][:1],
            "n_train": np.int64([learner.n_rows]),
            "n_val": np.int64([len(val_block)]),
            "train_loss": losses,
            "val_loss_sum": np.float64([totals.loss]),
            "weight_norm": np.float64([np.linalg.norm(params)]),
            "weights": pa.ListArray.from_arrays(
                [0, len(params)], to_lists(params[:, :-1])
            ),
            "biases": to_lists(params[None, :, -1]),
        }
        return pa.table(columns)
