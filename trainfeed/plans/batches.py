"""Per-worker tensor batches for a user-supplied model.

Batches are built while scanning the cached shards, so no image data is shuffled and each image is
decoded once for several epochs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trainfeed.kernels.arrays import to_lists
from trainfeed.operators.batching import Schedule
from trainfeed.operators.feeding import Batch, map_feed
from trainfeed.operators.pictures.codecs import PNG, Codec
from trainfeed.operators.pictures.stage import apply_steps
from trainfeed.operators.pictures.steps import BOX_COLUMNS
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.operators.transforms import Field
from trainfeed.plans.datasets import Datasets
from trainfeed.plans.recipes import LABEL_FIELD, Recipe


@dataclass(frozen=True)
class Consumer:
    """A function of a batch's ``(features, label_index)`` arrays, and the fields that it returns.

    It runs in the task that built the batch, so the tensors never leave that task. The next batch
    reuses the ``features`` buffer.
    """

    function: Callable[[np.ndarray, np.ndarray], Sequence]
    fields: Sequence[Field]


def tensor_batches(
    spark: SparkSession,
    datasets: Datasets,
    recipe: Recipe,
    schedule: Schedule,
    *,
    shard: int | None = None,
    codec: Codec = PNG,
    consumer: Consumer | None = None,
) -> DataFrame:
    """Return one row per split, epoch, shard and step, optionally for a single ``shard``.

    Each row has the batch's ``keys``, ``label_indexes`` and crop ``boxes`` (null without random
    crops), and either its stacked ``features`` or the consumer's output. Training images get a
    new random augmentation on each read.
    """
    if consumer is None:
        shape = (schedule.batch_size, *recipe.features_field.shape)
        consumer = Consumer(
            lambda features, _: [features], [Field("features", np.float32, shape)]
        )
    base_schema = StructType.fromDDL(f"""
        keys array<{datasets.train.schema[datasets.key].dataType.simpleString()}>,
        label_indexes array<int>, boxes array<array<int>>
    """)
    schema = StructType(
        [
            *base_schema,
            *(output_field.struct_field() for output_field in consumer.fields),
        ]
    )
    splits = {TRAIN: datasets.train, VAL: datasets.val}
    builder = _BatchBuilder(datasets.key, recipe, codec, schedule.batch_size, consumer)
    return map_feed(spark, splits, schedule, builder, schema, shard)


class _PhotoVariant(NamedTuple):
    """An image as transformed for one pass over the data, stored as bytes rather than floats."""

    levels: np.ndarray
    box: list[int] | None


@dataclass(frozen=True)
class _BatchBuilder:
    """Builds tensor batches. They arrive ordered by first row, so only the latest images are cached."""

    key: str
    recipe: Recipe
    codec: Codec
    batch_size: int
    consumer: Consumer
    latest: dict[tuple[int, int], dict[int, _PhotoVariant]] = field(
        default_factory=dict
    )

    def __call__(self, batch: Batch) -> list[pa.Array]:
        rows, features = batch.rows, self._features
        cache_keys = [
            (batch.shard, local_pos) for local_pos in rows["local_pos"].to_pylist()
        ]
        for stale_key in self.latest.keys() - cache_keys:
            del self.latest[stale_key]
        boxes = []
        for row_index, (cache_key, pass_index, tensor) in enumerate(
            zip(cache_keys, batch.laps, features)
        ):
            if cache_key not in self.latest:
                self.latest[cache_key] = self._versions(batch, row_index)
            pixels, box = self.latest[cache_key][pass_index]
            if pixels.shape != tensor.shape:
                raise ValueError(
                    f"features is declared as {tensor.shape} but is {pixels.shape}"
                )
            self.recipe.tensor.fill(tensor, pixels)
            boxes.append(box)

        list_offsets = [0, len(rows)]
        columns = [
            pa.ListArray.from_arrays(list_offsets, rows[c])
            for c in (self.key, "label_index")
        ]
        columns.append(
            pa.array([boxes if boxes[0] else None], pa.list_(pa.list_(pa.int32())))
        )
        labels = rows["label_index"].to_numpy().astype(LABEL_FIELD.dtype)
        outputs = self.consumer.function(features, labels)
        for output_field, value in zip(self.consumer.fields, outputs, strict=True):
            values = np.asarray(value, output_field.dtype)[None]
            output_field.check_batch(values)
            columns.append(to_lists(values) if output_field.shape else pa.array(values))
        return columns

    def _versions(self, batch: Batch, row_index: int) -> dict[int, _PhotoVariant]:
        """Return an image's variant for each pass in the scan, shared if no step is random."""
        steps = self.recipe.steps(batch.split)
        seed = batch.rows["seed"][row_index].as_py()
        image = self.codec.decode(batch.rows["content"][row_index].as_py())

        def build_variant(pass_index: int) -> _PhotoVariant:
            planes, metadata = apply_steps(image, steps, seed, pass_index)
            box = (
                [metadata[name] for name in BOX_COLUMNS]
                if "box_width" in metadata
                else None
            )
            return _PhotoVariant(self.recipe.tensor.levels(planes), box)

        if any(step.is_random for step in steps):
            return {
                pass_index: build_variant(pass_index)
                for pass_index in batch.scanned_laps
            }
        return dict.fromkeys(batch.scanned_laps, build_variant(0))

    @cached_property
    def _features(self) -> np.ndarray:
        features_field = self.recipe.features_field
        return np.empty((self.batch_size, *features_field.shape), features_field.dtype)
