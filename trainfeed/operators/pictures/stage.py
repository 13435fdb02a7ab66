"""A single Python stage that decodes images, transforms them and computes the output columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trainfeed.functions.draws import DEFAULT_SEED, random_bits
from trainfeed.kernels.arrays import scatter_with_nulls
from trainfeed.kernels.resample import materialise
from trainfeed.operators.pictures.codecs import PNG, Codec
from trainfeed.operators.pictures.outputs import Output
from trainfeed.operators.pictures.steps import Picture, Step
from trainfeed.runtime import map_batches

OnError = Literal["skip", "keep", "fail"]

# Flush buffered results whenever they reach this size, regardless of the input batch size.
_OUTPUT_BATCH_BYTES = 2 << 20
_RAW_COLUMNS = ("height", "width", "pixels")
_REJECT_SCHEMA = StructType().add("reason", "string").add("content", "binary")


def augmentation_seed(key: str, lap: int = 0, seed: int = DEFAULT_SEED) -> Column:
    """Return the per-image seed for random augmentations in epoch ``lap``.

    Consecutive epochs have consecutive seeds, so a task can derive later seeds from the first.
    """
    return F.shiftrightunsigned(random_bits("augment", seed, key), 2) + lap


def apply_steps(
    image: np.ndarray, steps: Sequence[Step], seed: int | None, lap: int = 0
) -> tuple[np.ndarray, dict]:
    """Apply the steps to a ``(height, width, 3)`` image; return its planes and step metadata."""
    planes, metadata = _defer_steps(image, steps, seed, lap)
    return materialise(planes), metadata


def _defer_steps(
    image: np.ndarray, steps: Sequence[Step], seed: int | None, lap: int
) -> tuple[Picture, dict]:
    planes, metadata = image.transpose(2, 0, 1), {}
    rng = None if seed is None else Random(seed + lap)
    for step in steps:
        planes, values = step.defer(planes, rng)
        metadata.update(zip(step.reports, values))
    return planes, metadata


def map_pictures(
    df: DataFrame,
    steps: Sequence[Step],
    outputs: Sequence[Output],
    *,
    codec: Codec | None = PNG,
    seed: Column | None = None,
    n_laps: int | None = None,
    on_error: OnError = "skip",
) -> DataFrame:
    """Replace each image with the steps' metadata columns and the computed output columns.

    Encoded images are read from ``content``. With no codec, the input must have valid ``height``,
    ``width`` and ``pixels`` columns instead. All other columns pass through.

    Random steps require a ``seed``. With ``n_laps``, each image is decoded once and produces one
    independently augmented row per epoch, numbered in the ``lap`` column.

    An invalid file is dropped ("skip"), fails the job ("fail") or produces one row with null
    results ("keep"). "keep" adds ``reason`` and ``content``, both null for valid rows, so that one
    pass yields both results and quarantine records. Rows that already have a ``reason`` are
    validated but not transformed.
    """
    if on_error not in ("skip", "keep", "fail") or (
        on_error == "keep" and codec is None
    ):
        raise ValueError(f"on_error={on_error!r} is not possible here")
    is_random = any(step.is_random for step in steps)
    if is_random and seed is None:
        raise ValueError("random steps need a seed column")

    new_cols = {"lap": "int"} if n_laps else {}
    new_cols |= {name: dtype for step in steps for name, dtype in step.reports.items()}
    new_cols |= {
        name: dtype for output in outputs for name, dtype in output.columns.items()
    }
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in new_cols.items())
    )
    reject_schema = _REJECT_SCHEMA if on_error == "keep" else StructType()
    consumed_cols = {
        *(_RAW_COLUMNS if codec is None else ["content"]),
        *reject_schema.names,
    }
    passthrough_fields = [
        field for field in df.schema if field.name not in consumed_cols
    ]
    stage = _Stage(
        codec,
        tuple(steps),
        tuple(outputs),
        n_laps or 1,
        on_error,
        passed=[field.name for field in passthrough_fields],
        results=pa.schema(
            {field.name: to_arrow_type(field.dataType) for field in schema}
        ),
    )
    if is_random:
        df = df.withColumn("_seed", seed)
    return map_batches(
        df, stage.run, StructType([*passthrough_fields, *schema, *reject_schema])
    )


class _RowResult(NamedTuple):
    """One output row: its input row index, and either an error reason or the computed results."""

    row: int
    reason: str | None
    reported: dict | None = None
    measured: Sequence[np.ndarray] = ()


@dataclass(frozen=True)
class _Stage:
    codec: Codec | None
    steps: tuple[Step, ...]
    outputs: tuple[Output, ...]
    n_laps: int
    on_error: OnError
    passed: list[str]
    results: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_rows = max((output.min_rows for output in self.outputs), default=1)
        for batch in batches:
            pending, n_bytes = [], 0
            for result in self._outcomes(batch):
                pending.append(result)
                n_bytes += sum(value.nbytes for value in result.measured)
                if n_bytes >= _OUTPUT_BATCH_BYTES and len(pending) >= min_rows:
                    yield self._assemble(batch, pending)
                    pending, n_bytes = [], 0
            if pending:
                yield self._assemble(batch, pending)

    def _outcomes(self, batch: pa.RecordBatch) -> Iterator[_RowResult]:
        can_defer = all(output.takes_resampling for output in self.outputs)
        for row_index, record in enumerate(batch.drop_columns(self.passed).to_pylist()):
            image, reason = self._open(record)
            if not reason:
                for lap in range(self.n_laps):
                    planes, metadata = _defer_steps(
                        image, self.steps, record.get("_seed"), lap
                    )
                    planes = planes if can_defer else materialise(planes)
                    output_values = [output.measure(planes) for output in self.outputs]
                    yield _RowResult(
                        row_index, None, metadata | {"lap": lap}, output_values
                    )
            elif self.on_error == "keep":
                yield _RowResult(row_index, reason)
            elif self.on_error == "fail":
                row_context = {
                    name: batch[name][row_index].as_py() for name in self.passed
                }
                raise ValueError(f"bad picture ({reason}): {row_context}")

    def _open(self, record: dict) -> tuple[np.ndarray | None, str | None]:
        if self.codec is None:
            shape = record["height"], record["width"], 3
            return np.frombuffer(record["pixels"], np.uint8).reshape(shape), None
        if record.get("reason"):
            return None, self.codec.fault(record["content"]) or record["reason"]
        return self.codec.open(record["content"])

    def _assemble(
        self, batch: pa.RecordBatch, row_results: list[_RowResult]
    ) -> pa.RecordBatch:
        row_indices = np.array([result.row for result in row_results])
        is_valid = np.array([not result.reason for result in row_results])
        columns = {name: batch[name].take(row_indices) for name in self.passed}
        valid_rows = [result for result in row_results if not result.reason]
        for name, values in zip(
            self.results.names, self._result_arrays(valid_rows), strict=True
        ):
            columns[name] = scatter_with_nulls(values, is_valid)
        if self.on_error == "keep":
            columns["reason"] = pa.array(
                [result.reason for result in row_results], pa.string()
            )
            columns["content"] = batch["content"].take(
                pa.array(row_indices, mask=is_valid)
            )
        return pa.record_batch(columns)

    def _result_arrays(self, valid_rows: list[_RowResult]) -> list[pa.Array]:
        if not valid_rows:
            return [pa.array([], dtype) for dtype in self.results.types]
        arrays = [
            pa.array([result.reported[field.name] for result in valid_rows], field.type)
            for field in self.results
            if field.name in valid_rows[0].reported
        ]
        for index, output in enumerate(self.outputs):
            arrays += output.gather([result.measured[index] for result in valid_rows])
        return arrays
