"""User-defined batch transforms with declared output types, shapes and nullability.

Spark has no tensor type, so a tensor is a flat array with its shape in the column metadata.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from trainfeed.runtime import map_batches

OK = "ok"


@dataclass(frozen=True)
class Field:
    """A column specification: a scalar of ``dtype``, or a tensor if ``shape`` is not empty."""

    name: str
    dtype: DTypeLike
    shape: tuple[int, ...] = ()
    nullable: bool = False

    @property
    def spark_type(self) -> DataType:
        """The column's Spark data type."""
        scalar_type = from_arrow_type(pa.from_numpy_dtype(np.dtype(self.dtype)))
        return ArrayType(scalar_type) if self.shape else scalar_type

    def struct_field(self) -> StructField:
        """Return the column's ``StructField``, with its shape in the metadata."""
        return StructField(
            self.name, self.spark_type, metadata={"shape": list(self.shape)}
        )

    def declare(self, df: DataFrame) -> DataFrame:
        """Store this field's shape in the column metadata for ``tensor_shape`` to read."""
        return df.withMetadata(self.name, self.struct_field().metadata)

    def fault(self) -> Column:
        """Return each row's validation error for this field, or null if the value is valid."""
        value = F.col(self.name)
        error = F.when(value.isNull(), None if self.nullable else f"null_{self.name}")
        if self.shape:
            error = error.when(F.size(value) != math.prod(self.shape), "wrong_shape")
            error = error.when(
                F.exists(value, lambda element: element.isNull()), "null_element"
            )
        return error.cast("string")

    def check_batch(self, values: np.ndarray) -> None:
        """Raise ``ValueError`` unless the rows of ``values`` have exactly this dtype and shape."""
        if values.dtype != self.dtype or values.shape[1:] != self.shape:
            raise ValueError(
                f"{self.name} is declared as {np.dtype(self.dtype)}{list(self.shape)} "
                f"but is {values.dtype}{list(values.shape[1:])}"
            )


def tensor_shape(df: DataFrame, name: str) -> tuple[int, ...]:
    """Return the shape stored in a column's metadata."""
    return tuple(df.schema[name].metadata["shape"])


def enforce_schema(
    df: DataFrame, fields: Sequence[Field], select: Sequence[str], strict: bool = False
) -> DataFrame:
    """Validate rows against ``fields`` and return the selected columns, in order, plus ``status``.

    ``status`` is "ok" or the first error; an invalid row's declared fields are set to null. With
    ``strict``, an invalid row fails the job instead. A missing column or wrong type raises eagerly.
    """
    _check_known_fields([*select, *(field.name for field in fields)], df.columns)
    for field in fields:
        actual_type = df.schema[field.name].dataType.simpleString()
        if actual_type != field.spark_type.simpleString():
            raise TypeError(
                f"{field.name} must be {field.spark_type.simpleString()}, not {actual_type}"
            )

    first_error = F.coalesce(
        *(field.fault() for field in fields), F.lit(None).cast("string")
    )
    if strict:
        message = F.concat(F.lit("a row does not conform: "), first_error)
        df = df.where(F.assert_true(first_error.isNull(), message).isNull())
    masked_cols = {
        field.name: F.when(F.col("_fault").isNull(), F.col(field.name)).alias(
            field.name, metadata=field.struct_field().metadata
        )
        for field in fields
    }
    status = F.coalesce("_fault", F.lit(OK)).alias("status")
    return df.withColumn("_fault", first_error).select(
        *(masked_cols.get(c, c) for c in select), status
    )


def apply_to_batches(
    df: DataFrame,
    function: Callable[..., pd.DataFrame],
    fields: Sequence[Field],
    select: Sequence[str],
    arguments: Mapping[str, object] | None = None,
) -> DataFrame:
    """Apply the pandas-to-pandas ``function(batch, **arguments)`` to every batch of rows.

    ``fields`` declares the columns it adds or changes; the others keep their types. ``select``
    projects and orders the output, dropping raw columns. A tensor may be returned flat or in its
    declared shape. Spark cannot prune the function's input columns, so pass only those it reads.
    """
    transform = BatchTransform.declare(df.schema, function, fields, select, arguments)
    return map_batches(df, lambda batches: map(transform, batches), transform.schema)


@dataclass(frozen=True)
class BatchTransform:
    """A user-defined function with bound arguments, whose output is validated against ``schema``."""

    function: Callable[[pd.DataFrame], pd.DataFrame]
    fields: Mapping[str, Field]
    schema: StructType

    @classmethod
    def declare(
        cls,
        input_schema: StructType,
        function: Callable[..., pd.DataFrame],
        fields: Sequence[Field],
        select: Sequence[str],
        arguments: Mapping[str, object] | None,
    ) -> BatchTransform:
        """Build a transform for ``input_schema``. See ``apply_to_batches`` for the other parameters."""
        fields_by_name = {field.name: field for field in fields}
        _check_known_fields(select, [*input_schema.names, *fields_by_name])
        columns = [
            fields_by_name[c].struct_field() if c in fields_by_name else input_schema[c]
            for c in select
        ]
        return cls(
            partial(function, **(arguments or {})), fields_by_name, StructType(columns)
        )

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        result = self.function(batch.to_pandas(integer_object_nulls=True))
        schema = self.schema
        if missing := [name for name in schema.names if name not in result.columns]:
            raise ValueError(
                f"the function's output lacks the declared fields {missing}"
            )
        columns = [
            _to_arrow(result[c.name], c.dataType, self.fields.get(c.name))
            for c in schema
        ]
        return pa.record_batch(columns, names=schema.names)


def _to_arrow(values: pd.Series, data_type: DataType, field: Field | None) -> pa.Array:
    """Convert a Series to Arrow. Scalar NaNs become null, as in pandas; NaNs in lists are kept."""
    if isinstance(data_type, ArrayType):
        cells = [cell if pd.api.types.is_list_like(cell) else None for cell in values]
        if field is not None:
            cells = [
                cell if cell is None else _flatten_tensor(cell, field) for cell in cells
            ]
        column = pa.array(cells, to_arrow_type(data_type))
    else:
        column = pa.array(values, to_arrow_type(data_type), from_pandas=True)
    if field is not None and column.null_count and not field.nullable:
        raise ValueError(
            f"{field.name} is declared not null, but the function gave a null"
        )
    return column


def _flatten_tensor(cell: Sequence, field: Field) -> np.ndarray:
    tensor = np.asarray(cell).astype(field.dtype, casting="same_kind", copy=False)
    if tensor.shape not in (field.shape, (math.prod(field.shape),)):
        raise ValueError(
            f"{field.name} is declared with shape {field.shape}, not {tensor.shape}"
        )
    return tensor.ravel()


def _check_known_fields(names: Sequence[str], known: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in known]:
        raise ValueError(f"unknown fields {unknown}; there are {list(known)}")
