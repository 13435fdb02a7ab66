import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows, collect_records
from trainfeed.operators.transforms import (
    Field,
    apply_to_batches,
    enforce_schema,
    tensor_shape,
)
from trainfeed.queries.transforms import transform_batches, transform_schema

GRID = Field("grid", np.float32, (2, 2))


@pytest.fixture
def rows(spark):
    values = [
        (1, 2**62 + 1, [1.0, 2.0, math.nan, 4.0]),
        (2, None, [5.0, 6.0, 7.0, 8.0]),
    ]
    return spark.createDataFrame(
        values, "id int, big bigint, grid array<float>"
    ).coalesce(1)


def test_apply_to_batches_supports_shaped_tensors_and_preserves_other_columns(rows):
    def transpose(batch, shift):
        return batch.assign(
            grid=[cell.reshape(2, 2).T + shift for cell in batch["grid"]]
        )

    result_df = apply_to_batches(
        rows, transpose, [GRID], ["grid", "big", "id"], {"shift": 10}
    )
    assert result_df.columns == ["grid", "big", "id"]
    assert tensor_shape(result_df, "grid") == (2, 2)
    expected = [
        {"id": 1, "big": 2**62 + 1, "grid": [11.0, math.nan, 12.0, 14.0]},
        {"id": 2, "big": None, "grid": [15.0, 17.0, 16.0, 18.0]},
    ]
    assert_same_rows(collect_records(result_df), expected)


@pytest.mark.parametrize(
    ("function", "message"),
    [
        (lambda batch: batch.drop(columns="grid"), "lacks the declared fields"),
        (
            lambda batch: batch.assign(grid=[np.zeros((4, 1))] * len(batch)),
            "declared with shape",
        ),
        (lambda batch: batch.assign(grid=None), "declared not null"),
    ],
)
def test_output_schema_violation_raises_descriptive_error(rows, function, message):
    with pytest.raises(PySparkException, match=message):
        apply_to_batches(rows, function, [GRID], ["grid"]).collect()


def test_rejects_unknown_fields_and_type_mismatches_before_execution(rows):
    with pytest.raises(ValueError, match="unknown fields"):
        apply_to_batches(rows, lambda batch: batch, [GRID], ["other"])
    with pytest.raises(ValueError, match="unknown fields"):
        enforce_schema(rows, [GRID], ["other"])
    with pytest.raises(TypeError, match="big must be int, not bigint"):
        enforce_schema(rows, [Field("big", np.int32)], ["big"])


def test_strict_schema_enforcement_validates_unselected_fields(rows):
    optional = Field("big", np.int64, nullable=True)
    required = Field("big", np.int64)
    assert enforce_schema(rows, [GRID, optional], ["id"], strict=True).count() == 2
    with pytest.raises(PySparkException, match="null_big"):
        enforce_schema(rows, [GRID, required], ["id"], strict=True).count()
