"""Linear classifier heads and their conversion to and from tables with one row per class."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.kernels import softmax
from trainfeed.kernels.arrays import to_lists, to_matrix

# Heads are sent to every task. This allows 128 MB, such as 13,000 classes of 1,280 features.
MAX_PARAMETERS = 1 << 24


def check_head_size(n_parameters: int) -> None:
    """Raise ``ValueError`` if a head is too large to send to every task."""
    if n_parameters > MAX_PARAMETERS:
        raise ValueError(
            f"{n_parameters} parameters exceed the limit of {MAX_PARAMETERS}"
        )


@dataclass(frozen=True, eq=False)
class LinearHead:
    """A linear classifier head.

    ``params`` has one row per class: its weights, then its bias. ``labels`` holds the class names.
    """

    params: np.ndarray
    labels: tuple | None = None

    @property
    def n_classes(self) -> int:
        """The number of output classes."""
        return len(self.params)

    @property
    def width(self) -> int:
        """The number of input features."""
        return self.params.shape[1] - 1

    @cached_property
    def names(self) -> pa.Array:
        """The class labels, or the class indices if no labels are set."""
        return pa.array(self.labels or range(self.n_classes))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute logits, with one row per class and one column per feature vector."""
        if features.shape[1] != self.width:
            raise ValueError(
                f"the head takes {self.width} features, not {features.shape[1]}"
            )
        return self.params @ softmax.add_bias_column(features).T

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``class_index``, ``label`` (if set), ``weights`` and ``bias``."""
        columns = {
            "class_index": pa.array(range(self.n_classes), pa.int32()),
            **({} if self.labels is None else {"label": pa.array(self.labels)}),
            "weights": to_lists(self.params[:, :-1]),
            "bias": self.params[:, -1],
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearHead:
        """Load a head from a DataFrame produced by ``to_table``."""
        return _assemble(_collect_with_size_check(table))


def load_heads(table: DataFrame) -> dict[str, LinearHead]:
    """Load all heads from a table, keyed by its ``head`` column."""
    rows = _collect_with_size_check(table)
    names = sorted(rows["head"].unique().to_pylist())
    return {name: _assemble(rows.filter(pc.field("head") == name)) for name in names}


def load_head(table: DataFrame, name: str) -> LinearHead:
    """Load one head from the rows whose ``head`` column equals ``name``."""
    return LinearHead.from_table(table.filter(F.col("head") == name))


def _collect_with_size_check(table: DataFrame) -> pa.Table:
    """Check the table's size, then collect it. Eight bytes of a label count as one parameter."""
    row_size = F.size("weights") + 1
    if "label" in table.columns:
        row_size += F.floor(F.octet_length(F.concat_ws("", "label")) / 8)
    check_head_size(table.agg(F.sum(row_size)).first()[0] or 0)
    return table.toArrow()


def _assemble(rows: pa.Table) -> LinearHead:
    rows = rows.sort_by("class_index")
    if not len(rows) or rows["class_index"].to_pylist() != list(range(len(rows))):
        raise ValueError("a head needs exactly one row for each class index from 0")
    weights = to_matrix(rows["weights"], len(rows["weights"][0]))
    labels = tuple(rows["label"].to_pylist()) if "label" in rows.column_names else None
    return LinearHead(np.column_stack([weights, rows["bias"].to_numpy()]), labels)
