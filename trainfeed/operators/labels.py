"""Label dictionaries for encoding labels as integer indices."""

from __future__ import annotations

from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainfeed.operators.lookup import Lookup, collect_if_small
from trainfeed.operators.positions import number_by_columns
from trainfeed.sources import folders
from trainfeed.sources.cache import CachedDataset

NO_LABEL = "no_label"
UNKNOWN_LABEL = "unknown_label"


class LabelDictionary(Lookup):
    """A lookup table of any size from ``label`` to ``label_index``. Labels are matched exactly."""

    @classmethod
    def build(cls, df: DataFrame) -> Self:
        """Index distinct non-null labels from 0 in ascending order. Strings sort by code point."""
        labels = labels_of(df)
        collected = collect_if_small(labels, "label")
        if collected is None:
            index = F.col("position").cast("int").alias("label_index")
            return cls.large(
                number_by_columns(labels, ["label"]).select("label", index), "label"
            )
        collected = collected.append_column(
            "label_index", pa.array(range(len(collected)), pa.int32())
        )
        return cls.small(df.sparkSession, collected, "label")

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Wrap a stored dictionary with one row per label, preserving its indices."""
        return cls.measure(table.select("label", "label_index"), "label")

    @property
    def n_classes(self) -> int:
        """The number of labels."""
        return self.n_rows

    def write(self, path: str) -> CachedDataset:
        """Write the dictionary to a new path."""
        table = self.table.coalesce(1) if self.fits_broadcast else self.table
        folders.write_table(table, path)
        return CachedDataset(path, table.schema, self.n_rows).mark_finished(
            table.sparkSession
        )

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``label_index``. Null or unknown labels map to null, or fail the job if ``strict``."""
        index = F.col("label_index")
        if strict:
            message = F.concat_ws(
                ": ", label_error_reason(), F.col("label").cast("string")
            )
            index = F.coalesce(index, F.raise_error(message))
        return self.join_to(df).select(*df.columns, index.alias("label_index"))


def labels_of(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``label``."""
    return df.select("label").filter(F.col("label").isNotNull()).distinct()


def label_error_reason() -> Column:
    """Return the reason an encoded row has no ``label_index``, or null if it has one."""
    no_label = F.when(F.col("label").isNull(), NO_LABEL)
    return no_label.when(F.col("label_index").isNull(), UNKNOWN_LABEL)
