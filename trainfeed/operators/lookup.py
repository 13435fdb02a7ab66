"""Skew-tolerant left joins against a lookup table with one row per join key."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trainfeed.sources import folders

BROADCAST_ROWS = 65_536
BROADCAST_KEY_BYTES = 1_024

_STREAM_SALTS = 64


@dataclass(frozen=True)
class Lookup:
    """A table of known size with a unique, non-null join key ``on`` and a few numeric columns."""

    table: DataFrame
    on: str
    n_rows: int
    fits_broadcast: bool

    @classmethod
    def measure(cls, table: DataFrame, on: str) -> Self:
        """Materialise the table for reuse and determine its size."""
        few = collect_if_small(table, on)
        return (
            cls.large(table, on)
            if few is None
            else cls.small(table.sparkSession, few, on)
        )

    @classmethod
    def small(cls, spark: SparkSession, few: pa.Table, on: str) -> Self:
        """Build a broadcastable lookup from the result of ``collect_if_small``."""
        return cls(spark.createDataFrame(few), on, len(few), fits_broadcast=True)

    @classmethod
    def large(cls, table: DataFrame, on: str) -> Self:
        """Build a lookup from a table of any size by checkpointing it to shared storage."""
        checkpoint_df = folders.checkpoint_table(table, "lookup")
        return cls(checkpoint_df, on, checkpoint_df.count(), fits_broadcast=False)

    def join_to(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table onto ``df``, leaving nulls for unmatched keys.

        For a large table, only hot keys are broadcast: those in more than ``1 / BROADCAST_ROWS``
        of the input rows, so at most ``BROADCAST_ROWS`` keys. The other rows use a shuffle join.
        """
        table = self.table
        on = self.on
        key = F.col(self.on)
        if self.fits_broadcast:
            return df.join(F.broadcast(table), on, "left")
        if df.isStreaming:
            return self._salted_join(df)

        hot_keys = (
            df.where(key.isNull() | _is_broadcastable_key(key))
            .groupBy(on)
            .count()
            .where(F.col("count") > df.count() // BROADCAST_ROWS)
            .select(key.alias("_frequent"))
        )

        def join_hot(side: DataFrame, how: str) -> DataFrame:
            return side.join(
                F.broadcast(hot_keys), key.eqNullSafe(F.col("_frequent")), how
            )

        hot = join_hot(df, "left_semi").join(
            F.broadcast(join_hot(table, "left_semi")), on, "left"
        )
        return hot.unionByName(join_hot(df, "left_anti").join(table, on, "left"))

    def _salted_join(self, stream: DataFrame) -> DataFrame:
        """Salt the join key to reduce skew, as a stream's hot keys cannot be counted up front."""
        salts = F.explode(F.sequence(F.lit(0), F.lit(_STREAM_SALTS - 1)))
        salted = stream.withColumn(
            "_salt", F.pmod(F.hash(*stream.columns), F.lit(_STREAM_SALTS))
        )
        replicated = self.table.withColumn("_salt", salts)
        return salted.join(replicated, [self.on, "_salt"], "left").drop("_salt")


def collect_if_small(table: DataFrame, *keys: str) -> pa.Table | None:
    """Return the table sorted by key if it is small enough to broadcast, otherwise None.

    At most ``BROADCAST_ROWS + 1`` rows are collected. Non-key columns must be numeric. A null or
    oversized key also returns None.
    """
    bounded_keys = {
        name: F.when(_is_broadcastable_key(F.col(name)), F.col(name)) for name in keys
    }
    rows = [
        row.asDict() for row in table.withColumns(bounded_keys).take(BROADCAST_ROWS + 1)
    ]
    if len(rows) > BROADCAST_ROWS or any(
        row[name] is None for row in rows for name in keys
    ):
        return None
    few = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
    return few.sort_by([(name, "ascending") for name in keys])


def _is_broadcastable_key(key: Column) -> Column:
    return F.octet_length(key.cast("string")) <= BROADCAST_KEY_BYTES
