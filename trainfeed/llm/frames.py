"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.runtime import map_batches, ship_package
from trainfeed.settings import SMALL_ARROW_BATCHES, default_settings

SLICE_BYTES = 1 << 18
BROADCAST_ROWS = 1 << 20
SALT_ROWS = 1 << 10
MAX_HOT_KEYS = 1 << 12

_MAX_SALTS = 1 << 14
_SAMPLES_PER_SALT = 16


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes and filling nulls with ``""``."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def row_key() -> list[Column]:
    """Return the non-null key columns ``rank`` and ``version``, which identify a row by id and text.

    ``rank`` is the id, with null ids sorted last; ``version`` is a hash of the text.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [rank.alias("rank"), F.xxhash64(text_or_empty()).alias("version")]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and nest all columns in a ``row`` struct to avoid name clashes in joins."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct_once(fields: Column) -> Column:
    """Expand a struct into columns so that downstream filters do not recompute it."""
    return F.inline(F.array(fields))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``BROADCAST_ROWS`` rows.

    Larger tables fall back to a shuffle join. Use ``join_lookup`` if the join key may be skewed.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table, using a broadcast if small and salting otherwise."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(df, lookup_df, keys, how)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to avoid skew.

    The rows of each hot key are split into salt buckets of about ``SALT_ROWS`` rows, and the
    matching ``lookup_df`` row is replicated to every bucket. Hot keys are detected by sampling, so
    ``df`` is read twice and should be materialized. The sample only affects partitioning: the
    result equals that of a plain join. Only the ``MAX_HOT_KEYS`` most frequent keys are salted; any
    other key accounts for at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    salt_count = F.least(
        F.ceil(F.count("*") / _SAMPLES_PER_SALT), F.lit(_MAX_SALTS)
    ).alias("n_salts")
    sampled_keys = df.select(*keys).sample(_SAMPLES_PER_SALT / SALT_ROWS, seed=0)
    salts_per_key = sampled_keys.groupBy(*keys).agg(salt_count).filter("n_salts > 1")
    hot_keys = salts_per_key.orderBy(F.desc("n_salts")).limit(MAX_HOT_KEYS).toArrow()
    if not len(hot_keys):
        return df.join(lookup_df, list(keys), how)
    hot_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(hot_keys, salts_per_key.schema)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(hot_keys_df, list(keys), "left").select(
            *side_df.columns, salt.alias("salt")
        )

    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def slice_by_bytes(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` bytes, excluding each one's last string."""
    sizes = pc.binary_length(strings).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(strings)])
    )


def map_texts(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches split by ``slice_by_bytes`` on ``text``, which must not be null.

    Python workers are reused across tasks, so unused Arrow pool memory is released at the end.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], max_bytes)
        )
        yield from function(sliced_batches)
        pa.default_memory_pool().release_unused()

    return map_batches(df, process_partition, schema)


def collect_summary(df: DataFrame) -> pa.Table:
    """Collect the bounded result of a Python pass over texts, using small Arrow input batches."""
    with default_settings(df.sparkSession, SMALL_ARROW_BATCHES):
        return df.toArrow()


def apply_text_udf(
    spark: SparkSession, function: Callable[[list[str]], pa.Array], kind: str
) -> Column:
    """Apply ``function`` to ``text`` in small batches, as an Arrow UDF with return type ``kind``."""
    ship_package(spark)

    @F.arrow_udf(kind)
    def from_text(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(strings[chunk].to_pylist()) for chunk in slice_by_bytes(strings)]
        )

    return from_text(text_or_empty())
