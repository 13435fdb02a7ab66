"""Read labelled image tables by path."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from trainfeed.sources import folders

# Transaction log directories used by open table formats.
_TRANSACTION_LOG_DIRS = ("_delta_log", ".hoodie")


class TableError(ValueError):
    """Raised when a table cannot be read or does not meet a job's requirements."""


def read_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table in any Spark data source format, using its stored schema.

    A table with a transaction log requires its own connector. Reading it as plain Parquet raises
    ``TableError``, since the result would include rows deleted by later commits.
    """
    log_dirs = [
        name
        for name in _TRANSACTION_LOG_DIRS
        if folders.exists(spark, f"{path.rstrip('/')}/{name}")
    ]
    if log_dirs and table_format.lower() == "parquet":
        raise TableError(
            f"{path} has a transaction log, {log_dirs[0]}; name its connector's format"
        )
    try:
        return spark.read.format(table_format).load(path)
    except (PySparkException, Py4JJavaError) as error:
        raise TableError(f"cannot read {path} in format {table_format!r}") from error


def select_labelled(df: DataFrame, key_col: str) -> DataFrame:
    """Validate the schema and select the key, ``content`` and ``label`` columns."""
    missing_cols = [
        name for name in (key_col, "content", "label") if name not in df.columns
    ]
    if missing_cols:
        raise TableError(f"the table lacks {missing_cols}; it has {df.columns}")
    content_type = df.schema["content"].dataType
    if content_type != BinaryType():
        raise TableError(f"content must be binary, not {content_type.simpleString()}")
    return df.select(key_col, "content", "label")


def read_labelled(
    spark: SparkSession, path: str, key_col: str, table_format: str = "parquet"
) -> DataFrame:
    """Read the key, ``content`` and ``label`` columns of a labelled image table."""
    return select_labelled(read_table(spark, path, table_format), key_col)
