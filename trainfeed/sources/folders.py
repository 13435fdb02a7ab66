"""Directory and file utilities for the cluster's shared storage.

Data is never overwritten. Each write goes to a uniquely named directory and is committed by
writing a manifest last, so an interrupted write is never mistaken for complete output.
"""

from __future__ import annotations

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from trainfeed.settings import SMALL_ARROW_BATCHES, default_settings, is_local

CACHE_DIR_SETTING = "spark.trainfeed.cacheDir"

_MANIFEST = "_manifest.json"
# By default Parquet checks the page size only after 100 rows, which is far too many for images.
_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}
_owned_dirs: set[str] = set()
_checkpoint_scope_dir: ContextVar[str | None] = ContextVar("pin_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without it.

    It then gets a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="trainfeed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def cache_root(spark: SparkSession) -> str:
    """Return the default cache directory: ``spark.trainfeed.cacheDir``, or else the shared root."""
    return spark.conf.get(CACHE_DIR_SETTING, None) or shared_root(spark)


def new_dir_path(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """Return a unique path owned by this process under ``parent`` (default: the shared root)."""
    path = (
        f"{(parent or shared_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex[:16]}"
    )
    _owned_dirs.add(path)
    return path


def subdir_path(folder: str, name: str) -> str:
    """Return a direct child path of ``folder``. The child inherits its parent's ownership."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not a folder name")
    path = f"{folder}/{name}"
    if folder in _owned_dirs:
        _owned_dirs.add(path)
    return path


def is_owned_dir(path: str) -> bool:
    """Return whether this process created the directory."""
    return path in _owned_dirs


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory owned by this process. Raise ``PermissionError`` for any other path."""
    if not is_owned_dir(path):
        raise PermissionError(
            f"{path} was not made by this run, so it is left in place"
        )
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def checkpoint_table(rows: DataFrame, name: str) -> DataFrame:
    """Checkpoint a DataFrame to shared storage to truncate lineage and survive executor loss."""
    return write_and_read_back(
        rows, new_dir_path(rows.sparkSession, name, _checkpoint_scope_dir.get())
    )


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread checkpointed inside the block.

    An operator's result may depend on these tables, so write or collect it inside the block.
    """
    with temporary_dir(spark, "pins") as folder:
        token = _checkpoint_scope_dir.set(folder)
        try:
            yield
        finally:
            _checkpoint_scope_dir.reset(token)


@contextmanager
def temporary_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path under the shared root and delete it on exit."""
    path = new_dir_path(spark, name)
    try:
        yield path
    finally:
        remove_owned_dir(spark, path)


@contextmanager
def temporary_checkpointer(
    spark: SparkSession, name: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``checkpoint_table`` whose tables are deleted on exit."""
    with temporary_dir(spark, name) as folder:
        yield lambda rows: write_and_read_back(
            rows, new_dir_path(spark, "table", folder)
        )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new Parquet table; the path must not exist yet."""
    with default_settings(rows.sparkSession, SMALL_ARROW_BATCHES):
        rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)


def write_and_read_back(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back with the same columns, even if it is empty."""
    write_table(rows, path, *partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Commit a directory by atomically writing its manifest."""
    temp_path = f"{folder}/{_MANIFEST}.draft"
    write_bytes(spark, temp_path, json.dumps(manifest).encode())
    fs, hadoop_path = _locate(spark, temp_path)
    if not fs.rename(hadoop_path, _locate(spark, f"{folder}/{_MANIFEST}")[1]):
        raise OSError(f"could not mark {folder} as finished")


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the manifest of a committed directory."""
    if not has_manifest(spark, folder):
        raise FileNotFoundError(f"{folder} is missing, or its write never finished")
    return json.loads(read_bytes(spark, f"{folder}/{_MANIFEST}"))


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a manifest."""
    return is_file(spark, f"{folder}/{_MANIFEST}")


def iter_committed_dirs(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield committed subdirectories of ``parent`` matching ``prefix``, in reverse name order."""
    for name in reversed(list_dir(spark, parent)):
        folder = f"{parent.rstrip('/')}/{name}"
        if name.startswith(prefix) and has_manifest(spark, folder):
            yield folder


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside a folder; none if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that code outside Spark resolves it as Spark does."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for use in tasks. Paths without a scheme are local."""
    if not re.match(r"\w+:/", path):
        return FileSystem.from_uri(Path(path))
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@="))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; it must not exist yet."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop filesystem and path, to support any storage that Spark can write to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
