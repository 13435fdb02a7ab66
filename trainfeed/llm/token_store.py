"""Token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory containing three kinds of files:

- ``tokens-*.bin``: raw little-endian token ids, sorted by ascending document id and suitable for
  memory mapping. Ids take two bytes if the vocabulary allows, otherwise four.
- ``index-*.bin``: for one hash partition of the keys, an 8-byte length, a minimal perfect hash
  function of that length, and one ``INDEX_RECORD_DTYPE`` record per slot. Keys are not stored;
  a record's fingerprint verifies that it matches the lookup key.
- the manifest, written last, which lists the files. Every task attempt writes to a unique file
  name, so a failed or retried task cannot corrupt a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trainfeed.kernels.hashing import mix64
from trainfeed.llm import frames, tokens
from trainfeed.llm.perfect_hash import PerfectHash
from trainfeed.runtime import map_groups, map_sorted_groups, ship_package
from trainfeed.sources import folders

# Offsets and lengths are measured in tokens, not bytes.
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("length", "<u4")]
)

_LOCATIONS_SCHEMA = "doc_id long, shard long, offset long, length long"
_HEADER_BYTES = 8
_IDS_PER_READ = 1 << 19


@dataclass(frozen=True)
class TokenStore:
    """A handle to a completed store. It holds only file metadata and can be sent to any process."""

    folder: str
    id_type: str
    shard_files: list[str]
    shard_starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing store."""
        return cls(
            folders.qualify_path(spark, folder), **folders.read_manifest(spark, folder)
        )

    @property
    def n_tokens(self) -> int:
        """The total number of tokens across all shards."""
        return self.shard_starts[-1]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's ids or None, using one record read and one shard read (no Spark)."""
        key_fingerprint = _fingerprints(np.array([doc_id], np.int64))
        index_file = self.index_files[
            _partition_ids(key_fingerprint, len(self.index_files))[0]
        ]
        if index_file is None:
            return None
        perfect_hash, records_offset = _read_perfect_hash(f"{self.folder}/{index_file}")
        slot = int(perfect_hash.slots(key_fingerprint)[0])
        if slot < 0:
            return None
        with _open(f"{self.folder}/{index_file}") as file:
            content = file.read_at(
                INDEX_RECORD_DTYPE.itemsize,
                records_offset + slot * INDEX_RECORD_DTYPE.itemsize,
            )
        fingerprint, offset, shard, length = np.frombuffer(content, INDEX_RECORD_DTYPE)[
            0
        ].item()
        if fingerprint != key_fingerprint.item():
            return None
        with _open(f"{self.folder}/{self.shard_files[shard]}") as file:
            return self._read_ids(file, offset, offset + length)

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up ``keys_df.doc_id`` in the index and read the matching documents.

        Returns one row per distinct key found: ``doc_id``, ``start`` (the global token offset),
        ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers.
        """
        broadcast_store = keys_df.sparkSession.sparkContext.broadcast(self)
        distinct_keys_df = (
            keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        )
        locations_df = map_groups(
            _with_index_partition(distinct_keys_df, len(self.index_files)),
            ["part"],
            lambda partition: broadcast_store.value._locate(partition),
            _LOCATIONS_SCHEMA,
        )
        return map_sorted_groups(
            locations_df,
            ["shard"],
            "offset",
            lambda batches: broadcast_store.value._read_shard(batches),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _locate(self, keys: pa.Table) -> pa.Table:
        doc_ids = keys["doc_id"].to_numpy()
        index_file = self.index_files[keys["part"][0].as_py()]
        records, is_match = np.zeros(len(doc_ids), INDEX_RECORD_DTYPE), np.zeros(
            len(doc_ids), bool
        )
        if index_file is not None:
            perfect_hash, records_offset = _read_perfect_hash(
                f"{self.folder}/{index_file}"
            )
            with _open(f"{self.folder}/{index_file}") as file:
                records = np.frombuffer(
                    file.read(), INDEX_RECORD_DTYPE, offset=records_offset
                )
            key_fingerprints = _fingerprints(doc_ids)
            records = records[perfect_hash.slots(key_fingerprints)]
            is_match = records["fingerprint"] == key_fingerprints
        fields = {
            key: np.int64(records[key][is_match])
            for key in ("shard", "offset", "length")
        }
        return pa.table({"doc_id": doc_ids[is_match], **fields})

    def _read_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read documents from a shard, coalescing adjacent ones into reads of bounded size."""
        for batch in batches:
            shard = batch["shard"][0].as_py()
            starts = batch["offset"].to_numpy()
            ends = starts + batch["length"].to_numpy()
            is_boundary = (starts[1:] != ends[:-1]) | (
                np.diff(starts // _IDS_PER_READ) != 0
            )
            with _open(f"{self.folder}/{self.shard_files[shard]}") as file:
                for start_row, end_row in pairwise(
                    [0, *(np.flatnonzero(is_boundary) + 1), len(starts)]
                ):
                    ids = self._read_ids(file, starts[start_row], ends[end_row - 1])
                    offsets = np.append(
                        starts[start_row:end_row] - starts[start_row], len(ids)
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][start_row:end_row],
                            "start": self.shard_starts[shard]
                            + starts[start_row:end_row],
                            "n_tokens": np.diff(offsets),
                            "ids": tokens.ids_to_binary(ids, offsets),
                        }
                    )

    def _read_ids(self, file: pa.NativeFile, start: int, end: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        content = file.read_at((end - start) * itemsize, start * itemsize)
        return np.frombuffer(content, self.id_type, end - start)


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    parent_dir: str | None = None,
    keys_per_index: int = 1 << 16,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write a new store under ``parent_dir``.

    Writes one shard per sorted Spark partition, and one index file per roughly ``keys_per_index``
    keys. Tasks write with PyArrow, which must support the target file system.

    A null or empty text is stored as just ``end_id``. Every row is written. Rows sharing an id are
    ordered by a hash of their text and the index points to the first; rows with a null id come
    last and are not indexed. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    output_dir = folders.new_dir_path(
        spark, "tokens", parent_dir or folders.cache_root(spark)
    )
    qualified_dir = folders.qualify_path(spark, output_dir)
    vocabulary = tokens.broadcast_vocabulary(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(vocabulary.value).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        tokens_written = 0
        if first_batch is None:
            return
        file_name = _unique_file_name("tokens", TaskContext.get().partitionId())
        with _open_output_stream(qualified_dir, file_name) as file:
            for batch in chain([first_batch], batches):
                ids, offsets = tokens.get_encoder(vocabulary.value).encode(
                    batch["text"], end_id
                )
                file.write(ids.astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": tokens_written + offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )
                tokens_written += len(ids)

    sorted_df = frames.select_texts(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    schema = "doc_id long, file string, offset long, length long"
    with folders.temporary_checkpointer(spark, "token-entries") as checkpoint:
        entries_df = checkpoint(
            frames.map_texts(sorted_df, write_shard, schema, tokens.BATCH_BYTES)
        )
        shard_stats = sorted(
            entries_df.groupBy("file").agg(F.sum("length"), F.count("doc_id")).collect()
        )
        shard_files = [name for name, _, _ in shard_stats]
        n_partitions = sum(n_keys for _, _, n_keys in shard_stats) // keys_per_index + 1
        index_files = _write_index(entries_df, qualified_dir, shard_files, n_partitions)
    shard_starts = list(
        accumulate((n_tokens for _, n_tokens, _ in shard_stats), initial=0)
    )
    store = TokenStore(qualified_dir, id_type, shard_files, shard_starts, index_files)
    folders.write_manifest(
        spark, output_dir, {k: v for k, v in asdict(store).items() if k != "folder"}
    )
    return store


def _write_index(
    entries_df: DataFrame, folder: str, shard_files: list[str], n_partitions: int
) -> list[str | None]:
    sc = entries_df.sparkSession.sparkContext
    shard_by_file = sc.broadcast(
        {name: shard for shard, name in enumerate(shard_files)}
    )

    def write_partition(keys: pa.Table) -> pa.Table:
        fingerprints = _fingerprints(keys["doc_id"].to_numpy())
        partition_id = keys["part"][0].as_py()
        perfect_hash = PerfectHash.build(fingerprints)
        slots = perfect_hash.slots(fingerprints)
        records = np.empty(len(keys), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = fingerprints
        records["shard"][slots] = [
            shard_by_file.value[name] for name in keys["file"].to_pylist()
        ]
        records["offset"][slots] = keys["offset"].to_numpy()
        records["length"][slots] = keys["length"].to_numpy()
        file_name = _unique_file_name("index", partition_id)
        header = perfect_hash.to_bytes()
        with _open_output_stream(folder, file_name) as file:
            file.write(
                len(header).to_bytes(_HEADER_BYTES, "little")
                + header
                + records.tobytes()
            )
        return pa.table({"part": [partition_id], "file": [file_name]})

    first_location = F.min(F.struct("file", "offset", "length")).alias("first")
    keys_df = (
        entries_df.dropna()
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "first.*")
    )
    index_files_df = map_groups(
        _with_index_partition(keys_df, n_partitions),
        ["part"],
        write_partition,
        "part long, file string",
    )
    file_by_partition = dict(index_files_df.collect())
    return [file_by_partition.get(partition_id) for partition_id in range(n_partitions)]


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Return collision-free fingerprints, so a missing key never matches another key's record."""
    return mix64(doc_ids.view(np.uint64))


def _partition_ids(fingerprints: np.ndarray, n_partitions: int) -> np.ndarray:
    return (fingerprints % np.uint64(n_partitions)).astype(np.int64)


def _with_index_partition(keys_df: DataFrame, n_partitions: int) -> DataFrame:
    ship_package(keys_df.sparkSession)

    @F.arrow_udf("long")
    def get_partition_id_udf(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_partition_ids(_fingerprints(doc_ids.to_numpy()), n_partitions))

    return keys_df.withColumn("part", get_partition_id_udf("doc_id"))


@lru_cache(maxsize=64)
def _read_perfect_hash(path: str) -> tuple[PerfectHash, int]:
    """Return an index file's perfect hash function and the byte offset of its records."""
    with _open(path) as file:
        size = int.from_bytes(file.read(_HEADER_BYTES), "little")
        return PerfectHash.from_bytes(file.read(size)), _HEADER_BYTES + size


def _unique_file_name(prefix: str, partition_id: int) -> str:
    return f"{prefix}-{partition_id:08d}-{uuid.uuid4().hex[:12]}.bin"


def _open(path: str) -> pa.NativeFile:
    filesystem, location = folders.resolve_arrow_path(path)
    return filesystem.open_input_file(location)


def _open_output_stream(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, location = folders.resolve_arrow_path(folder)
    filesystem.create_dir(location)
    return filesystem.open_output_stream(f"{location}/{file_name}")
