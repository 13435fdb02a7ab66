import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
)
from tests.support.compare import collect_by_key, read_table_records
from trainfeed.llm import queries
from trainfeed.llm.perfect_hash import PerfectHash
from trainfeed.llm.token_store import TokenStore, write_token_store


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=100, deadline=None, database=None)
@given(st.sets(st.integers(0, 2**64 - 1), max_size=300))
def test_hash_is_minimal_and_perfect(keys):
    keys = np.array(list(keys), np.uint64)
    perfect_hash = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))


def test_hash_uses_under_four_bits_per_key_and_rejects_duplicates():
    assert (
        len(PerfectHash.build(np.arange(50_000, dtype=np.uint64)).to_bytes()) * 8
        < 4 * 50_000
    )
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.uint64([5, 5]))


def test_corpus_round_trips_in_doc_id_order(spark, small_dir, encode):
    actual = collect_by_key(queries.store_tokens(spark, small_dir), "doc_id")
    offset = 0
    for doc in sorted(
        read_table_records(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(encode(doc["text"]), "<u4")
        assert list(actual.pop(doc["doc_id"]).values())[1:] == [
            offset,
            len(ids),
            zlib.crc32(ids),
        ]
        offset += len(ids)
    assert not actual


def test_edge_case_rows_are_stored_and_fetched_by_key(spark, path, encode, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + 3 * i, generate_text(i, i)) for i in range(30)]
    docs_df = add_conflicting_columns(create_docs_df(spark, rows))
    parent_dir = tmp_path / "two words"
    written_store = write_token_store(
        docs_df, path, 1, str(parent_dir), keys_per_index=4
    )
    (store_dir,) = parent_dir.iterdir()
    store = TokenStore.open(spark, str(store_dir))
    raw_tokens = np.concatenate(
        [np.fromfile(Path(store_dir, name), "<u2") for name in store.shard_files]
    )
    assert store == written_store and store.n_tokens == len(raw_tokens)
    assert sorted(raw_tokens) == sorted(
        token for _, text in rows for token in encode(text)
    )

    missing_rows = [(key, None) for key in range(101, 190, 3)]
    fetched = collect_by_key(
        store.fetch(create_docs_df(spark, rows[::2] + rows[:9] + missing_rows)),
        "doc_id",
    )
    assert fetched.keys() == {key for key, _ in rows[::2] + rows[:9]} - {None}
    for key, row in fetched.items():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids in [encode(text) for doc_id, text in rows if doc_id == key]
        assert (
            ids
            == store.get(key).tolist()
            == raw_tokens[row["start"] :][: row["n_tokens"]].tolist()
        )
    assert all(store.get(key) is None for key, _ in missing_rows)


def test_large_token_ids_are_stored_as_uint32(spark, path):
    store = write_token_store(create_docs_df(spark, [(1, "")]), path, end_id=70_000)
    assert (store.id_type, store.get(1).tolist()) == ("<u4", [70_000])


def test_empty_input_creates_empty_store(spark, path):
    store = write_token_store(create_docs_df(spark, []), path, 1)
    assert store.n_tokens == 0 and store.get(1) is None
    assert store.fetch(create_docs_df(spark, [(1, "")])).count() == 0
