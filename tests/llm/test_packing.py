import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import collect_records, read_table_records
from trainfeed.llm import queries
from trainfeed.llm.packing import pack_documents
from trainfeed.llm.packing_plan import (
    WindowRun,
    nonnegative_least_squares,
    plan_windows,
)


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(tokenizer_path, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@settings(max_examples=100, deadline=None, database=None)
@given(st.integers(0, 1000))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (8, 20)).astype(float)
    target = rng.normal(3, 5, 8)
    solution = nonnegative_least_squares(matrix, target)
    negative_gradient = matrix.T @ (target - matrix @ solution)
    assert solution.min() >= 0 and negative_gradient.max() < 1e-6
    np.testing.assert_allclose(negative_gradient[solution > 0], 0, atol=1e-6)


@settings(max_examples=200, deadline=None, database=None)
@given(
    counts=st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**11]), min_size=1, max_size=24),
    depth=st.integers(1, 4),
)
def test_plan_assigns_every_chunk_exactly_once(counts, depth):
    assigned_counts = Counter()
    for sizes, repeats in plan_windows(np.array([0, *counts]), depth):
        assert sum(sizes) <= len(counts) and repeats > 0
        assigned_counts.update(
            {size: n * repeats for size, n in Counter(sizes).items()}
        )
    assert [assigned_counts[size] for size in range(1, len(counts) + 1)] == counts


def test_nnls_plan_uses_fewer_windows_than_greedy_packing():
    histogram = np.bincount([4, 3, 3] * 100, minlength=11)
    assert plan_windows(histogram, depth=3) == [WindowRun((4, 3, 3), 100)]
    assert sum(run.repeats for run in plan_windows(histogram, depth=1)) > 110


def test_packs_all_corpus_tokens_with_low_padding_overhead(spark, small_dir, path):
    docs = read_table_records(small_dir, "documents")
    token_ids_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(path, [doc["text"] for doc in docs]),
        )
    )
    chunks = collect_records(queries.pack_sequences(spark, small_dir))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            doc_lengths[chunk["doc_id"]],
            len(token_ids),
        )
        doc_lengths[chunk["doc_id"]] += chunk["length"]
        chunk_token_ids = np.array(
            token_ids[chunk["start"] :][: chunk["length"]], "<u4"
        )
        assert chunk["ids_crc32"] == zlib.crc32(chunk_token_ids)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_padded_sequences(spark, path):
    packing = pack_documents(
        add_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS)),
        path,
        1,
        window=256,
    )
    actual = defaultdict(Counter)
    sequences = collect_records(packing.sequences(pad_id=70_000))
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(token_ids) == 256 and set(token_ids[sequence["n_tokens"] :]) <= {
            70_000
        }
        for chunk in sequence["pieces"]:
            actual[chunk["doc_id"]].update(
                enumerate(
                    token_ids[chunk["offset"] :][: chunk["length"]], chunk["start"]
                )
            )
    expected = defaultdict(Counter)
    for (doc_id, _), token_ids in zip(
        EDGE_CASE_ROWS, reference_token_ids(path, [text for _, text in EDGE_CASE_ROWS])
    ):
        expected[doc_id].update(enumerate(token_ids))
    assert actual == expected and len(sequences) == packing.n_sequences


def test_equal_length_document_placement_is_independent_of_partitioning(spark, path):
    rows = [(doc_id, generate_text(doc_id % 3, 5)) for doc_id in range(40)]
    first, second = (
        collect_sorted_tuples(
            pack_documents(docs, path, 1, window=64, grain=1).placed(F.crc32("ids"))
        )
        for docs in (
            create_docs_df(spark, rows, 1),
            create_docs_df(spark, rows[::-1], 4),
        )
    )
    assert first == second


def test_empty_input_returns_no_sequences_and_invalid_window_raises(spark, path):
    assert pack_documents(create_docs_df(spark, []), path, 1).sequences().count() == 0
    with pytest.raises(ValueError, match="divide"):
        pack_documents(create_docs_df(spark, []), path, 1, window=100)
