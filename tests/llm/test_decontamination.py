"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    add_conflicting_columns,
    edited,
    create_docs_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import collect_by_key, read_table_records
from trainfeed.llm import queries
from trainfeed.llm.alignment import SequenceSpans, align
from trainfeed.llm.decontamination import drop_contaminated, find_contamination
from trainfeed.runtime import create_local_dataframe

BENCHMARK_ITEM = generate_text("item", 40)
SEQUENCES = st.lists(st.integers(2, 5), min_size=1, max_size=20)


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def get_contaminated_ids(spark, injected_texts, items, **options):
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(f'end {n}', 30)}")
        for n, text in enumerate(injected_texts)
    ]
    benchmark_df = create_benchmark_df(spark, list(enumerate(items)))
    result_df = find_contamination(create_docs_df(spark, rows), benchmark_df, **options)
    return {row.doc_id for row in result_df.filter("contaminated").collect()}


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=8))
def test_alignment_matches_reference_smith_waterman(pairs):
    def build_spans(sequences):
        ends = np.cumsum([len(sequence) for sequence in sequences])
        return SequenceSpans(
            np.concatenate(sequences).astype(np.uint64), np.r_[0, ends[:-1]], ends
        )

    items, passages = map(build_spans, zip(*pairs))
    for (item, passage), score, start, end in zip(pairs, *align(items, passages)):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passages.words[start:end])
        )


@pytest.mark.parametrize("block_words", [1 << 21, 50])
def test_flags_exact_edited_and_partial_copies_but_not_incidental_overlaps(
    spark, block_words
):
    words = BENCHMARK_ITEM.split()
    notice = generate_text("notice", 16)
    copies = [
        BENCHMARK_ITEM.upper().replace(" ", ", "),
        edited(BENCHMARK_ITEM, *range(3, 40, 4)),
        " ".join(
            [*words[:9], "two more", *words[9:18], *words[21:30], "and", *words[30:]]
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[5:18]),
    ]
    injected_texts = (
        [BENCHMARK_ITEM] * 30
        + copies
        + [" ".join(words[:7]), " ".join(words[::-1])]
        + [notice] * 30
    )
    rows = [
        (n, f"é🙂 {generate_text(n, 50)} {text} {generate_text(n + 99, 50)}")
        for n, text in enumerate(injected_texts)
    ]
    base_items = [(1, BENCHMARK_ITEM), (2, f"{notice} {generate_text('question', 30)}")]
    boilerplate_items = [
        (n, f"{notice} {generate_text(f'question {n}', 30)}") for n in range(3, 23)
    ]
    benchmark_df = create_benchmark_df(spark, base_items + boilerplate_items)
    actual = collect_by_key(
        find_contamination(
            create_docs_df(spark, rows), benchmark_df, block_words=block_words
        ),
        "doc_id",
    )
    assert {doc_id for doc_id, row in actual.items() if row["contaminated"]} == set(
        range(35)
    )
    for doc_id in (0, 30):
        (match,) = actual[doc_id]["matches"]
        assert (match["item_id"], match["score"]) == (1, 1.0)
        assert rows[doc_id][1][match["start"] : match["end"]] == injected_texts[doc_id]
    for doc_id in range(31, 35):
        assert (
            actual[doc_id]["score"]
            == reference_alignment_score(words, injected_texts[doc_id].split()) / 80
        )

    # When only one item contains the notice, it counts as item content rather than boilerplate.
    actual = find_contamination(
        create_docs_df(spark, rows),
        create_benchmark_df(spark, base_items),
        block_words=block_words,
    )
    assert collect_sorted_tuples(actual.filter("NOT contaminated"), "doc_id") == [
        (35,),
        (36,),
    ]


@pytest.mark.parametrize(
    "copy",
    [edited(BENCHMARK_ITEM, *range(4, 40, 5)), " ".join(BENCHMARK_ITEM.split()[:16])],
    ids=["edited", "partial"],
)
@pytest.mark.parametrize("n_copies, n_verbatim", [(1000, 0), (1, 30)])
def test_detects_copies_regardless_of_corpus_frequency(
    spark, copy, n_copies, n_verbatim
):
    injected_texts = [copy] * n_copies + [BENCHMARK_ITEM] * n_verbatim
    assert get_contaminated_ids(
        spark, [*injected_texts, "clean"], [BENCHMARK_ITEM]
    ) == set(range(len(injected_texts)))


def test_duplicate_and_near_duplicate_items_do_not_suppress_matches(spark):
    prefix = generate_text("part", 14)
    suffix = generate_text("other", 40)
    duplicates = [f"{prefix} {suffix}"] * 30
    variants = [
        f"{BENCHMARK_ITEM} {generate_text(f'variant {n}', 5)}" for n in range(30)
    ]
    injected_texts = [prefix, edited(BENCHMARK_ITEM, *range(4, 40, 5))] * 30
    assert get_contaminated_ids(spark, injected_texts, duplicates + variants) == set(
        range(60)
    )


def test_document_with_many_seed_hits_matches_every_item(spark):
    benchmark_df = create_benchmark_df(spark, [(n, BENCHMARK_ITEM) for n in range(150)])
    (actual,) = find_contamination(
        create_docs_df(spark, [(1, f"{BENCHMARK_ITEM} " * 100)]), benchmark_df
    ).collect()
    assert sorted((m.item_id, m.score) for m in actual.matches) == [
        (n, 1.0) for n in range(150)
    ]


def test_corpus_contamination_matches_substring_search(spark, medium_dir):
    def normalise_text(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = {
        row["item_id"]: normalise_text(row["text"])
        for row in read_table_records(medium_dir, "benchmark")
    }
    actual = collect_by_key(queries.flag_contamination(spark, medium_dir), "doc_id")
    for doc in read_table_records(medium_dir, "documents"):
        text, matches = normalise_text(doc["text"]), actual[doc["doc_id"]]["matches"]
        expected_ids = {item_id for item_id, item in items.items() if item in text}
        assert {match["item_id"] for match in matches} == expected_ids


def test_edge_case_rows_and_items_are_matched_by_text_only(spark):
    contaminated_rows = [
        (7, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        *[(8, f"{VERY_LONG_TEXT} {BENCHMARK_ITEM}")] * 2,
    ]
    edge_case_items = [
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (4, "end"),
        (5, generate_text(5, 3000)),
    ]
    docs = add_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    benchmark_df = add_conflicting_columns(create_benchmark_df(spark, edge_case_items))
    match_counts_df = find_contamination(docs, benchmark_df).selectExpr(
        "doc_id", "size(matches)"
    )
    assert collect_sorted_tuples(match_counts_df) == sort_rows(
        [(k, 0) for k, _ in EDGE_CASE_ROWS] + [(k, 1) for k, _ in contaminated_rows]
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_tuples(
        add_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    )


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    assert (
        find_contamination(
            create_docs_df(spark, []), create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    result_df = find_contamination(
        create_docs_df(spark, [(1, BENCHMARK_ITEM)]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, False, 0.0, [])]
