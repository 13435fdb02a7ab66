from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    add_conflicting_columns,
    create_docs_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import collect_by_key, read_table_records
from trainfeed.llm import queries
from trainfeed.llm.repeats import DedupUnits, remove_repeats, deduplicate_text
from trainfeed.llm.words import Words


def assert_offsets_match_removals(original, row):
    text = original
    for span in reversed(row["removed"]):
        text = text[: span["start"]] + text[span["end"] :]
    assert (text, len(original) - len(text)) == (row["text"], row["removed_chars"])


@pytest.mark.parametrize(("paragraphs", "gap"), [(False, "\n"), (True, "\n\n")])
def test_keeps_first_occurrence_of_each_line_or_paragraph(spark, paragraphs, gap):
    rng = Random(0)
    pool = [
        f"é🙂 {generate_text(n, n % 6, line_words=2 * paragraphs)}".strip()
        for n in range(40)
    ]
    pool += [unit.upper().replace(" ", " \t") for unit in pool[:10]]
    rows = {
        key: rng.choices(pool, k=rng.randint(1, 8))
        for key in rng.sample(range(999), 30)
    }
    docs_df = create_docs_df(
        spark, [(key, gap.join(units)) for key, units in rows.items()]
    )
    actual = collect_by_key(
        remove_repeats(docs_df, DedupUnits(paragraphs, 3, None)), "doc_id"
    )
    counts = Counter()
    for key, units in sorted(rows.items()):
        expected_units = []
        for unit in units:
            counts[words := tuple(unit.lower().split())] += 1
            expected_units += [unit] if len(words) < 3 or counts[words] == 1 else []
        assert actual[key]["text"] == gap.join(expected_units)
        assert_offsets_match_removals(gap.join(units), actual[key])


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(50, 120), st.integers(0, 40), st.integers(0, 40)
)
def test_duplicate_passages_share_windows_covering_their_interior(
    seed, n_words, prefix_len, suffix_len
):
    passage = generate_text(seed, n_words)
    units = DedupUnits(min_words=1000)
    standalone_starts = set(units.find(Words([passage]))[0])
    embedded = Words(
        [
            generate_text(1, 45),
            f"{generate_text(2, prefix_len)} {passage} {generate_text(3, suffix_len)}",
            "end",
        ]
    )
    assert standalone_starts <= set(units.find(embedded)[0] - 45 - prefix_len)
    assert {
        start + offset for start in standalone_starts for offset in range(32)
    } >= set(range(18, n_words - 18))


def test_removes_inline_duplicate_passage_and_preserves_surrounding_text(spark):
    passage = generate_text("passage", 70)
    contexts = {
        key: (generate_text(f"a{key}", 40), generate_text(f"b{key}", 40))
        for key in range(12)
    }
    rows = {
        key: f"{left} {passage} {right}\nThank you."
        for key, (left, right) in contexts.items()
    }
    actual = collect_by_key(
        remove_repeats(create_docs_df(spark, list(rows.items()))), "doc_id"
    )
    assert actual.pop(0)["text"] == rows[0]
    for key, row in actual.items():
        assert row["text"] == "{} {}\nThank you.".format(*contexts[key])
        assert_offsets_match_removals(rows[key], row)


def test_heavily_duplicated_passage_is_kept_only_in_first_document(spark):
    passage = generate_text("everywhere", 55)
    rows = [(key, f"a{key} {passage} z{key}") for key in range(4_000)]
    expected = [rows[0], *((key, f"a{key} z{key}") for key, _ in rows[1:])]
    assert collect_sorted_tuples(
        remove_repeats(create_docs_df(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)


def test_removes_exact_word_spans_at_text_boundaries_and_within_text(spark):
    rows, expected = [], []
    for n in range(0, 40, 4):
        passage = generate_text(n, 50 + n)
        inner_passage = generate_text(n + 1, 50 + n)
        filler = generate_text(n + 2, 9)
        rows += [(n, passage), (n + 1, f"x{filler} {passage.upper()} y")]
        rows += [(n + 2, f"{inner_passage} {filler} {inner_passage} z")]
        expected += [
            (n, passage),
            (n + 1, f"x{filler} y"),
            (n + 2, f"{inner_passage} {filler} z"),
        ]
    assert collect_sorted_tuples(
        remove_repeats(create_docs_df(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)


def test_deduplicated_corpus_has_no_long_duplicate_passages(spark, small_dir):
    actual = collect_by_key(queries.cut_repeated_text(spark, small_dir), "doc_id")
    ngram_doc_counts = Counter()
    for doc in read_table_records(small_dir, "documents"):
        assert_offsets_match_removals(doc["text"], actual[doc["doc_id"]])
        words = actual[doc["doc_id"]]["text"].split()
        ngram_doc_counts.update(
            {hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)}
        )
    assert max(ngram_doc_counts.values()) == 1
    assert sum(not row["removed"] for row in actual.values()) > 0.75 * len(actual)


def test_preserves_edge_case_rows_unless_they_duplicate_an_earlier_document(spark):
    duplicates = [(8, f" {VERY_LONG_TEXT}\n"), (None, generate_text("twice", 60))]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS + duplicates)
    )
    actual = collect_sorted_tuples(remove_repeats(docs_df), "doc_id", "text")
    assert actual == sort_rows([*EDGE_CASE_ROWS, (8, ""), (None, "")])
    assert collect_sorted_tuples(deduplicate_text(docs_df)) == collect_sorted_tuples(
        add_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    )


def test_empty_input_returns_no_rows_and_windows_with_gaps_are_rejected(spark):
    assert remove_repeats(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        DedupUnits(window_words=10)
