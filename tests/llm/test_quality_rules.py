import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    run_sql,
    read_table_records,
)
from trainfeed.llm import queries
from trainfeed.llm.quality_rules import (
    BASE,
    RULES,
    STANDARD,
    STRICT,
    RuleResults,
    Policy,
    evaluate_rules,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = Random(0), ["a", "b", "A", "é🙂", "#|", *"   \n\n\r\v\xa0"]
    rows = EDGE_CASE_ROWS + [
        (10 + n, "".join(rng.choices(fragments, k=n % 90))) for n in range(400)
    ]
    rows += [(-n, " ".join(["a"] * n)) for n in range(1, 6)]
    results = evaluate_rules(add_conflicting_columns(create_docs_df(spark, rows)))
    expected = sort_rows((key, *reference_metrics(text or "")) for key, text in rows)
    assert collect_sorted_tuples(results.entries, "doc_id", *METRIC_COLUMNS) == expected


def test_query_matches_sql_and_keeps_exactly_the_high_quality_documents(
    spark, medium_dir
):
    actual = collect_by_key(queries.apply_quality_rules(spark, medium_dir), "doc_id")
    expected = run_sql(medium_dir, queries.BASE_MEASUREMENTS_SQL)
    projected_rows = [
        {name: row[name] for name in expected.column_names} for row in actual.values()
    ]
    assert_same_rows(projected_rows, expected.to_pylist())
    for label in read_table_records(medium_dir, "labels"):
        row = actual[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_policies_and_ablations_run_from_saved_rule_results(spark, tmp_path):
    clean_text = generate_text(1, 80)
    texts = [
        clean_text,
        clean_text.upper(),
        "too short",
        "SHORT",
        clean_text + "\nyes" * 9,
        "- " + clean_text,
        "ab# " * 60,
    ]
    saved_path = evaluate_rules(create_docs_df(spark, list(enumerate(texts)))).save(
        str(tmp_path)
    )
    results = RuleResults.open(spark, saved_path)
    passing_ids = [
        collect_sorted_tuples(results.verdicts(p).filter("kept"), "doc_id")
        for p in (BASE, STANDARD, STRICT)
    ]
    assert passing_ids == [[(0,), (1,), (4,), (5,)], [(0,), (4,), (5,)], [(0,)]]
    failures = [
        set(row.reasons) for row in results.verdicts(STRICT).orderBy("doc_id").collect()
    ]
    assert failures[3] == {"few_words", "mostly_capitals"}

    ablations = collect_by_key(results.ablations(STANDARD), "rule")
    policy_rules = set(STANDARD.rules)
    for name in (rule.name for rule in RULES):
        row = ablations[name]
        assert row["in_policy"] == (name in policy_rules)
        assert row["n_failed"] == sum(name in reasons for reasons in failures)
        assert row["n_decided"] == sum(
            reasons & (policy_rules | {name}) == {name} for reasons in failures
        )
        assert row["n_kept_if_switched"] == sum(
            not reasons & (policy_rules ^ {name}) for reasons in failures
        )
    with pytest.raises(ValueError, match="lacks"):
        results.verdicts(Policy("later", ("new_rule",)))


def test_verdict_plan_splits_text_once_without_python_udfs_or_shuffles(
    spark, small_dir
):
    results = evaluate_rules(queries.table(spark, small_dir, "documents"))
    plan = get_physical_plan(results.verdicts(STRICT).filter("kept"))
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("split(") == 1


def test_empty_input_returns_empty_results(spark):
    results = evaluate_rules(create_docs_df(spark, []))
    assert (
        results.verdicts(STANDARD).count() == results.ablations(STANDARD).count() == 0
    )
