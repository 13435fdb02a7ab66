import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import collect_by_key, read_table_records
from trainfeed.llm import queries
from trainfeed.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from trainfeed.llm.quality_model import (
    FEATURES,
    describe_model,
    fit_quality_model,
    filter_by_quality,
    extract_text_features,
    score_quality,
)
from trainfeed.runtime import create_local_dataframe


def accuracy(model, features, labels):
    return np.mean((model.probabilities(features) > 0.5) == labels)


def test_main_effects_fit_nonlinearity_but_interactions_require_pairwise_terms():
    train, test = np.random.default_rng(0).uniform(-1, 1, (2, 3000, 4))
    nonlinear_target = lambda x: abs(x[:, 2]) < 0.4
    xor_target = lambda x: (x[:, 0] > 0) != (x[:, 3] > 0)
    no_pairs = BoostingConfig(pairs=0)
    assert (
        accuracy(
            fit_additive(train, nonlinear_target(train), no_pairs),
            test,
            nonlinear_target(test),
        )
        > 0.97
    )
    assert (
        accuracy(
            fit_additive(train, xor_target(train), no_pairs), test, xor_target(test)
        )
        < 0.6
    )
    model = fit_additive(train, xor_target(train), BoostingConfig(pairs=1))
    assert (
        model.terms[-1].features == (0, 3)
        and accuracy(model, test, xor_target(test)) > 0.93
    )
    restored = AdditiveModel.from_json(model.to_json())
    np.testing.assert_array_equal(
        restored.probabilities(test), model.probabilities(test)
    )


def test_text_features_match_expected_values_regardless_of_adjacent_texts():
    text = "Go go GO!\nab, 12 #\nGo go GO!"
    actual = dict(zip(FEATURES, extract_text_features(["go", "", text, "go go"])[2]))
    expected = {
        "upper_share": 6 / 28,
        "symbol_share": 1 / 28,
        "space_share": 8 / 28,
        "word_length": 20 / 9,
        "doubled_word_share": 2 / 9,
        "repeated_word_share": 4 / 9,
        "repeated_pair_share": 2 / 9,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not extract_text_features([""]).any()


def test_classifier_is_accurate_on_held_out_documents(spark, medium_dir):
    scored = collect_by_key(queries.classify_quality(spark, medium_dir), "doc_id")
    assert len(scored) == len(read_table_records(medium_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())
    labels = read_table_records(medium_dir, "labels")
    held_out = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        > 0.97
    )


def test_fit_score_and_filter_handle_edge_case_rows_and_labels(spark):
    # The low-quality documents are synthetic: a single repeated word.
    regular_rows = [
        (key, generate_text(key, 60) if key % 2 else "spam!! " * key)
        for key in range(100, 160)
    ]
    labels = [(key, key % 2) for key, _ in regular_rows] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, regular_rows + EDGE_CASE_ROWS)
    )
    labels = create_local_dataframe(spark, labels, "doc_id long, quality int")
    model = fit_quality_model(docs_df, labels, max_rows=40)
    scored = score_quality(docs_df, model).collect()
    assert sort_rows(row.doc_id for row in scored) == sort_rows(
        key for key, _ in regular_rows + EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert all(by_id[key].predicted == key % 2 for key, _ in regular_rows)
    assert by_id[1].score == by_id[2].score
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored
    )
    assert describe_model(model)[0][1] > 0


def test_model_fitted_without_labels_scores_one_half(spark):
    model = fit_quality_model(
        create_docs_df(spark, []),
        create_local_dataframe(spark, [], "doc_id long, quality int"),
    )
    assert collect_sorted_tuples(
        score_quality(create_docs_df(spark, [(1, "text")]), model)
    ) == [(1, 0.5, 1)]
    assert score_quality(create_docs_df(spark, []), model).count() == 0
