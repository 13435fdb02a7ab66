import math
from collections import Counter

import numpy as np
import pytest
import regex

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
from trainfeed.llm.language import fit_language_model, identify_languages
from trainfeed.runtime import create_local_dataframe

# Two synthetic languages that share some syllables.
SYLLABLES = {"aa": ["ba", "de", "fi", "gö"], "bb": ["ba", "de", "zu", "ки"]}
TRAINING_ROWS = [
    (i, generate_text(i, 15, SYLLABLES[lang]), lang)
    for i, lang in enumerate(["aa", "bb"] * 4)
]


def create_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, text string, lang string")


def reference_predict(text):
    def extract_features(word, n):
        return (
            [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]
        )

    def tokenize(text):
        return regex.findall(
            r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text)
        )

    counts = {(lang, n): Counter() for lang in SYLLABLES for n in range(5)}
    for _, sample, lang in TRAINING_ROWS:
        for n in range(5):
            counts[lang, n].update(
                feature
                for word in tokenize(sample)
                for feature in extract_features(word, n)
            )
    costs = dict.fromkeys(SYLLABLES, 0.0)
    for word, frequency in Counter(tokenize(text)).items():
        for n in (0, 4, 3, 2, 1):
            if known_features := [
                f
                for f in extract_features(word, n)
                if any(counts[k, n][f] for k in costs)
            ]:
                for lang in costs:
                    lang_counts = counts[lang, n]
                    feature_costs = [
                        (
                            math.log(lang_counts.total() / lang_counts[f])
                            if lang_counts[f]
                            else 16
                        )
                        for f in known_features
                    ]
                    costs[lang] += frequency * sum(feature_costs) / len(feature_costs)
                break
    margin = abs(costs["aa"] - costs["bb"]) / math.sqrt(len(tokenize(text)))
    return min(costs, key=costs.get), 1 / (1 + math.exp(-margin))


def test_word_scores_and_ngram_backoff_match_reference_on_edge_cases(spark):
    invalid_rows = [(None, None, "aa"), (50, "", "bb"), (51, "zuzu zuzu", None)]
    model = fit_language_model(
        add_conflicting_columns(create_labelled_df(spark, TRAINING_ROWS + invalid_rows))
    )
    texts = ["bade", "GÖFIGÖFIGÖFI", "xxzuxx bade", "qки", "ö", "qqq", "12 + 3", "́"]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    predictions = identify_languages(
        add_conflicting_columns(create_docs_df(spark, rows)), model
    ).collect()
    assert sort_rows(row.doc_id for row in predictions) == sort_rows(
        doc_id for doc_id, _ in rows
    )
    for doc_id, text in rows:
        lang, score = (
            reference_predict(text)
            if regex.search(r"\p{L}", text or "")
            else ("und", 0)
        )
        assert (doc_id, lang, pytest.approx(score, abs=1e-4)) in list(
            map(tuple, predictions)
        )


def test_identifies_language_of_held_out_documents(spark, small_dir):
    predictions = collect_by_key(queries.predict_languages(spark, small_dir), "doc_id")
    docs = read_table_records(small_dir, "documents")
    held_out_docs = [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.97
    )


def test_sampling_retains_rare_language_and_vocabulary_size_is_bounded(spark):
    majority_rows = [
        (i, generate_text(i, 30, SYLLABLES["aa"]), "aa") for i in range(100, 400)
    ]
    docs = create_labelled_df(spark, majority_rows + TRAINING_ROWS[1:2])
    model = fit_language_model(docs, docs_per_language=10, features_per_language=20)
    assert all(len(vocabulary.savings) <= 2 * 20 for vocabulary in model.vocabularies)
    assert model.predict(["zuки zuzu", "figö"]).field("lang_pred").to_pylist() == [
        "bb",
        "aa",
    ]


def test_treats_invalid_utf8_bytes_as_word_separators(spark):
    # The text deliberately contains invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, concat('zuzu', string(X'FFC3'), 'zuки') AS text"
    )
    model = fit_language_model(create_labelled_df(spark, TRAINING_ROWS))
    assert identify_languages(malformed_df, model).first().lang_pred == "bb"


def test_empty_model_predicts_undetermined_language(spark):
    model = fit_language_model(create_labelled_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(create_docs_df(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(create_docs_df(spark, []), model).count() == 0
