"""Compare the relational queries with plain Python so none is verified only by its own SQL."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import descent
from trainfeed.queries import datasets, labels, scoring, tuning


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return [(key, group) for key, group in groups.items() if None not in key]


def distinct(rows, *key_columns):
    return [group[0] for _, group in group_rows(rows, *key_columns)]


def scores(params, row):
    return params @ [*row["features"], 1.0]


def n_correct(params, rows):
    return sum(int(scores(params, row).argmax() == row["label_index"]) for row in rows)


def summarise_trials(trials):
    ok_trials = [
        trial
        for trial in trials
        if trial["status"] == "ok" and trial["loss"] is not None
    ]
    ok_trials = [trial for trial in ok_trials if math.isfinite(trial["loss"])]
    best = min(
        ok_trials, key=lambda trial: (trial["loss"], trial["trial_id"]), default={}
    )
    return len(ok_trials), best.get("trial_id"), best.get("lr"), best.get("loss")


def test_validation_samples_and_learning_rates_follow_expected_distributions(
    spark, medium_dir
):
    valid_rows = descent.read_valid_rows(medium_dir)
    for row in scoring.approx_validation(spark, medium_dir).collect():
        exact_accuracy = n_correct(
            descent.load_head(medium_dir, row.head)[0], valid_rows
        ) / len(valid_rows)
        assert abs(row.n_sampled - len(valid_rows) / 10) < 5 * math.sqrt(
            0.09 * len(valid_rows)
        )
        assert abs(row.accuracy - exact_accuracy) < 2 / math.sqrt(row.n_sampled)
    learning_rates = np.sort(
        [row.lr for row in tuning.tune_candidates(spark, medium_dir).collect()]
    )
    cdf = (np.log(learning_rates) + 10) / 6
    assert np.abs(cdf - np.linspace(0, 1, len(learning_rates))).max() < 2.5 / math.sqrt(
        len(learning_rates)
    )
