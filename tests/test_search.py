import math
from threading import Barrier

import pytest

from tests.support import descent
from tests.support.compare import collect_records
from trainfeed.kernels.momentum import Optimizer
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.feeds import store_in_key_order
from trainfeed.operators.tuning import (
    ParzenEstimator,
    RateSpace,
    best_trials,
    propose_rates,
    run_trials,
)
from trainfeed.plans.search import (
    TrialLog,
    HeadTrialLog,
    SearchSettings,
    get_best_trial,
    search_objective,
    search_rate,
    trial_table,
)
from trainfeed.queries import tuning


def reference_val_loss(data_dir, lr):
    _, history = descent.fit_archive(data_dir, rate=lr)
    return history[-1]["val_loss"]


@pytest.fixture(scope="module")
def feed(spark):
    rows = descent.make_blobs(70, "train") + descent.make_blobs(
        10, "val", seed=1, first_id=1
    )
    with store_in_key_order(
        descent.create_features_df(spark, rows), "sample_id", 5, 3
    ) as stored_feed:
        yield stored_feed


def test_jointly_trained_large_batch_trials_match_separate_reference_runs(
    spark, small_dir
):
    batch_size = len(descent.read_valid_rows(small_dir, "train")) // 32
    trials = collect_records(tuning.tune_wide_steps(spark, small_dir).orderBy("loss"))
    assert [trial["is_best"] for trial in trials] == [True] + [False] * 6
    for trial in trials:
        _, history = descent.fit_archive(
            small_dir, rate=trial["lr"], workers=8, batch=batch_size
        )
        assert trial["loss"] == pytest.approx(history[-1]["val_loss"], rel=1e-9)


def test_custom_search_runs_in_parallel_resumes_and_stops_when_candidates_run_out(
    spark, tmp_path
):
    def objective(value):
        evaluated.append(round(math.log(value)))
        barrier.wait(30)
        return {0: math.nan, 1: 1.0, 2: 0.5, 3: 0.25, 4: 2.0}[round(math.log(value))]

    evaluated = []
    barrier = Barrier(2)
    estimator = ParzenEstimator(RateSpace(0, 5), n_candidates=6)
    for n_trials in (2, 50):
        trial_log = TrialLog(spark, "test", str(tmp_path))
        trials = search_objective(
            trial_log, objective, [math.exp(5)], n_trials, 2, estimator
        )
    assert sorted(evaluated) == list(range(6)) and get_best_trial(
        trials
    ).lr == pytest.approx(math.exp(3))
    assert [trial.error for trial in trials[:3]] == [
        "KeyError(5)",
        "the loss is nan",
        None,
    ]


def test_failed_trial_is_recorded_and_never_marked_best(spark, feed):
    trials_df = trial_table(
        spark, HeadTrialLog(feed).run_wave([math.inf, 0.01, 0.01])
    ).orderBy("trial_id")
    actual = trials_df.selectExpr(
        "status", "loss is null", "best_loss is null", "is_best"
    ).collect()
    assert actual == [
        ("failed", True, True, False),
        ("ok", False, False, True),
        ("ok", False, False, False),
    ]


def test_interrupted_search_resumes_from_trial_log(feed, tmp_path):
    settings = SearchSettings(n_trials=5, n_random=2)
    uninterrupted = search_rate(HeadTrialLog(feed), settings)
    search_rate(
        HeadTrialLog(feed, folder=str(tmp_path)), SearchSettings(n_trials=4, n_random=2)
    )
    assert (
        search_rate(HeadTrialLog(feed, folder=str(tmp_path)), settings) == uninterrupted
    )
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(ValueError, match="another search"):
        HeadTrialLog(feed, Optimizer(), Schedule(epochs=1), str(tmp_path))


def test_custom_objective_failure_does_not_abort_other_trials(spark):
    rows = [
        (1, trial_id, lr) for trial_id, lr in enumerate([0.0, math.inf, 0.5, 0.001])
    ]
    candidates_df = spark.createDataFrame(
        rows, "search_id bigint, trial_id bigint, lr double"
    )
    trials_df = run_trials(
        candidates_df, lambda lr: (math.log(lr) + 7) ** 2, parallelism=2
    )
    actual = [
        (row.status, row.loss is None, bool(row.error))
        for row in trials_df.sort("lr").collect()
    ]
    assert actual == [
        ("failed", True, True),
        *[("ok", False, False)] * 2,
        ("failed", True, True),
    ]
    assert best_trials(trials_df).first().lr == 0.001


def test_estimator_proposes_lr_near_best_trials(spark):
    log_lrs = [-10 + 6 * i / 39 for i in range(40)]
    rows = [
        (1, trial_id, math.exp(log_lr), (log_lr + 7) ** 2, "ok")
        for trial_id, log_lr in enumerate(log_lrs)
    ]
    schema = "search_id bigint, trial_id bigint, lr double, loss double, status string"
    proposal = propose_rates(spark.createDataFrame(rows, schema)).first()
    assert math.log(proposal.next_lr) == pytest.approx(-7, abs=0.11)
