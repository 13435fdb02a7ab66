from dataclasses import replace

import pytest

from tests.support.compare import assert_same_rows, collect_by_key, collect_records
from tests.support.photos import (
    TINY_CHANNEL_FIRST,
    TINY_CHANNEL_LAST,
    MeanColourNetwork,
    read_distinct_labels,
)
from trainfeed.operators.batching import Schedule
from trainfeed.plans import workflow
from trainfeed.plans.classifier import Classifier
from trainfeed.plans.workflow import Settings, run_workflow
from trainfeed.queries import classifiers, inputs

SETTINGS = Settings(
    TINY_CHANNEL_FIRST,
    MeanColourNetwork(),
    schedule=Schedule(epochs=2, batch_size=4, workers=3),
)


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def _run(name="out", settings=SETTINGS):
        table_path = inputs.table_path(small_dir, "photos")
        return run_workflow(
            spark, table_path, f"{tmp_path}/cache", f"{tmp_path}/{name}", settings
        )

    return _run


def stop(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize(
    ("query", "least_accuracy"),
    [(classifiers.workflow_chw, 0.45), (classifiers.workflow_hwc, 0.2)],
)
def test_stages_share_split_and_reach_min_accuracy(
    spark, medium_dir, query, least_accuracy
):
    stages = collect_by_key(query(spark, medium_dir), "stage")
    workers = {name: stage["workers"] for name, stage in stages.items()}
    assert workers == {"train": 1, "trial_0": 1, "trial_1": 1, "distributed": 2}
    assert (stages["train"]["lr"], stages["distributed"]["lr"]) == (0.001, 0.002)
    assert len({stage["n_train"] for stage in stages.values()}) == 1
    assert (
        min(stages["train"]["val_acc"], stages["distributed"]["val_acc"])
        >= least_accuracy
    )
    best_trial = min(("trial_0", "trial_1"), key=lambda name: stages[name]["val_loss"])
    assert [name for name, stage in stages.items() if stage["is_best"]] == [best_trial]


def test_restart_skips_completed_stages_and_matches_uninterrupted_run(
    spark, small_dir, run, monkeypatch
):
    expected = collect_records(run("unbroken").stages)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Classifier, "save", stop)
        run()
    for completed_step in ("prepare_datasets", "feature_feed", "search_rate"):
        monkeypatch.setattr(workflow, completed_step, stop)
    assert_same_rows(collect_records(run().stages), expected)

    monkeypatch.setattr(workflow, "fit_head", stop)
    result = run()
    assert_same_rows(collect_records(result.stages), expected)
    model = Classifier.load(
        spark, result.model_path, MeanColourNetwork(), TINY_CHANNEL_FIRST
    )
    assert list(model.head.labels) == read_distinct_labels(small_dir)
    other_steps = replace(TINY_CHANNEL_FIRST, train_steps=TINY_CHANNEL_FIRST.eval_steps)
    other_scaling = replace(TINY_CHANNEL_FIRST, tensor=TINY_CHANNEL_LAST.tensor)
    for overrides in ({"seed": 1}, {"recipe": other_steps}, {"recipe": other_scaling}):
        with pytest.raises(ValueError, match="another workflow"):
            run(settings=replace(SETTINGS, **overrides))
    assert "0x" not in SETTINGS.describe()


def test_distributed_stage_can_use_best_learning_rate(run):
    stages = collect_by_key(
        run(settings=replace(SETTINGS, use_best_rate=True)).stages, "stage"
    )
    (best_trial,) = (stage for stage in stages.values() if stage["is_best"])
    assert stages["distributed"]["lr"] == 3 * best_trial["lr"]
