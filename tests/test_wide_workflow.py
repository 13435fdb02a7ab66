from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.support import descent
from tests.support.compare import assert_same_rows, collect_by_key, collect_records
from tests.support.photos import (
    TINY_CHANNEL_LAST,
    MeanColourNetwork,
    read_distinct_labels,
)
from trainfeed.operators.fitting import workers
from trainfeed.operators.tuning import GRID_RATES
from trainfeed.plans import wide_workflow
from trainfeed.plans.wide_workflow import WideSettings, run_wide_workflow
from trainfeed.queries import classifiers, inputs

SETTINGS = WideSettings(
    TINY_CHANNEL_LAST,
    MeanColourNetwork(),
    (0.01, np.inf),
    workers=3,
    batch_size=13,
    epochs=3,
)


def test_losses_match_reference_training_with_same_sharding(spark, small_dir):
    actual = collect_by_key(
        classifiers.workflow_wide_steps(spark, small_dir), "photo_id"
    )
    features = collect_by_key(
        classifiers.extract_features(spark, small_dir), "photo_id"
    )
    assert actual.keys() == features.keys()
    rows = sorted(
        (row | features[key] for key, row in actual.items()),
        key=lambda row: (row["local_pos"], row["shard"]),
    )
    train, val = (
        [row for row in rows if row["split"] == split] for split in ("train", "val")
    )
    assert [(row["local_pos"], row["shard"]) for row in train] == [
        divmod(position, 8) for position in range(len(train))
    ]
    fit_kwargs = {
        "workers": 8,
        "batch": len(train) // 32,
        "n_classes": len(read_distinct_labels(small_dir)),
    }
    heads = {lr: descent.fit(train, train, lr, **fit_kwargs)[0] for lr in GRID_RATES}
    best_lr = min(heads, key=lambda lr: descent.evaluate_head(heads[lr], val)[0])
    assert {row["best_lr"] for row in rows} == {best_lr}
    expected = descent.compute_row_losses(heads[best_lr], rows)
    np.testing.assert_allclose([row["loss"] for row in rows], expected, atol=1e-6)


def test_restart_skips_completed_epochs_and_rejects_changed_inputs(
    spark, small_dir, tmp_path, monkeypatch
):
    def run(
        output_name="out",
        settings=SETTINGS,
        table=inputs.table_path(small_dir, "photos"),
    ):
        return run_wide_workflow(
            spark, table, f"{tmp_path}/cache", f"{tmp_path}/{output_name}", settings
        )

    def interrupt_second_val_scan(feed, split, *args):
        scanned_splits.append(split)
        if scanned_splits.count("val") == 2 and split == "val":
            raise InterruptedError
        return scan(feed, split, *args)

    uninterrupted = run("unbroken")
    scan = workers.scan
    scanned_splits = []
    monkeypatch.setattr(workers, "scan", interrupt_second_val_scan)
    with pytest.raises(InterruptedError):
        run()
    for completed_stage in ("prepare_datasets", "photo_features", "store_feed"):
        monkeypatch.setattr(wide_workflow, completed_stage, None)
    resumed = run()
    assert (
        scanned_splits.count("val") == 4
        and len(list(Path(tmp_path, "out/epochs").iterdir())) == 3
    )
    assert_same_rows(
        collect_records(resumed.photos), collect_records(uninterrupted.photos)
    )
    assert [row.status for row in resumed.trials.orderBy("trial_id").collect()] == [
        "ok",
        "failed",
    ]

    inputs.photos(spark, small_dir).fillna("relabelled").write.parquet(
        f"{tmp_path}/changed"
    )
    other_settings = [
        replace(SETTINGS, network=MeanColourNetwork("other")),
        replace(SETTINGS, batch_size=12),
    ]
    for overrides in [
        {"table": f"{tmp_path}/changed"},
        *({"settings": other} for other in other_settings),
    ]:
        with pytest.raises(ValueError, match="another workflow"):
            run(**overrides)
