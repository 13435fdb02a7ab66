"""Check features and predictions against reference values, and training by validation accuracy."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from tests.support import descent
from tests.support.compare import collect_by_key, collect_records
from tests.support.photos import (
    TINY_CHANNEL_FIRST,
    TINY_CHANNEL_LAST,
    MeanColourNetwork,
    decoded,
    read_distinct_labels,
    usable,
)
from trainfeed.operators.batching import Schedule
from trainfeed.operators.transforms import Field
from trainfeed.plans.batches import Consumer, tensor_batches
from trainfeed.plans.classifier import Classifier, train_classifier
from trainfeed.plans.datasets import prepare_datasets
from trainfeed.plans.preprocess import store_features
from trainfeed.plans.recipes import CHANNEL_LAST
from trainfeed.queries import classifiers, inputs

SCHEDULE = Schedule(epochs=3, batch_size=4, workers=2)


@pytest.fixture(scope="module")
def sets(spark, small_dir):
    return prepare_datasets(inputs.photos(spark, small_dir), "photo_id")


@pytest.mark.parametrize(
    ("query", "workers", "least_accuracy"),
    [
        (classifiers.train_classifier_chw, 1, 0.45),
        (classifiers.train_classifier_hwc, 1, 0.2),
        (classifiers.train_distributed_chw, 2, 0.45),
        (classifiers.train_distributed_hwc, 2, 0.2),
    ],
)
def test_training_reduces_loss_and_reaches_min_accuracy(
    spark, medium_dir, query, workers, least_accuracy
):
    epochs = collect_records(query(spark, medium_dir).orderBy("epoch"))
    first, last = epochs[0], epochs[-1]
    assert {row["epoch"] for row in epochs} == set(range(5))
    assert last["n_rows"] == len(usable(medium_dir))
    assert last["n_classes"] == len(read_distinct_labels(medium_dir))
    assert last["lr"] == 0.001 * workers
    assert last["train_steps"] == last["n_train"] // (32 * workers)
    assert last["val_steps"] == max(
        1, (last["n_rows"] - last["n_train"]) // (32 * workers)
    )
    assert last["train_loss"] < first["train_loss"]
    assert last["val_acc"] >= least_accuracy


@pytest.mark.parametrize(
    "query", [classifiers.tune_classifier_chw, classifiers.tune_classifier_hwc]
)
def test_each_trial_uses_its_own_learning_rate(spark, medium_dir, query):
    best, worst = collect_records(query(spark, medium_dir).orderBy("loss"))
    assert all(math.exp(-10) <= trial["lr"] <= math.exp(-4) for trial in (best, worst))
    assert best["loss"] < worst["loss"] < 2.6
    assert (best["is_best"], worst["is_best"]) == (True, False)


def test_large_training_set_reaches_high_accuracy(spark, data_root):
    last = classifiers.train_classifier_hwc(spark, str(data_root / "sf0.1")).tail(1)[0]
    assert last.epoch == 4 and last.n_train >= 8_000 and last.val_acc >= 0.85


def test_rejects_checkpoint_from_different_network(spark, sets, tmp_path):
    class MaxPoolNetwork(MeanColourNetwork):
        def pooled(self, tensor):
            return tensor.max(axis=(1, 2))

    options = {"schedule": Schedule(1, 40, 2), "checkpoint_dir": str(tmp_path)}
    train_classifier(spark, sets, TINY_CHANNEL_LAST, MeanColourNetwork(), **options)
    with pytest.raises(ValueError, match="another run"):
        train_classifier(
            spark, sets, TINY_CHANNEL_LAST, MaxPoolNetwork("brightest"), **options
        )


def test_batched_network_receives_nearly_full_batches(spark, small_dir):
    class BatchSizeNetwork(MeanColourNetwork):
        batch_size = 20

        def pooled_batch(self, tensors):
            return np.full((len(tensors), 1), len(tensors))

    photos_df = inputs.photos(spark, small_dir)
    stored = store_features(photos_df, "photo_id", CHANNEL_LAST, BatchSizeNetwork())
    assert stored.features.selectExpr("median(features[0])").first()[0] >= 18


def test_training_to_convergence_classifies_held_out_photos(spark, medium_dir):
    splits = collect_by_key(
        classifiers.train_classifier_converged(spark, medium_dir), "split"
    )
    assert splits["train"]["n_rows"] + splits["val"]["n_rows"] == len(
        usable(medium_dir)
    )
    assert splits["val"]["accuracy"] >= 0.85


def test_saved_model_classifies_new_uploads(spark, medium_dir):
    actual = collect_by_key(
        classifiers.train_and_classify_uploads(spark, medium_dir), "upload_id"
    )
    uploads = decoded(medium_dir, "photo_uploads", "upload_id")
    true_labels = {key: label for key, (label, _) in uploads.items()}
    assert {key: row["label"] for key, row in actual.items()} == true_labels
    assert (
        np.mean([row["predicted_label"] == row["label"] for row in actual.values()])
        >= 0.25
    )


def test_training_matches_reference_sgd_on_worker_batches(spark, sets):
    feature_field = Field("x", np.float32, (4, 3))
    mean_pool = Consumer(
        lambda features, _: [features.mean(axis=(2, 3))], [feature_field]
    )
    batches_df = tensor_batches(
        spark, sets, TINY_CHANNEL_FIRST, SCHEDULE, consumer=mean_pool
    )
    batches_df = batches_df.filter("split = 'train'")
    rows = [
        {"features": features, "label_index": label}
        for batch in collect_records(batches_df.orderBy("epoch", "step"))
        for features, label in zip(
            np.reshape(batch["x"], (4, 3)), batch["label_indexes"]
        )
    ]
    params = velocity = np.zeros((sets.n_classes, 4))
    for start in range(0, len(rows), 8):
        velocity = (
            0.9 * velocity + descent.evaluate_head(params, rows[start : start + 8])[2]
        )
        params = params - 0.002 * velocity
    model, _ = train_classifier(
        spark, sets, TINY_CHANNEL_FIRST, MeanColourNetwork(), SCHEDULE
    )
    np.testing.assert_allclose(model.head.params, params, atol=1e-6)


def test_training_is_deterministic_across_partitioning_and_task_retries(
    spark, small_dir, sets
):
    class FailOnceNetwork(MeanColourNetwork):
        def pooled(self, tensor):
            if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            return super().pooled(tensor)

    repartitioned = prepare_datasets(
        inputs.photos(spark, small_dir).repartition(9), "photo_id"
    )
    first, _ = train_classifier(
        spark, sets, TINY_CHANNEL_FIRST, MeanColourNetwork(), SCHEDULE
    )
    second, _ = train_classifier(
        spark, repartitioned, TINY_CHANNEL_FIRST, FailOnceNetwork(), SCHEDULE
    )
    np.testing.assert_array_equal(first.head.params, second.head.params)


def test_loading_model_requires_matching_network_and_recipe(
    spark, small_dir, sets, tmp_path
):
    model, _ = train_classifier(
        spark, sets, TINY_CHANNEL_LAST, MeanColourNetwork(), SCHEDULE
    )
    path = model.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, path, MeanColourNetwork(), TINY_CHANNEL_LAST)
    np.testing.assert_array_equal(loaded.head.params, model.head.params)
    assert list(loaded.head.labels) == read_distinct_labels(small_dir)
    for network, recipe in (
        (MeanColourNetwork("other"), TINY_CHANNEL_LAST),
        (MeanColourNetwork(), None),
    ):
        with pytest.raises(ValueError, match="another recipe or network"):
            Classifier.load(spark, path, network, recipe)


def write_relu_model(path: Path):
    """Write a hand-encoded ONNX test model with a single ReLU node."""

    def encode_field(number, *parts):
        payload = b"".join(parts)
        return bytes([number << 3 | 2, len(payload)]) + payload

    float_type = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"Relu")
    )
    graph_io = encode_field(11, encode_field(1, b"x"), float_type), encode_field(
        12, encode_field(1, b"y"), float_type
    )
    path.write_bytes(
        b"\x08\x08"
        + encode_field(7, node, encode_field(2, b"relu"), *graph_io)
        + encode_field(8, b"\x10\x0d")
    )
