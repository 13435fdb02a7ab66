"""Single-machine reference implementation of mini-batch gradient descent."""

import math
from itertools import cycle, islice

import numpy as np

from tests.support.compare import read_table_records


def read_valid_rows(data_dir, split=None):
    def is_valid(row):
        values = row["features"] or []
        finite = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        return len(values) == len(finite) == 64 and row["label_index"] in range(30)

    rows = filter(is_valid, read_table_records(data_dir, "feature_vectors"))
    split_rows = (row for row in rows if split in (None, row["split"]))
    return sorted(split_rows, key=lambda row: row["sample_id"])


def load_head(data_dir, name):
    rows = [
        row
        for row in read_table_records(data_dir, "classifier_heads")
        if row["head"] == name
    ]
    rows.sort(key=lambda row: row["class_index"])
    params = np.array([[*row["weights"], row["bias"]] for row in rows])
    return params, [row["label"] for row in rows]


def compute_row_losses(params, rows):
    logits = np.array([[*row["features"], 1.0] for row in rows]) @ params.T
    one_hot = np.eye(len(params))[[row["label_index"] for row in rows]]
    return np.logaddexp.reduce(logits, axis=1) - (logits * one_hot).sum(axis=1)


def evaluate_head(params, rows):
    """Return the mean loss, accuracy and mean gradient."""
    inputs = np.array([[*row["features"], 1.0] for row in rows])
    labels = np.array([row["label_index"] for row in rows])
    logits = inputs @ params.T
    probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    gradient = (probs - np.eye(len(params))[labels]).T @ inputs / len(rows)
    return (
        compute_row_losses(params, rows).mean(),
        np.mean(logits.argmax(axis=1) == labels),
        gradient,
    )


def fit_archive(data_dir, **options):
    return fit(
        read_valid_rows(data_dir, "train"), read_valid_rows(data_dir, "val"), **options
    )


def fit(
    train,
    val,
    rate=0.001,
    epochs=5,
    workers=1,
    batch=32,
    n_classes=30,
    decay_every=None,
    laps=None,
):
    """Return the fitted parameters and per-epoch metrics. ``laps`` holds one version of ``train`` per pass."""
    params = np.zeros((n_classes, len(train[0]["features"]) + 1))
    velocity, history = np.zeros_like(params), []
    passes = laps or [train]
    train_iters = [
        cycle([r for pass_rows in passes for r in pass_rows[w::workers]])
        for w in range(workers)
    ]
    val_iters = [cycle(val[w::workers]) for w in range(workers)]
    for epoch in range(epochs):
        lr = rate * workers * (0.1 ** (epoch // decay_every) if decay_every else 1)
        train_metrics, val_metrics = [], []
        for _ in range(len(train) // (batch * workers)):
            results = [
                evaluate_head(params, list(islice(row_iter, batch)))
                for row_iter in train_iters
            ]
            train_metrics.append([result[:2] for result in results])
            velocity = 0.9 * velocity + np.mean(
                [result[2] for result in results], axis=0
            )
            params = params - lr * velocity
        for _ in range(max(1, len(val) // (batch * workers))):
            val_metrics += [
                evaluate_head(params, list(islice(row_iter, batch)))[:2]
                for row_iter in val_iters
            ]
        worker_means = np.mean(train_metrics, axis=0)
        val_means = np.mean(val_metrics, axis=0)
        history.append(
            {
                "epoch": epoch,
                "lr": lr,
                "train_losses": worker_means[:, 0].tolist(),
                "train_accs": worker_means[:, 1].tolist(),
                "train_loss": worker_means[:, 0].mean(),
                "train_acc": worker_means[:, 1].mean(),
                "val_loss": val_means[0],
                "val_acc": val_means[1],
                "weight_norm": np.linalg.norm(params),
            }
        )
    return params, history


def select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


def make_blobs(
    n_rows, split, seed=0, n_features=5, n_classes=3, first_id=0, **extra_fields
):
    """Generate Gaussian classification data in which each class shifts the mean of one feature."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(n_classes, size=n_rows)
    features = np.float32(
        rng.normal(size=(n_rows, n_features)) + 2 * np.eye(n_features)[labels]
    )
    return [
        dict(
            extra_fields,
            sample_id=first_id + 3 * i,
            split=split,
            label_index=label,
            features=values,
        )
        for i, (label, values) in enumerate(zip(labels.tolist(), features.tolist()))
    ]


def create_features_df(spark, rows, extra_ddl=""):
    schema = f"sample_id bigint, split string, label_index int, features array<float>{extra_ddl}"
    return spark.createDataFrame(rows[::-1], schema)
