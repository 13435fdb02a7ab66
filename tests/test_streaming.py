"""Tests for streaming jobs with late data, duplicate rows, restarts and a replayed micro-batch."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.support import descent, pictures
from tests.support.compare import assert_same_rows, collect_records, read_table_records
from tests.support.photos import decoded, read_distinct_labels
from trainfeed.queries import streams


def delete_last_commit(commits_dir: Path):
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_distinct_uploads(data_dir):
    return {
        row["upload_id"]: row for row in read_table_records(data_dir, "photo_uploads")
    }


def expected_upload_statuses(data_dir):
    decoded_uploads = decoded(data_dir, "photo_uploads", "upload_id")
    labels = read_distinct_labels(data_dir)
    statuses = {}
    for key, row in read_distinct_uploads(data_dir).items():
        violations = {
            "bad_content": key not in decoded_uploads,
            "no_label": row["label"] is None,
            "unknown_label": row["label"] not in labels,
        }
        statuses[key] = next(
            (name for name, violated in violations.items() if violated), "ok"
        )
    return statuses


def daily_totals(data_dir):
    decoded_uploads = decoded(data_dir, "photo_uploads", "upload_id")
    layers = read_table_records(data_dir, "backbone_layers")
    head = descent.load_head(data_dir, "current")
    keys_by_day = defaultdict(list)
    totals = []
    for key, row in read_distinct_uploads(data_dir).items():
        keys_by_day[(row["sent_at"] or row["received_at"]).date()].append(key)
    for day, keys in keys_by_day.items():
        photos = [decoded_uploads[key] for key in keys if key in decoded_uploads]
        scored = [
            (label, *pictures.classify(image, layers, *head)) for label, image in photos
        ]
        totals.append(
            {
                "upload_day": day,
                "n_uploads": len(keys),
                "n_scored": len(scored),
                "n_labelled": sum(label is not None for label, _, _ in scored),
                "n_correct": sum(label == predicted for label, predicted, _ in scored),
                "mean_confidence": (
                    np.mean([row[2] for row in scored]) if scored else None
                ),
            }
        )
    return totals


def test_daily_totals_match_python_reference(spark, small_dir):
    actual = collect_records(streams.stream_classify_uploads(spark, small_dir))
    assert_same_rows(actual, daily_totals(small_dir), 2e-3)
