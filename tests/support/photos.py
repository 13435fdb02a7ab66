"""Helpers to decode the photo table without Spark, plus small recipes and networks for fast training."""

from dataclasses import dataclass, replace

from tests.support.compare import read_table_records
from tests.support.pictures import decode_png
from trainfeed.operators.pictures.steps import (
    RandomFlip,
    RandomResizedCrop,
    Resize,
    ResizeShortSide,
)
from trainfeed.plans.recipes import CHANNEL_FIRST, CHANNEL_LAST

TINY_CHANNEL_FIRST = replace(
    CHANNEL_FIRST,
    name="tiny first",
    train_steps=(RandomResizedCrop(8), RandomFlip()),
    eval_steps=(ResizeShortSide(10, crop=8),),
    side=8,
)
TINY_CHANNEL_LAST = replace(
    CHANNEL_LAST,
    name="tiny last",
    train_steps=(Resize(8, 8),),
    eval_steps=(Resize(8, 8),),
    side=8,
)


@dataclass(frozen=True)
class MeanColourNetwork:
    """Stub for a user-defined network that returns the mean of each colour channel."""

    fingerprint: str = "mean colour"

    def pooled(self, tensor):
        return tensor.mean(axis=(1, 2))


def read_distinct_labels(data_dir):
    return sorted(
        {row["label"] for row in read_table_records(data_dir, "photos")} - {None}
    )


def decoded(data_dir, table_name="photos", key="photo_id"):
    """Return a mapping of key to (label, pixels) for each valid PNG."""
    rows = (
        (row, decode_png(row["content"]))
        for row in read_table_records(data_dir, table_name)
    )
    return {
        row[key]: (row["label"], pixels) for row, pixels in rows if pixels is not None
    }


def usable(data_dir):
    """Return a mapping of photo ID to (label index, pixels) for each valid, labelled photo."""
    labels = read_distinct_labels(data_dir)
    return {
        photo_id: (labels.index(label), pixels)
        for photo_id, (label, pixels) in decoded(data_dir).items()
        if label is not None
    }
