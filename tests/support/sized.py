"""Helpers for generating synthetic tables of any size and counting Spark jobs."""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import pictures
from trainfeed.sources.schemas import SCHEMAS_BY_TABLE


def write_archive(folder, n_rows):
    rng = np.random.default_rng(0)
    splits = ["val"] + ["train"] * 9
    rows = [
        {
            "sample_id": i,
            "split": splits[i % 10],
            "label_index": i % 30,
            "features": features,
        }
        for i, features in enumerate(rng.random((n_rows, 64)).tolist())
    ]
    _write_table(folder, "feature_vectors", rows)


def write_photos(folder, n_rows):
    rng = np.random.default_rng(0)
    files = [
        pictures.encode_png(pixels)
        for pixels in rng.integers(0, 256, (9, 4, 4, 3), "u1")
    ]
    rows = [
        {"photo_id": n, "content": files[n % 9], "label": f"{n % 3}"}
        for n in range(n_rows)
    ]
    _write_table(folder, "photos", rows)
    layer = {
        "layer": 0,
        "kernel": 8,
        "in_channels": 3,
        "out_channels": 2,
        "bias": [1.0, 1.0],
    }
    layer["weights"] = rng.normal(0, 0.01, 384).tolist()
    _write_table(
        folder,
        "backbone_layers",
        [layer | {"network": name} for name in ("chw", "hwc")],
    )


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _write_table(folder, name, rows):
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS_BY_TABLE[name]))
    )
    pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=20)
