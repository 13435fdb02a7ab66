"""Small test tables covering the edge cases that the schemas allow.

All data is synthetic, including the corrupt files and the HTML error page. IDs span the full
64-bit range, one hot key holds a third of each table, and every table is split across several files.
"""

from datetime import UTC, datetime, timedelta
from math import exp, inf, nan
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.pictures import SAMPLES_PER_PIXEL, encode_png, build_png

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FLOAT_LIST_TYPE = pa.list_(pa.float32())
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
BYTES = pa.binary()
RARE_LABELS = [
    "Rose",
    "rose ",
    "",
    "10",
    "2",
    "e\u0301",
    "\u00e9",
    "\uff57",
    "\U0001f33c",
    None,
]
LABELS = ["rose"] * 6 + RARE_LABELS
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def make_edge_case_tables():
    rng = Random(7)
    files = _make_image_files()
    photo_ids = _ids(rng, len(files))
    tables = {
        "photos": [
            (i, "a.jpg", rng.choice(LABELS), file) for i, file in zip(photo_ids, files)
        ],
        "photo_uploads": _add_duplicates(_make_uploads(rng, photo_ids, files)),
        "feature_vectors": _make_feature_vectors(rng),
        "feature_maps": _make_feature_maps(rng),
        "backbone_layers": _make_layers(rng),
        "classifier_heads": _make_heads(rng),
        "training_runs": [
            (1, "chw", 0.01, 3, 32),
            (2, "hwc", None, 1, 2**31 - 1),
            (3, "hwc", 0.1, 2, 8),
        ],
        "step_log": _add_duplicates(_make_commit_log(rng)),
        "trials": _add_duplicates(_make_trials(rng)),
        "album_rows": [
            (i, i % 29, i % 7, LABELS[i % 16], files[i % 9]) for i in range(70)
        ],
        "album_log": _add_duplicates(_make_album_log()),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _ids(rng, count):
    ids = [-(2**63), 2**63 - 1, -1, 0, *range(65_530, 65_530 + count // 2)]
    ids += [rng.getrandbits(64) - 2**63 for _ in range(count - len(ids))]
    return rng.sample(ids, count)


def _add_duplicates(rows):
    return rows + rows[::5] + rows[:1] * (len(rows) // 2)


def _random_timestamp(rng):
    return START_TIME + timedelta(
        hours=rng.randrange(100), microseconds=-rng.randrange(2)
    )


def _make_image_files():
    rng, files = np.random.default_rng(7), []
    sizes = [
        (1, 1),
        (1, 12),
        (9, 1),
        (224, 224),
        (231, 300),
        (17, 22),
        (30, 19),
        (16, 16),
        (5, 8),
    ]
    for i, size in enumerate(sizes + sizes[5:] * 4):
        colour = list(SAMPLES_PER_PIXEL)[i % 5]
        samples = rng.integers(
            40 if colour == 3 else 256, size=(*size, SAMPLES_PER_PIXEL[colour])
        )
        palette = rng.integers(256, size=(40, 3)) if colour == 3 else None
        filters = range(i % 6, -1, -1)[-5:]
        files.append(
            encode_png(samples, colour, filters, palette=palette, chunk_bytes=99)
        )
    valid_png = files[5]
    corrupt_png = valid_png[:70] + bytes([valid_png[70] ^ 1]) + valid_png[71:]
    too_few_pixels = build_png(2, 2, 0, bytes(5))
    invalid_files = [
        None,
        b"",
        b"<html>404</html>",
        valid_png[:8],
        valid_png[:-1],
        corrupt_png,
        too_few_pixels,
    ]
    return files + [valid_png] * 10 + invalid_files


def _make_uploads(rng, photo_ids, files):
    target_ids = [photo_ids[0]] * 8 + photo_ids[:8] + list(range(100, 108))
    timestamps = [
        None,
        START_TIME,
        START_TIME,
        _random_timestamp(rng),
        _random_timestamp(rng),
    ]
    choice = rng.choice
    return [
        (
            i,
            choice(target_ids),
            choice(timestamps),
            _random_timestamp(rng),
            choice(LABELS),
            file,
        )
        for i, file in zip(_ids(rng, len(files)), files)
    ]


def _random_values(rng, count, scale=1.0):
    return [rng.gauss(0, scale) for _ in range(count)]


def _make_feature_vectors(rng):
    rows, zeros = [], [0.0] * 63
    edge_cases = [None, [], zeros, zeros + [0.0, 0.0]]
    edge_cases += [zeros + [last] for last in (0.0, 9.0, None, nan, inf, -inf)]
    for i, sample_id in enumerate(_ids(rng, 420)):
        label = rng.choice([0] * 14 + list(range(28)) + [None, -1, 30])
        features = (
            edge_cases[i // 10 % len(edge_cases)]
            if i % 10 == 0
            else _random_values(rng, 64, 3.0)
        )
        split = rng.choice(["train"] * 20 + ["val", "val", "test", "Train", "", None])
        rows.append(
            (sample_id, rng.choice([-5, -5, 2**40, 8, i, None]), split, label, features)
        )
    return rows


def _make_feature_maps(rng):
    int32_max = 2**31 - 1
    shapes = [(1, 1, 4), (2, 3, 1), (3, 2, 5), (7, 7, 16)]
    maps = [(*shape, _random_values(rng, np.prod(shape))) for shape in shapes]
    maps += [(1, 1, 2, [1.0, invalid_value]) for invalid_value in (None, nan, inf)]
    maps += [
        (1, 1, 1, None),
        (0, 1, 1, []),
        (1, 1, 0, []),
        (None, 1, 1, [1.0]),
        (-1, -1, 1, [1.0]),
    ]
    maps += [(2, 2, 2, [1.0] * 7), (int32_max, int32_max, int32_max, [1.0])]
    return [(map_id, *row) for map_id, row in enumerate(maps)]


def _make_layers(rng):
    def make_params(k, n_in, n_out):
        return _random_values(rng, k * k * n_in * n_out, 0.2), _random_values(
            rng, n_out
        )

    return [
        (network, i, k, n_in, n_out, *make_params(k, n_in, n_out))
        for network in ("chw", "hwc")
        for i, (k, n_in, n_out) in enumerate([(8, 3, 5), (2, 5, 6), (2, 6, 64)])
    ]


def _make_heads(rng):
    labels = ["rose", "é", *(f"kind {index}" for index in range(28, 0, -1))]
    scales = {"current": 0.3, "previous": 0.1, "early": 0.0, "overshot": 200.0}
    return [
        (head, index, label, _random_values(rng, 64, scale), rng.gauss(0, scale))
        for head, scale in scales.items()
        for index, label in enumerate(labels)
    ]


def _make_commit_log(rng):
    rows = []
    for run_id, n_epochs in {1: 16, 2: 9, 3: 2, 4: 2}.items():
        for epoch, phase, shard, step in np.ndindex(n_epochs, 2, 3, 3):
            loss = rng.choice([rng.random()] * 30 + [None, nan, inf, -inf])
            n_correct = rng.choice([None, *range(8)])
            batch_key = (run_id, epoch, ("train", "val")[phase], shard, step)
            if rng.random() < (0.8 if run_id == 1 else 0.2):
                rows.append(
                    (
                        *batch_key,
                        rng.randint(8, 32),
                        loss,
                        n_correct,
                        _random_timestamp(rng),
                    )
                )
    return rows


def _make_album_log():
    """Return log rows for every add/remove/no-op combination over three commits, latest first."""
    return [
        (file_id, version, ("add", "remove")[actions[version]])
        for version in (2, 1, 0)
        for file_id, actions in enumerate(np.ndindex(3, 3, 3))
        if actions[version] < 2
    ]


def _make_trials(rng):
    rows = []
    for i, trial_id in enumerate(_ids(rng, 150)):
        edge_case_losses = [0.5, 0.5, 0.0, -0.0, -1.0, None, nan, inf, -inf]
        loss = rng.choice([rng.random()] * 6 + edge_case_losses)
        status = rng.choice(["ok"] * 8 + ["OK", "failed", "running", None])
        search_id = rng.choice([-9, i % 7, 100 + i // 4])
        rows.append(
            (
                trial_id,
                search_id,
                exp(rng.uniform(-10, -4)),
                loss,
                status,
                _random_timestamp(rng),
            )
        )
    return rows
