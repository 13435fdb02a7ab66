"""Test the JPEG decoder against the JVM codec. The corrupt files are synthetic."""

import sys

import numpy as np
import pytest

from tests.support import pictures
from tests.support.compare import assert_same_rows, collect_records, read_table_records
from tests.support.jpegs import decode_jpeg, encode_jpeg
from trainfeed.kernels import jpeg
from trainfeed.operators.pictures.codecs import JPEG, PILLOW, PNG_OR_JPEG
from trainfeed.queries.pictures import image_decode_jpeg, preprocess_jpeg


def make_gradient_image(height, width, n_channels=3):
    """Return a colour gradient with brightness noise; smooth chroma keeps decoder outputs close."""
    y, x, channel = np.mgrid[:height, :width, :n_channels]
    noise = np.random.default_rng(1).integers(90, size=(height, width, 1))
    return 20 * channel + (y * channel + x * (2 - channel)) // 2 + noise


@pytest.mark.parametrize(
    ("shape", "sampling", "restart_interval"),
    [
        ((1, 1, 3), (2, 2), 0),
        ((37, 53, 3), (2, 2), 0),
        ((37, 53, 3), (1, 1), 0),
        ((33, 17, 3), (2, 1), 0),
        ((70, 41, 3), (2, 2), 1),
        ((19, 30, 1), (1, 1), 5),
        ((19, 30, 1), (2, 2), 0),
    ],
)
def test_pixels_match_jvm_decoder(spark, shape, sampling, restart_interval):
    content = encode_jpeg(
        spark, make_gradient_image(*shape), sampling, restart_interval
    )
    assert (b"\xff\xdd" in content) == bool(restart_interval)
    actual = jpeg.decode(content)
    expected = decode_jpeg(spark, content)
    assert actual.shape == expected.shape == (*shape[:2], 3)
    assert np.abs(actual.astype(int) - expected).max() <= 4


def test_truncated_files_are_reported_as_corrupt(spark):
    content = encode_jpeg(spark, make_gradient_image(20, 20))
    for offset in range(3, len(content)):
        assert JPEG.fault(content[:offset]) == "corrupt"
    assert JPEG.fault(content[:-20] + content[-2:]) == "corrupt"


def test_single_byte_corruption_never_raises(spark):
    content = encode_jpeg(spark, make_gradient_image(9, 9))
    for offset in range(3, len(content)):
        for value in (0x00, 0xFF):
            corrupted = content[:offset] + bytes([value]) + content[offset + 1 :]
            assert JPEG.fault(corrupted) in (None, "corrupt")


def test_combined_codec_decodes_png_and_jpeg(spark):
    pixels = make_gradient_image(9, 12)
    for content in (encode_jpeg(spark, pixels), pictures.encode_png(pixels)):
        assert PNG_OR_JPEG.open(content)[0].shape == pixels.shape
    assert PNG_OR_JPEG.fault(b"GIF89a") == "not_picture"


def test_pillow_codec_matches_builtin_codecs(spark):
    pytest.importorskip("PIL")
    for content in (
        encode_jpeg(spark, make_gradient_image(9, 12)),
        pictures.encode_png(make_gradient_image(9, 12)),
    ):
        np.testing.assert_allclose(
            PILLOW.open(content)[0], PNG_OR_JPEG.open(content)[0], atol=4
        )
        assert PILLOW.fault(content[: len(content) // 2]) == "corrupt"


def test_missing_pillow_raises_instead_of_reporting_corrupt_file(monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)
    with pytest.raises(ImportError, match="Pillow"):
        PILLOW.open(b"GIF89a")


def test_camera_photos_are_decoded_and_preprocessed(spark, medium_dir):
    photos = read_table_records(medium_dir, "camera_photos")
    labels = sorted({photo["label"] for photo in photos} - {None})
    decoded_df = image_decode_jpeg(spark, medium_dir)
    expected_reports, expected_stats = [], []
    for photo in photos:
        pixels = decode_jpeg(spark, photo["content"])
        key = {"shot_id": photo["shot_id"]}
        report = (
            dict.fromkeys(decoded_df.columns) | key | {"decoded": pixels is not None}
        )
        if pixels is not None:
            report |= {"height": pixels.shape[0], "width": pixels.shape[1]}
            report |= pictures.compute_image_stats(pixels, "mean", extra=1)
        if pixels is not None and photo["label"] is not None:
            means = pictures.compute_image_stats(pictures.to_hwc_tensor(pixels), "mean")
            expected_stats.append(
                key | {"label_index": labels.index(photo["label"])} | means
            )
        expected_reports.append(report)
    assert_same_rows(collect_records(decoded_df), expected_reports, tolerance=0.01)
    assert_same_rows(
        collect_records(preprocess_jpeg(spark, medium_dir)),
        expected_stats,
        tolerance=0.01,
    )
