"""Test image decoder selection using synthetic files and a Pillow stub."""

import struct
import sys
import zlib
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.support.jpegs import encode_jpeg
from tests.support.pictures import SIGNATURE, build_chunk
from trainfeed.kernels.formats import UnsupportedImageError
from trainfeed.operators.pictures import codecs
from trainfeed.operators.pictures.codecs import (
    JPEG,
    PILLOW,
    PNG,
    PNG_OR_JPEG,
    validate_photos,
)


def make_grey_pixel_png(bit_depth, interlace):
    header = build_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 1, 1, bit_depth, 0, 0, 0, interlace)
    )
    pixel = zlib.compress(b"\0" + b"\xff" * max(1, bit_depth // 8))
    return SIGNATURE + header + build_chunk(b"IDAT", pixel) + build_chunk(b"IEND", b"")


@pytest.fixture(scope="module")
def other_kinds(spark):
    progressive = encode_jpeg(
        spark, np.full((1, 1, 3), 255, np.uint8), progressive=True
    )
    return [
        make_grey_pixel_png(16, 0),
        make_grey_pixel_png(1, 0),
        make_grey_pixel_png(8, 1),
        progressive,
    ]


def test_unsupported_variants_raise_without_pillow_unless_corrupt(
    other_kinds, monkeypatch
):
    monkeypatch.setattr(codecs, "has_pillow", lambda: False)
    for content in other_kinds:
        with pytest.raises(UnsupportedImageError, match="install Pillow"):
            PNG_OR_JPEG.fault(content)
        assert PNG_OR_JPEG.fault(content[:-3]) == "corrupt"


def test_valid_file_is_never_quarantined(spark):
    photos_df = spark.createDataFrame(
        [(make_grey_pixel_png(16, 0), "rose")], "content binary, label string"
    )
    raises_unsupported = pytest.raises(
        PythonException, match="16-bit PNG file; install Pillow"
    )
    with nullcontext() if codecs.has_pillow() else raises_unsupported:
        assert validate_photos(photos_df, PNG).first().reason is None


def test_default_codecs_prefer_pillow(other_kinds, monkeypatch):
    stub_image = SimpleNamespace(mode="RGB", convert=lambda _: [[[1, 2, 3]]])
    image_module = SimpleNamespace(open=lambda _: nullcontext(stub_image))
    monkeypatch.setitem(sys.modules, "PIL", SimpleNamespace(Image=image_module))
    monkeypatch.setattr(codecs, "has_pillow", lambda: True)
    for codec, content in zip((PNG, PNG, PNG_OR_JPEG, JPEG), other_kinds):
        assert codec.fault(content) is None and codec.decode(content).tolist() == [
            [[1, 2, 3]]
        ]
    assert PNG.fault(other_kinds[0][:-3]) == "corrupt"


def test_pillow_decodes_variants_unsupported_by_builtin_decoders(other_kinds):
    pytest.importorskip("PIL")
    assert all(
        PNG_OR_JPEG.decode(content).tolist() == [[[255] * 3]] for content in other_kinds
    )


def test_codec_names_are_unique():
    assert len({codec.name for codec in (PNG, JPEG, PNG_OR_JPEG, PILLOW)}) == 4
