"""Image codecs, and validation to detect files that would break training.

Pillow is used when installed. Otherwise, built-in decoders handle 8-bit PNG and baseline JPEG; a
valid file of another variant then raises ``UnsupportedImageError`` and is never quarantined.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from importlib.util import find_spec

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.kernels import jpeg, png
from trainfeed.operators.labels import NO_LABEL
from trainfeed.runtime import ship_package

MISSING = "missing"
EMPTY = "empty"
CORRUPT = "corrupt"


@dataclass(frozen=True)
class Codec:
    """The file signature and decoder for an image format. Callers may supply custom codecs.

    ``decode`` returns 8-bit RGB pixels shaped ``(height, width, 3)`` and raises ``ValueError`` for
    an invalid file. ``verify`` is an optional, cheaper check that raises the same errors.
    """

    name: str
    signature: bytes | tuple[bytes, ...]
    decode: Callable[[bytes], np.ndarray]
    verify: Callable[[bytes], None] | None = None

    def open(self, content: bytes | None) -> tuple[np.ndarray | None, str | None]:
        """Decode the content, returning ``(image, None)`` or, on failure, ``(None, reason)``."""
        return self._attempt(self.decode, content)

    def fault(self, content: bytes | None) -> str | None:
        """Return the error reason for invalid content, or None for a valid image."""
        return self._attempt(self.verify or self.decode, content)[1]

    def _attempt(self, decoder: Callable, content: bytes | None) -> tuple:
        if not content:
            return None, MISSING if content is None else EMPTY
        if not content.startswith(self.signature):
            return None, f"not_{self.name}"
        try:
            return decoder(content), None
        except ValueError:
            return None, CORRUPT


@cache
def has_pillow() -> bool:
    """Return whether Pillow is available in this process."""
    return find_spec("PIL") is not None


def _decode_png(content: bytes) -> np.ndarray:
    if not has_pillow():
        return png.decode(content)
    # Pillow does not verify the checksums of the pixel data.
    png.read_chunks(content)
    return _decode_with_pillow(content)


def _verify_png(content: bytes) -> None:
    (_decode_png if has_pillow() else png.verify)(content)


def _decode_jpeg(content: bytes) -> np.ndarray:
    return _decode_with_pillow(content) if has_pillow() else jpeg.decode(content)


def _decode_either(content: bytes) -> np.ndarray:
    return (
        _decode_png(content)
        if content.startswith(png.SIGNATURE)
        else _decode_jpeg(content)
    )


def _decode_with_pillow(content: bytes) -> np.ndarray:
    try:
        from PIL import Image
    except ImportError as error:
        raise ImportError(
            "this codec needs the Pillow package on every executor"
        ) from error
    try:
        with Image.open(io.BytesIO(content)) as image:
            if image.mode.startswith("I"):
                # convert() would clip 16-bit greyscale values rather than rescale them.
                return np.uint8(np.asarray(image) >> 8)[:, :, None].repeat(3, axis=2)
            return np.asarray(image.convert("RGB"))
    except (OSError, SyntaxError, Image.DecompressionBombError) as error:
        raise ValueError("not a complete picture") from error


PNG = Codec("png", png.SIGNATURE, _decode_png, _verify_png)
JPEG = Codec("jpeg", jpeg.SIGNATURE, _decode_jpeg)
PNG_OR_JPEG = Codec("picture", (png.SIGNATURE, jpeg.SIGNATURE), _decode_either)
# Accepts any format that Pillow supports.
PILLOW = Codec("image", b"", _decode_with_pillow)


def validate_photos(photos: DataFrame, codec: Codec | None) -> DataFrame:
    """Add a ``reason`` column saying why a photo is invalid for training, or null if it is valid.

    Content errors take precedence over a missing label. Without a codec, nothing is decoded and
    the content is only checked for nulls.
    """
    if codec is None:
        content_error = F.when(F.col("content").isNull(), MISSING)
    else:
        ship_package(photos.sparkSession)

        def get_error_reasons(contents: pa.Array) -> pa.Array:
            return pa.array(
                [codec.fault(content.as_py()) for content in contents], pa.string()
            )

        # Nondeterministic, so the optimizer does not copy the UDF into a filter and run it twice.
        content_error = F.arrow_udf(get_error_reasons, "string").asNondeterministic()(
            "content"
        )
    label_error = F.when(F.col("label").isNull(), NO_LABEL)
    return photos.withColumn("reason", F.coalesce(content_error, label_error))
