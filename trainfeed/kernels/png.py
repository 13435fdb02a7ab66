"""Decoder for 8-bit, non-interlaced PNG images. Corrupt files raise ``ValueError``."""

from __future__ import annotations

import struct
import sys
import zlib
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import as_strided

from trainfeed.kernels.formats import UnsupportedImageError

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
_SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths that the PNG specification allows for each colour type.
_VALID_BIT_DEPTHS = {
    0: (1, 2, 4, 8, 16),
    2: (8, 16),
    3: (1, 2, 4, 8),
    4: (8, 16),
    6: (8, 16),
}
_PALETTE_TYPE = 3
_NONE, _SUB, _UP, _PAETH = 0, 1, 2, 4
_N_DIFFERENCES = 511
_BAND_ROWS = 384


def decode(content: bytes) -> np.ndarray:
    """Decode to ``(height, width, 3)`` RGB, expanding greyscale or palette and dropping alpha."""
    filters, residuals, palette = _read_scanlines(content)
    samples = _unfilter(filters, residuals)
    if palette is not None:
        return _samples_to_rgb(samples, palette)
    return (
        samples[:, :, :3]
        if samples.shape[2] >= 3
        else samples[:, :, :1].repeat(3, axis=2)
    )


def verify(content: bytes) -> None:
    """Validate a file, raising the same errors as ``decode``.

    Pixels are reconstructed only when a palette index could be out of range.
    """
    filters, residuals, palette = _read_scanlines(content)
    if palette is not None and len(palette) < 256:
        _samples_to_rgb(_unfilter(filters, residuals), palette)


def read_chunks(content: bytes) -> dict[bytes, list[memoryview]]:
    """Return chunk payloads grouped by type, checking for truncation and CRC mismatches."""
    view = memoryview(content)
    offset = len(SIGNATURE)
    chunks = {}
    while b"IEND" not in chunks:
        end = offset + 8 + int.from_bytes(view[offset : offset + 4], "big")
        if end + 4 > len(view):
            raise ValueError("the file is cut short")
        if zlib.crc32(view[offset + 4 : end]) != int.from_bytes(
            view[end : end + 4], "big"
        ):
            raise ValueError("a checksum is wrong")
        chunks.setdefault(bytes(view[offset + 4 : offset + 8]), []).append(
            view[offset + 8 : end]
        )
        offset = end + 4
    return chunks


def _read_scanlines(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Return the scanline filter types, filtered samples and palette (``None`` unless indexed)."""
    chunks = read_chunks(content)
    if next(iter(chunks)) != b"IHDR" or len(chunks[b"IHDR"][0]) != 13:
        raise ValueError("the header is missing")
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"][0]
    )
    has_valid_methods = methods in ([0, 0, 0], [0, 0, 1])
    if not (
        width
        and height
        and bit_depth in _VALID_BIT_DEPTHS.get(colour_type, ())
        and has_valid_methods
    ):
        raise ValueError("the header is not valid")
    if bit_depth != 8 or methods[-1]:
        raise UnsupportedImageError(
            f"{bit_depth}-bit{', interlaced' * methods[-1]} PNG file"
        )

    expected_size = height * (1 + width * _SAMPLES_PER_PIXEL[colour_type])
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(
            b"".join(chunks.get(b"IDAT", ())), min(expected_size + 1, sys.maxsize)
        )
    except zlib.error as error:
        raise ValueError("the pixel data is damaged") from error
    if len(raw) != expected_size or not decompressor.eof:
        raise ValueError("the pixel data does not match the declared size")
    rows = np.frombuffer(raw, np.uint8).reshape(height, -1)
    if rows[:, 0].max() > _PAETH:
        raise ValueError("a row has an unknown filter")

    palette = None
    if colour_type == _PALETTE_TYPE:
        palette = np.frombuffer(chunks.get(b"PLTE", [b""])[0], np.uint8).reshape(-1, 3)
    return rows[:, 0], rows[:, 1:].reshape(height, width, -1), palette


def _samples_to_rgb(samples: np.ndarray, palette: np.ndarray) -> np.ndarray:
    if samples.max() >= len(palette):
        raise ValueError("a pixel lies outside the palette")
    return palette[samples[:, :, 0]]


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a flat lookup table for the Sub, Up, Average and Paeth predictors.

    Maps ``(filter, left - upper_left, up - upper_left)`` to ``prediction - upper_left``.
    """
    left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
    dist_left = abs(up)
    dist_up = abs(left)
    dist_upper_left = abs(left + up)
    paeth = np.where(
        dist_left <= np.minimum(dist_up, dist_upper_left),
        left,
        up * (dist_up <= dist_upper_left),
    )
    return np.stack([left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()


def _unfilter(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters, using cumulative sums if only None, Sub and Up occur."""
    if not filters.any():
        return residuals
    if filters.max() > _UP:
        return _unfilter_mixed(filters, residuals)
    row_cumsum = residuals.cumsum(axis=1, dtype=np.uint8)
    rows = np.where((filters == _SUB)[:, None, None], row_cumsum, residuals)
    column_cumsum = rows.cumsum(axis=0, dtype=np.uint8)
    run_starts = np.maximum.accumulate(np.arange(len(rows)) * (filters != _UP))
    return column_cumsum - (column_cumsum - rows)[run_starts]


def _unfilter_mixed(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse any combination of scanline filters, one band of rows at a time."""
    rows = np.concatenate([np.zeros_like(residuals[:1]), residuals])
    is_unfiltered = filters == _NONE
    # Re-encode unfiltered rows with the Sub filter so that one lookup table covers all rows.
    rows[1:, 1:][is_unfiltered] = np.diff(residuals[is_unfiltered], axis=1)
    predictor_ids = np.maximum(filters, _SUB).astype(np.intp) - _SUB
    for top in range(0, len(filters), _BAND_ROWS):
        _unfilter_band(
            rows[top : top + _BAND_ROWS + 1], predictor_ids[top : top + _BAND_ROWS]
        )
    return rows[1:]


def _unfilter_band(rows: np.ndarray, predictor_ids: np.ndarray) -> None:
    """Unfilter ``rows[1:]`` in place. The first row must already be reconstructed.

    Pixels on an anti-diagonal are independent, so the band is skewed to store each anti-diagonal
    as a row, which is then computed from the previous two in one vectorised step.
    """
    height, width, channels = rows.shape
    diagonals = np.zeros((height + width, height * channels), np.intp)
    row_stride, item_stride = diagonals.strides
    skewed = as_strided(
        diagonals[1:],
        rows.shape,
        (row_stride + channels * item_stride, row_stride, item_stride),
    )
    skewed[:] = rows
    offsets = ((predictor_ids * _N_DIFFERENCES + 255) * _N_DIFFERENCES + 255).repeat(
        channels
    )
    samples = diagonals[:, channels:]
    samples_above = diagonals[:, :-channels]
    table = _build_predictor_table()
    for current, left, up, upper_left in zip(
        samples[2:], samples[1:], samples_above[1:], samples_above
    ):
        current += upper_left + table.take(
            (left - upper_left) * _N_DIFFERENCES + (up - upper_left) + offsets
        )
        current &= 255
    rows[:] = skewed
