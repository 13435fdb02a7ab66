"""Separable resampling of a single image in ``(channel, row, column)`` layout."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from trainfeed.kernels.scratch import view_rows_as_items, aligned_zeros

Kernel = Callable[[np.ndarray], np.ndarray]

_MAX_KERNEL_RADIUS = 2
_BAND_PIXELS = 56
_STRIP_PIXELS = 32 * _BAND_PIXELS
_PATCH_BAND_PIXELS = 64
# Up to this size, one matmul with an axis's dense weight matrix is faster than one per band.
_MAX_DENSE_WEIGHTS = 1 << 14


def triangle(distance: np.ndarray) -> np.ndarray:
    """Evaluate the triangle kernel used for bilinear resampling."""
    return np.maximum(0, 1 - abs(distance))


def cubic(distance: np.ndarray) -> np.ndarray:
    """Evaluate the cubic convolution kernel with a = -0.5 (Keys, 1981)."""
    t = abs(distance)
    return np.select(
        [t < 1, t < 2], [(1.5 * t - 2.5) * t * t + 1, ((2.5 - t / 2) * t - 4) * t + 2]
    )


def resample(
    planes: np.ndarray,
    size: tuple[int, int],
    kernel: Kernel,
    window: tuple[range, range] | None = None,
    dtype: type = np.float32,
) -> np.ndarray:
    """Resize to ``size`` band by band, rounding pixel values to integers in [0, 255].

    ``window`` selects the output rows and columns to compute, so a resize followed by a crop
    skips the pixels that would be discarded.
    """
    rows, columns = window or (range(size[0]), range(size[1]))
    channels, height, width = planes.shape
    scanlines = np.ascontiguousarray(planes, np.float32).reshape(-1, width)
    result = np.empty((channels, len(rows), len(columns)), dtype)
    in_place = result.dtype == scanlines.dtype
    for left in range(0, len(columns), _STRIP_PIXELS):
        strip = columns[left : left + _STRIP_PIXELS]
        resized_rows = _resample_width(scanlines, size[1], kernel, strip).reshape(
            channels, height, -1
        )
        for target, source, weights in _compute_weight_bands(
            height, size[0], kernel, rows
        ):
            out_view = result[:, target, left : left + len(strip)]
            if in_place:
                np.matmul(weights, resized_rows[:, source], out=out_view)
            else:
                out_view[...] = _round_to_levels(
                    weights @ resized_rows[:, source], kernel
                )
    return _round_to_levels(result, kernel) if in_place else result


class LazyResize(NamedTuple):
    """A deferred resize and optional horizontal flip, evaluated in the order its consumer needs."""

    planes: np.ndarray
    size: tuple[int, int]
    kernel: Kernel
    window: tuple[range, range] | None = None
    mirrored: bool = False

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of the result."""
        return len(self.planes), *(map(len, self.window) if self.window else self.size)

    @property
    def nbytes(self) -> int:
        """The size of the source array in bytes."""
        return self.planes.nbytes

    def detached(self) -> LazyResize:
        """Return a copy that owns its source, so a buffered crop does not retain the full image."""
        return self._replace(planes=self.planes.astype(np.float32, order="C"))


class PatchResampler:
    """Resizes images to ``shape`` as square patches, one band of ``n_down`` patch rows at a time.

    A band has one column per patch: its pixel values in (channel, row, column) order, then a
    constant 1. Each patch row is split into groups of ``group`` patches and interleaved: the first
    patch of every group, then the second, and so on. Pixels outside a complete ``group`` x
    ``group`` block of patches are dropped.
    """

    def __init__(self, shape: tuple[int, int, int], side: int, group: int) -> None:
        (channels, height, width), block_size = shape, side * group
        self._side, self._group = side, group
        self._height = height - height % block_size
        self._width = width - width % block_size
        self._band_pixels = block_size * max(1, _PATCH_BAND_PIXELS // block_size)
        band_starts = range(0, self._height, self._band_pixels)
        self.n_down = [
            min(self._band_pixels, self._height - top) // side for top in band_starts
        ]
        buffers = {
            n_patch_rows: self._room(channels, n_patch_rows)
            for n_patch_rows in set(self.n_down)
        }
        self._rooms = [buffers[n_patch_rows] for n_patch_rows in self.n_down]

    def bands(self, image: LazyResize) -> Iterator[np.ndarray]:
        """Yield bands from top to bottom. Buffers are reused, so each may overwrite the last."""
        planes, size, kernel, window, mirrored = image
        rows, columns = window or (range(size[0]), range(size[1]))
        (channels, height, width), layout = planes.shape, (
            self._side,
            self._group,
            mirrored,
        )
        scanlines = np.ascontiguousarray(planes, np.float32).reshape(-1, width)
        if width * len(columns) <= _MAX_DENSE_WEIGHTS:
            resized_rows = scanlines @ _patch_column_weights(
                width, size[1], kernel, columns, *layout
            )
        else:
            order = _patch_order(len(columns), *layout)
            resized_rows = _resample_width(scanlines, size[1], kernel, columns).take(
                order, axis=1
            )

        resized_rows = resized_rows.reshape(channels, height, -1)
        output_rows = rows[: self._height]
        row_weights = _patch_row_weights(
            height, size[0], kernel, output_rows, self._side, self._band_pixels
        )
        for (source, weights), (band, band_view, patches_view, patches) in zip(
            row_weights, self._rooms
        ):
            np.matmul(weights, resized_rows[:, source], out=band)
            if kernel is not triangle:
                band.clip(0, 255, out=band)
            np.rint(band, out=band)
            patches_view[...] = band_view
            yield patches

    def _room(self, channels: int, n_patch_rows: int) -> tuple[np.ndarray, ...]:
        """Allocate scratch buffers for a band: (band, band view, patches view, patches).

        The views are used to copy contiguous pixel runs from the band into the patch matrix.
        """
        side = self._side
        n_patch_columns = self._width // self._side
        band = aligned_zeros(channels * side * n_patch_rows, self._width).reshape(
            channels, -1, self._width
        )
        patches = aligned_zeros(
            channels * side * side + 1, n_patch_rows * n_patch_columns
        )
        patches[-1] = 1
        band_view = view_rows_as_items(
            band.reshape(-1, n_patch_rows, side, n_patch_columns)
        ).swapaxes(1, 2)
        return (
            band,
            band_view,
            view_rows_as_items(
                patches[:-1].reshape(-1, side, n_patch_rows, n_patch_columns)
            ),
            patches,
        )


def materialise(image: np.ndarray | LazyResize) -> np.ndarray:
    """Return an image's planes, evaluating it first if it is a ``LazyResize``."""
    if not isinstance(image, LazyResize):
        return image
    planes = resample(image.planes, image.size, image.kernel, image.window)
    return flip_horizontal(planes) if image.mirrored else planes


def flip_horizontal(image: np.ndarray | LazyResize) -> np.ndarray | LazyResize:
    """Flip an image horizontally without computing or copying any pixels."""
    if isinstance(image, LazyResize):
        return image._replace(mirrored=not image.mirrored)
    return image[:, :, ::-1]


def _round_to_levels(values: np.ndarray, kernel: Kernel) -> np.ndarray:
    """Clip to [0, 255] and round in place. Bilinear output is always in range, so skips the clip."""
    if kernel is not triangle:
        values.clip(0, 255, out=values)
    return np.rint(values, out=values)


def _resample_width(
    scanlines: np.ndarray, width: int, kernel: Kernel, wanted: range
) -> np.ndarray:
    resized_rows = np.empty((len(scanlines), len(wanted)), np.float32)
    for target, source, weights in _compute_weight_bands(
        scanlines.shape[1], width, kernel, wanted
    ):
        np.matmul(scanlines[:, source], weights.T, out=resized_rows[:, target])
    return resized_rows


def _patch_order(n_columns: int, side: int, group: int, mirrored: bool) -> np.ndarray:
    """Return column indices ordered by offset within the patch, then patch index within the group."""
    columns = np.arange(n_columns)[:: -1 if mirrored else 1]
    return (
        columns[: n_columns - n_columns % (side * group)]
        .reshape(-1, group, side)
        .T.ravel()
    )


@lru_cache(maxsize=256)
def _patch_column_weights(
    old: int,
    new: int,
    kernel: Kernel,
    wanted: range,
    side: int,
    group: int,
    mirrored: bool,
) -> np.ndarray:
    """Build the dense weight matrix for one axis, with output columns in ``_patch_order``."""
    matrix = np.zeros((old, len(wanted)), np.float32)
    for target, source, weights in _compute_weight_bands(old, new, kernel, wanted):
        matrix[source, target] = weights.T
    return matrix.take(_patch_order(len(wanted), side, group, mirrored), axis=1)


@lru_cache(maxsize=1024)
def _patch_row_weights(
    old: int, new: int, kernel: Kernel, wanted: range, side: int, n_pixels: int
) -> list[tuple]:
    """Return (source, weights) per band of full patches, with rows ordered by in-patch offset."""
    return [
        (source, weights[_patch_order(len(weights), side, 1, False)])
        for _, source, weights in _compute_weight_bands(
            old, new, kernel, wanted, n_pixels
        )
    ]


@lru_cache(maxsize=1024)
def _compute_weight_bands(
    old: int, new: int, kernel: Kernel, wanted: range, n_pixels: int = _BAND_PIXELS
) -> list[tuple]:
    """Return the non-zero blocks of one axis's weight matrix as (target, source, weights).

    Pixel centres are aligned, the kernel widens when downsampling, and weights are normalised over
    in-bounds pixels.
    """
    scale = old / new
    kernel_scale = max(1.0, scale)
    bands = []
    for start in range(0, len(wanted), n_pixels):
        target = slice(start, start + n_pixels)
        centres = (np.array(wanted[target]) + 0.5) * scale
        source_indices = np.arange(
            max(0, int(centres[0] - _MAX_KERNEL_RADIUS * kernel_scale)),
            min(old, int(centres[-1] + _MAX_KERNEL_RADIUS * kernel_scale) + 1),
        )
        weights = kernel((source_indices + 0.5 - centres[:, None]) / kernel_scale)
        low, high = np.flatnonzero(weights.any(axis=0))[[0, -1]]
        weights = weights[:, low : high + 1] / weights.sum(axis=1, keepdims=True)
        bands.append(
            (
                target,
                slice(source_indices[low], source_indices[high] + 1),
                weights.astype(np.float32),
            )
        )
    return bands
