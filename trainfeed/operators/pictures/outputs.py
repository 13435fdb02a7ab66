"""Outputs that an image stage returns to Spark: pixels, tensors, features, labels or statistics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type

from trainfeed.kernels import softmax
from trainfeed.kernels.arrays import to_lists
from trainfeed.kernels.resample import LazyResize, materialise
from trainfeed.operators.heads import LinearHead
from trainfeed.operators.networks import BatchNetwork, Network, PatchNetwork

_PROFILE_PARTS = ("r", "g", "b", "top", "left")
_PIXELS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Scaling:
    """Per-channel normalisation of pixel values: ``(value / unit - mean) / std``."""

    unit: float = 1.0
    mean: tuple[float, float, float] = (0.0, 0.0, 0.0)
    std: tuple[float, float, float] = (1.0, 1.0, 1.0)

    @cached_property
    def centre(self) -> np.ndarray:
        """The per-channel pixel value that maps to zero."""
        return np.multiply(self.mean, self.unit)

    @cached_property
    def gain(self) -> np.ndarray:
        """The per-channel scale factor applied after centring."""
        return 1 / np.multiply(self.std, self.unit)

    @property
    def treats_channels_alike(self) -> bool:
        """Whether all channels share the same mean and std."""
        return len({*zip(self.mean, self.std)}) == 1

    def __call__(self, planes: np.ndarray, copy: bool = True) -> np.ndarray:
        """Return normalised float32 values. With ``copy=False``, ``planes`` may be overwritten."""
        if self == UNSCALED:
            return planes.astype(np.float32, order="C", copy=copy)
        # Normalise uint8 pixels in float64 so that each result rounds to the nearest float32.
        dtype = np.float64 if planes.dtype == np.uint8 else np.float32
        values = planes.astype(dtype, order="C", copy=copy)
        values -= dtype(self.centre)[:, None, None]
        values *= dtype(self.gain)[:, None, None]
        return values.astype(np.float32, copy=False)

    def stack(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Normalise uint8 images of the same shape directly into one batch array."""
        tensors = np.empty((len(images), *images[0].shape), np.float32)
        for tensor, planes in zip(tensors, images):
            if self._in_floats is None:
                tensor[...] = self(planes)
                continue
            for values, pixels, centre, divisor in zip(
                tensor, planes, *self._in_floats
            ):
                values[...] = pixels
                values -= centre
                values /= divisor
        return tensors

    @cached_property
    def _in_floats(self) -> tuple[np.ndarray, np.ndarray] | None:
        """The float32 centre and divisor if they match float64 on every uint8 value, else None."""
        pixels = np.tile(np.arange(256, dtype=np.uint8), (3, 1, 1))
        centre = np.float32(self.centre)
        divisor = np.float32(1 / self.gain)
        values = (pixels - centre[:, None, None]) / divisor[:, None, None]
        return (centre, divisor) if np.array_equal(values, self(pixels)) else None


UNSCALED = Scaling()
ZERO_TO_ONE = Scaling(255.0)
SYMMETRIC = Scaling(127.5, mean=(1.0, 1.0, 1.0))
# The RGB means and standard deviations that networks trained on ImageNet expect.
STANDARDISED = Scaling(255.0, mean=(0.485, 0.456, 0.406), std=(0.229, 0.224, 0.225))


class Output(ABC):
    """Base class for columns computed from transformed images.

    ``gather`` receives at least ``min_rows`` rows where possible. If ``takes_resampling`` is set,
    ``measure`` may receive a ``LazyResize`` instead of materialised planes.
    """

    min_rows = 1
    takes_resampling = False

    @property
    @abstractmethod
    def columns(self) -> dict[str, str]:
        """A mapping of output column names to SQL types."""

    @abstractmethod
    def measure(self, planes: np.ndarray) -> np.ndarray:
        """Compute one image's intermediate result while its pixels are still in the CPU cache."""

    def gather(self, results: Sequence[np.ndarray]) -> list[pa.Array]:
        """Combine per-image results into one array per column; by default, one list column."""
        return [to_lists(results)]


@dataclass(frozen=True)
class Size(Output):
    """The image's height and width."""

    columns = {"height": "int", "width": "int"}

    def measure(self, planes):
        return np.int32(planes.shape[1:])

    def gather(self, results):
        return [pa.array(lengths) for lengths in np.transpose(results)]


@dataclass(frozen=True)
class Pixels(Output):
    """Raw uint8 pixel values in row, column, channel (HWC) order."""

    columns = {"pixels": "binary"}

    def measure(self, planes):
        return np.stack(planes.astype(np.uint8, copy=False), axis=-1)

    def gather(self, results):
        return [pa.array([pixels.tobytes() for pixels in results], pa.binary())]


@dataclass(frozen=True)
class Tensor(Output):
    """The normalised image as a flat float32 list, in channels-first or channels-last layout."""

    scaling: Scaling
    channels_first: bool
    columns = {"features": "array<float>"}

    def shape(self, height: int, width: int) -> tuple[int, int, int]:
        """Return the tensor shape for an image of the given size."""
        return (3, height, width) if self.channels_first else (height, width, 3)

    def measure(self, planes):
        return self._arranged(self.scaling(planes))

    def levels(self, planes: np.ndarray) -> np.ndarray:
        """Return uint8 pixels in the tensor's layout, using a quarter of the tensor's memory."""
        return self._arranged(planes.astype(np.uint8, order="C"))

    def fill(self, tensor: np.ndarray, pixels: np.ndarray) -> None:
        """Normalise the pixels from ``levels`` into a contiguous array of the tensor's shape."""
        tensor[...] = pixels
        centre = np.float32(self.scaling.centre)
        gain = np.float32(self.scaling.gain)
        if self.channels_first or self.scaling.treats_channels_alike:
            view = tensor.reshape(3, -1)
            centre = centre[:, None]
            gain = gain[:, None]
        else:
            view = tensor.reshape(len(tensor), -1)
            centre, gain = np.tile([centre, gain], tensor.shape[1])
        view -= centre
        view *= gain

    def _arranged(self, planes: np.ndarray) -> np.ndarray:
        return planes if self.channels_first else np.stack(planes, axis=-1)


@dataclass(frozen=True)
class Profile(Output):
    """Five statistics that summarise a tensor in reports and reveal a wrong flip or channel order.

    The ``statistic``, "rms" (root mean square) or "mean", is computed over the normalised values
    of each channel, the top half and the left half. For an odd dimension, the half includes the
    middle row or column only if ``with_middle`` is set.
    """

    statistic: str
    scaling: Scaling = UNSCALED
    with_middle: bool = False
    takes_resampling = True

    def __post_init__(self) -> None:
        if self.statistic not in ("rms", "mean"):
            raise ValueError(f"unknown statistic {self.statistic!r}")

    @property
    def columns(self):
        return {f"{self.statistic}_{part}": "double" for part in _PROFILE_PARTS}

    def measure(self, planes):
        # A resize materialised here is not shared, so it can be normalised in place.
        is_shared = not isinstance(planes, LazyResize)
        planes = materialise(planes)
        _, height, width = planes.shape
        top = (height + self.with_middle) // 2
        left = (width + self.with_middle) // 2
        left_sums, right_sums = np.empty((2, 3, height))
        rows_per_chunk = max(1, _PIXELS_PER_CHUNK // width)
        for start in range(0, height, rows_per_chunk):
            row_slice = slice(start, start + rows_per_chunk)
            values = self.scaling(planes[:, row_slice], copy=is_shared)
            left_sums[:, row_slice], right_sums[:, row_slice] = self._half_row_sums(
                values, left
            )
        row_sums = left_sums + right_sums
        sums = [
            *row_sums.sum(axis=1).tolist(),
            row_sums[:, :top].sum(),
            left_sums.sum(),
        ]
        counts = [*[height * width] * 3, 3 * top * width, 3 * height * left]
        return np.array([sums, counts], np.float64)

    def gather(self, results):
        sums, counts = np.transpose(results, (1, 2, 0))
        with np.errstate(invalid="ignore"):
            means = sums / counts
        return [
            pa.array(part)
            for part in (np.sqrt(means) if self.statistic == "rms" else means)
        ]

    def _half_row_sums(
        self, values: np.ndarray, left: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum each row's first ``left`` columns and the rest. Equal halves share a single pass."""
        if 2 * left == values.shape[2]:
            sums = self._row_sums(values.reshape(3, -1, left))
            return sums[:, ::2], sums[:, 1::2]
        return self._row_sums(values[:, :, :left]), self._row_sums(values[:, :, left:])

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        if self.statistic == "rms":
            return np.einsum("cyx,cyx->cy", values, values)
        return np.einsum("cyx->cy", values)


@dataclass(frozen=True)
class ChannelStats(Output):
    """The exact sum, sum of squares, minimum and maximum of each channel's pixel values."""

    columns = dict.fromkeys(("sums", "square_sums", "lows", "highs"), "array<bigint>")

    def measure(self, planes):
        pixels = np.ascontiguousarray(planes, np.int64).reshape(3, -1)
        return np.stack(
            [pixels.sum(1), (pixels * pixels).sum(1), pixels.min(1), pixels.max(1)]
        )

    def gather(self, results):
        return [to_lists(stats) for stats in np.stack(results, axis=1)]


@dataclass(frozen=True)
class PooledFeatures(Output):
    """The mean of each channel of a frozen network's output (global average pooling)."""

    scaling: Scaling
    network: Network
    columns = {"features": "array<float>"}

    @cached_property
    def min_rows(self) -> int:
        return self.network.batch_size if isinstance(self.network, BatchNetwork) else 1

    @property
    def takes_resampling(self) -> bool:
        network = self.network
        return (
            self.min_rows == 1
            and isinstance(network, PatchNetwork)
            and len(network.layers) > 1
        )

    def measure(self, planes):
        if isinstance(planes, LazyResize):
            return planes.detached()
        return (
            planes.astype(np.uint8) if self.min_rows > 1 else self._pool_levels(planes)
        )

    def gather(self, results):
        return [to_lists(self.matrix(results))]

    def matrix(self, results: Sequence[np.ndarray]) -> np.ndarray:
        """Return a feature row per image. Inference on batches and lazy resizes runs here."""
        if self.min_rows > 1:
            batches = (
                self.scaling.stack(list(group))
                for _, group in groupby(results, np.shape)
            )
            results = np.concatenate(list(map(self.network.pooled_batch, batches)))
        elif self.takes_resampling:
            pool = self._on_levels.pooled_resamplings
            groups = [
                (kind is LazyResize, list(group))
                for kind, group in groupby(results, type)
            ]
            results = np.concatenate(
                [pool(group) if lazy else group for lazy, group in groups]
            )
        return np.asarray(results, np.float32)

    @cached_property
    def _on_levels(self) -> PatchNetwork:
        return self.network.after_scaling(self.scaling.centre, self.scaling.gain)

    @cached_property
    def _pool_levels(self) -> Callable[[np.ndarray], np.ndarray]:
        scaling, network = self.scaling, self.network
        if isinstance(network, PatchNetwork):
            return self._on_levels.pooled
        return lambda planes: network.pooled(scaling(planes))


@dataclass(frozen=True)
class Prediction(Output):
    """A classification head's top-1 label for an image's features, and its softmax probability."""

    features: PooledFeatures
    head: LinearHead

    @property
    def columns(self):
        label_type = from_arrow_type(self.head.names.type).simpleString()
        return {"predicted_label": label_type, "confidence": "double"}

    @property
    def min_rows(self) -> int:
        return self.features.min_rows

    @property
    def takes_resampling(self) -> bool:
        return self.features.takes_resampling

    def measure(self, planes):
        return self.features.measure(planes)

    def gather(self, results):
        top_class, _, confidence = softmax.predict_top_class(
            self.head.scores(self.features.matrix(results))
        )
        return [self.head.names.take(top_class), pa.array(confidence)]
