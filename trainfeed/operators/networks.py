"""Frozen backbone networks that extract a feature vector from an image tensor."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path, PurePosixPath
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.kernels.resample import PatchResampler, LazyResize
from trainfeed.kernels.scratch import view_rows_as_items, aligned_zeros

MAX_LAYERS = 64
MAX_LAYER_WEIGHTS = 1 << 20

# Layers process an image in row bands of this many values so that each band fits in the CPU cache.
_VALUES_IN_CACHE = 1 << 15
# Deeper layers do little work per image, so images are batched to amortise the overhead.
_PICTURES_PER_BATCH = 32


class Network(Protocol):
    """Interface for a frozen feature extractor. Implementations must be picklable."""

    @property
    def fingerprint(self) -> str:
        """An identifier for the weights, used to keep each network's stored results separate."""

    def pooled(self, tensor: np.ndarray) -> np.ndarray:
        """Return the mean of each output channel for one ``(channel, row, column)`` tensor."""


@runtime_checkable
class BatchNetwork(Network, Protocol):
    """A network that runs faster on batches of ``batch_size`` images, for example on a GPU."""

    batch_size: int

    def pooled_batch(self, tensors: np.ndarray) -> np.ndarray:
        """Return the ``pooled`` features of each tensor in a batch."""


@dataclass(frozen=True)
class PatchLayer:
    """A convolution whose stride equals its kernel size, followed by a ReLU.

    ``weights`` has a row per output channel, in input channel, kernel row, kernel column order.
    """

    kernel: int
    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, planes: np.ndarray) -> np.ndarray:
        """Compute the output feature maps for one image or a batch of images."""
        k, (*batch_dims, depth, height, width) = self.kernel, planes.shape
        rows, columns = height // k, width // k
        tiles = planes[..., : rows * k, : columns * k].reshape(
            -1, depth, rows, k, columns, k
        )
        patches = tiles.transpose(0, 1, 3, 5, 2, 4)
        values = np.empty((len(tiles), len(self.bias), rows * columns), np.float32)
        for row_slice, flat_slice in self.bands(rows, columns):
            inputs = patches[..., row_slice, :].reshape(len(tiles), depth * k * k, -1)
            np.matmul(self.weights, inputs, out=values[..., flat_slice])
        return self.activate(values).reshape(*batch_dims, -1, rows, columns)

    def bands(self, rows: int, columns: int) -> list[tuple[slice, slice]]:
        """Return each band's output row slice and the matching slice of the flattened plane."""
        n = max(1, _VALUES_IN_CACHE // (self.weights.shape[1] * columns))
        start_rows = range(0, rows, n)
        return [
            (slice(y, y + n), slice(y * columns, (y + n) * columns)) for y in start_rows
        ]

    def activate(self, values: np.ndarray) -> np.ndarray:
        """Add the bias to flattened planes and apply the ReLU, in place."""
        values += self.bias[:, None]
        return values.clip(0, np.inf, out=values)


class _Stem:
    """The first two layers fused with the resize, for ``LazyResize`` inputs of one shape.

    Each image is resized band by band directly into the first layer's patches, in a layout that
    also suits the second layer. This avoids materialising the full resized image and gathering
    either layer's inputs element by element.
    """

    def __init__(
        self, first: PatchLayer, second: PatchLayer, shape: tuple[int, int, int]
    ) -> None:
        k, depth = second.kernel, len(first.bias)
        rows, columns = self.size = [
            length // first.kernel // k for length in shape[1:]
        ]
        self.resampler = PatchResampler(shape, first.kernel, k)
        self.weights = np.column_stack([first.weights, first.bias])
        self.second = second
        self.second_bands = second.bands(rows, columns)
        self.patches = aligned_zeros(depth * k * k, rows * columns)

        heights = self.resampler.n_down
        self.first_bands = []
        buffers = {
            n: np.split(aligned_zeros(2 * depth, n * k * columns), 2)
            for n in set(heights)
        }
        patch_rows = view_rows_as_items(
            self.patches.reshape(depth, k * k, rows, columns)
        )
        for n, dst in zip(
            heights, np.split(patch_rows, np.cumsum(heights) // k, axis=2)
        ):
            values, zeros = buffers[n]
            src = view_rows_as_items(
                values.reshape(depth, -1, k * k, columns)
            ).swapaxes(1, 2)
            self.first_bands.append((values, zeros, src, dst))

    def __call__(self, images: Sequence[LazyResize]) -> np.ndarray:
        second, patches = self.second, self.patches
        outputs = np.empty(
            (len(images), len(second.bias), patches.shape[1]), np.float32
        )
        for image, output in zip(images, outputs):
            bands = zip(self.resampler.bands(image), self.first_bands)
            for inputs, (values, zeros, src, dst) in bands:
                np.matmul(self.weights, inputs, out=values)
                # np.maximum is several times faster against an array than against a scalar.
                np.maximum(values, zeros, out=values)
                dst[...] = src
            for _, flat_slice in self.second_bands:
                np.matmul(
                    second.weights, patches[:, flat_slice], out=output[:, flat_slice]
                )
        return second.activate(outputs).reshape(len(images), -1, *self.size)


@dataclass(frozen=True)
class PatchNetwork:
    """A stack of patch layers, stored as a table with one row per layer."""

    layers: tuple[PatchLayer, ...]

    @classmethod
    def load(cls, layers_df: DataFrame, name: str) -> PatchNetwork:
        """Load the named network, enforcing size limits because it is sent to every task."""
        bounded_weights = F.when(
            F.size("weights") <= MAX_LAYER_WEIGHTS, F.col("weights")
        )
        table = (
            layers_df.filter(F.col("network") == name)
            .withColumn("weights", bounded_weights)
            .orderBy("layer")
            .limit(MAX_LAYERS + 1)
            .toArrow()
        )
        if not len(table):
            raise ValueError(f"there is no network named {name!r}")
        if len(table) > MAX_LAYERS or table["weights"].null_count:
            raise ValueError(
                f"network {name!r} is too large for a table; use an ONNX file"
            )
        return cls(tuple(_parse_patch_layer(row) for row in table.to_pylist()))

    @property
    def fingerprint(self) -> str:
        params = (
            param for layer in self.layers for param in (layer.weights, layer.bias)
        )
        return hashlib.sha256(b"".join(param.tobytes() for param in params)).hexdigest()

    def after_scaling(self, centre: np.ndarray, gain: np.ndarray) -> PatchNetwork:
        """Return a network with the input normalisation ``(x - centre) * gain`` folded in.

        The first layer is linear and unpadded, so per-channel scaling folds into its parameters.
        """
        first, *rest = self.layers
        weights = first.weights * gain.repeat(first.kernel**2)
        bias = first.bias - weights @ centre.repeat(first.kernel**2)
        fused_layer = PatchLayer(first.kernel, np.float32(weights), np.float32(bias))
        return PatchNetwork((fused_layer, *rest))

    def pooled(self, tensor: np.ndarray) -> np.ndarray:
        for layer in self.layers:
            tensor = layer(tensor)
        return tensor.mean(axis=(1, 2))

    def pooled_resamplings(self, images: Sequence[LazyResize]) -> np.ndarray:
        """Return the ``pooled`` features of each ``LazyResize``. Requires at least two layers."""
        (first, second, *rest), pooled = self.layers, []
        for shape, group in groupby(images, lambda image: image.shape):
            stem = _Stem(first, second, shape)
            group_images = list(group)
            for start in range(0, len(group_images), _PICTURES_PER_BATCH):
                tensors = stem(group_images[start : start + _PICTURES_PER_BATCH])
                for layer in rest:
                    tensors = layer(tensors)
                pooled.append(tensors.mean(axis=(2, 3)))
        return np.concatenate(pooled)


def _parse_patch_layer(row: dict) -> PatchLayer:
    """Parse a row with weights ordered (output channel, kernel row, kernel column, input channel)."""
    k = row["kernel"]
    n_in = row["in_channels"]
    n_out = row["out_channels"]
    weights = (
        np.float32(row["weights"]).reshape(n_out, k, k, n_in).transpose(0, 3, 1, 2)
    )
    return PatchLayer(k, weights.reshape(n_out, -1), np.float32(row["bias"]))


@dataclass(frozen=True)
class OnnxNetwork:
    """A pretrained ONNX model without its classification head. Requires ``onnxruntime``.

    Its first output must be a feature map in the same layout as its input, or a pooled vector.
    Inference runs on ``batch_size`` images at a time, unless the model has a fixed batch dimension.
    """

    file_name: str
    channels_first: bool
    batch_size: int = 32

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        channels_first: bool = True,
        batch_size: int = 32,
    ) -> OnnxNetwork:
        """Distribute the model file to each executor once. Tasks serialise only its name."""
        spark.sparkContext.addFile(path)
        return cls(PurePosixPath(path).name, channels_first, batch_size)

    @property
    def fingerprint(self) -> str:
        with Path(SparkFiles.get(self.file_name)).open("rb") as model_file:
            return hashlib.file_digest(model_file, "sha256").hexdigest()

    def pooled(self, tensor: np.ndarray) -> np.ndarray:
        return self.pooled_batch(tensor[None])[0]

    def pooled_batch(self, tensors: np.ndarray) -> np.ndarray:
        session = _onnx_session(SparkFiles.get(self.file_name))
        pooled = []
        spec = session.get_inputs()[0]
        fixed_size = (
            spec.shape[0] if spec.shape and isinstance(spec.shape[0], int) else None
        )
        tensors = tensors if self.channels_first else np.moveaxis(tensors, 1, -1)
        batch_size = fixed_size or self.batch_size
        for batch in np.split(tensors, range(batch_size, len(tensors), batch_size)):
            padded = (
                np.resize(batch, (fixed_size, *batch.shape[1:]))
                if fixed_size
                else batch
            )
            output = session.run(None, {spec.name: np.ascontiguousarray(padded)})[0][
                : len(batch)
            ]
            features = output if self.channels_first else np.moveaxis(output, -1, 1)
            pooled.append(features.reshape(*features.shape[:2], -1).mean(axis=2))
        return np.concatenate(pooled)


@cache
def _onnx_session(path: str):
    """Return this worker's cached session, single-threaded as Spark runs one task per core."""
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError(
            "running an ONNX network needs the onnxruntime package"
        ) from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    available = onnxruntime.get_available_providers()
    providers = [
        p for p in ("CUDAExecutionProvider", "CPUExecutionProvider") if p in available
    ]
    return onnxruntime.InferenceSession(path, options, providers=providers)
