"""Image transforms: resizing, cropping and flipping.

A step takes one image as ``(channel, row, column)`` planes of integer-valued pixels, and a
per-image random number generator. It returns the transformed planes and a value for each metadata
column in ``reports``.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from random import Random
from typing import ClassVar

import numpy as np

from trainfeed.kernels.resample import (
    Kernel,
    LazyResize,
    cubic,
    flip_horizontal,
    materialise,
    resample,
    triangle,
)

Picture = np.ndarray | LazyResize

BOX_COLUMNS = ("box_top", "box_left", "box_height", "box_width")


class Step(ABC):
    """An image transform. ``reports`` maps the metadata columns it adds to their SQL types."""

    reports: ClassVar[dict[str, str]] = {}
    is_random: ClassVar[bool] = False

    @abstractmethod
    def __call__(
        self, planes: np.ndarray, rng: Random | None
    ) -> tuple[np.ndarray, tuple]:
        """Return the transformed planes and metadata values without modifying the input."""

    def defer(self, image: Picture, rng: Random | None) -> tuple[Picture, tuple]:
        """Apply the transform, allowing the input and output to be a ``LazyResize``."""
        return self(materialise(image), rng)


class _DeferringStep(Step):
    """Base class for steps that implement ``defer``; calling the step materialises the result."""

    def __call__(self, planes, rng):
        image, values = self.defer(planes, rng)
        return materialise(image), values


@dataclass(frozen=True)
class Resize(_DeferringStep):
    """Resize to an exact size, ignoring the aspect ratio."""

    height: int
    width: int
    kernel: Kernel = cubic

    def defer(self, image, rng):
        return (
            LazyResize(materialise(image), (self.height, self.width), self.kernel),
            (),
        )


@dataclass(frozen=True)
class ResizeShortSide(_DeferringStep):
    """Resize the shorter side to ``side``, preserving the aspect ratio.

    With ``crop``, only a square centre crop of that size is computed and returned.
    """

    side: int
    crop: int | None = None
    kernel: Kernel = triangle

    def __post_init__(self) -> None:
        if self.crop is not None and self.crop > self.side:
            raise ValueError(
                f"a crop of {self.crop} does not fit in a side of {self.side}"
            )

    def defer(self, image, rng):
        planes = materialise(image)
        size = tuple(
            self.side * length // min(planes.shape[1:]) for length in planes.shape[1:]
        )
        if not self.crop:
            # Extreme aspect ratios produce very large outputs, so use uint8 to save memory.
            return resample(planes, size, self.kernel, dtype=np.uint8), ()
        window = tuple(_centred_range(length, self.crop) for length in size)
        return LazyResize(planes, size, self.kernel, window), ()


@dataclass(frozen=True)
class CenterCrop(Step):
    """Crop to the central square, at most ``side`` pixels per side."""

    side: int
    reports = {"box_top": "int", "box_left": "int"}

    def __call__(self, planes, rng):
        side = min(self.side, *planes.shape[1:])
        top, left = (_centred_range(length, side).start for length in planes.shape[1:])
        return planes[:, top : top + side, left : left + side], (top, left)


@dataclass(frozen=True)
class RandomResizedCrop(_DeferringStep):
    """Crop a box of random area and aspect ratio and resize it to a square (Szegedy et al., 2015).

    The first sampled box that fits is positioned uniformly at random. If none fits, fall back to
    the largest centre crop with an allowed width-to-height ratio.
    """

    side: int
    area: tuple[float, float] = (0.08, 1.0)
    ratio: tuple[float, float] = (3 / 4, 4 / 3)
    tries: int = 10
    kernel: Kernel = triangle
    reports = dict.fromkeys(BOX_COLUMNS, "int")
    is_random = True

    def defer(self, image, rng):
        planes = materialise(image)
        top, left, height, width = box = self.draw_box(*planes.shape[1:], rng)
        cropped = planes[:, top : top + height, left : left + width]
        return LazyResize(cropped, (self.side, self.side), self.kernel), box

    def draw_box(
        self, height: int, width: int, rng: Random
    ) -> tuple[int, int, int, int]:
        """Sample a ``(top, left, height, width)`` crop box within an image of the given size."""
        min_ratio, max_ratio = self.ratio
        for _ in range(self.tries):
            area = height * width * rng.uniform(*self.area)
            ratio = math.exp(rng.uniform(math.log(min_ratio), math.log(max_ratio)))
            box_h = round(math.sqrt(area / ratio))
            box_w = round(math.sqrt(area * ratio))
            if 0 < box_h <= height and 0 < box_w <= width:
                return (
                    rng.randint(0, height - box_h),
                    rng.randint(0, width - box_w),
                    box_h,
                    box_w,
                )
        box_h = max(1, min(height, round(width / min_ratio)))
        box_w = max(1, min(width, round(height * max_ratio)))
        return (height - box_h) // 2, (width - box_w) // 2, box_h, box_w


@dataclass(frozen=True)
class RandomFlip(_DeferringStep):
    """Flip the image horizontally with the given probability."""

    probability: float = 0.5
    reports = {"flipped": "boolean"}
    is_random = True

    def defer(self, image, rng):
        flipped = rng.random() < self.probability
        return flip_horizontal(image) if flipped else image, (flipped,)


def _centred_range(length: int, crop_size: int) -> range:
    """Return the central ``crop_size`` indices of ``length``, rounding the start half to even."""
    start = round((length - crop_size) / 2)
    return range(start, start + crop_size)
