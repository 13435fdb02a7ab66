"""The two standard preprocessing and training recipes: channels-first and channels-last."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from trainfeed.kernels.momentum import Optimizer
from trainfeed.operators.pictures.outputs import (
    STANDARDISED,
    SYMMETRIC,
    Scaling,
    Tensor,
)
from trainfeed.operators.pictures.steps import (
    RandomFlip,
    RandomResizedCrop,
    Resize,
    ResizeShortSide,
    Step,
)
from trainfeed.operators.sampling import TRAIN
from trainfeed.operators.transforms import Field

SIDE = 224
SHORT_SIDE = 256
LABEL_FIELD = Field("label_index", np.int32)


@dataclass(frozen=True)
class Recipe:
    """Transforms that turn a photo into a ``side`` by ``side`` tensor, and the optimizer to use."""

    name: str
    train_steps: tuple[Step, ...]
    eval_steps: tuple[Step, ...]
    tensor: Tensor
    optimizer: Optimizer
    side: int = SIDE

    @property
    def scaling(self) -> Scaling:
        """The normalization applied to pixel values."""
        return self.tensor.scaling

    @property
    def features_field(self) -> Field:
        """The declared dtype and shape of the tensor."""
        return Field("features", np.float32, self.tensor.shape(self.side, self.side))

    @property
    def augments(self) -> bool:
        """Whether the training transforms include random augmentation."""
        return any(step.is_random for step in self.train_steps)

    def describe(self) -> str:
        """Return a description of all transforms and settings that is stable across runs."""
        return re.sub(r" at 0x[0-9a-f]+", "", repr(self))

    def steps(self, split: str) -> tuple[Step, ...]:
        """Return the transforms for the given split."""
        return self.train_steps if split == TRAIN else self.eval_steps


CHANNEL_FIRST = Recipe(
    "chw",
    train_steps=(RandomResizedCrop(SIDE), RandomFlip()),
    eval_steps=(ResizeShortSide(SHORT_SIDE, crop=SIDE),),
    tensor=Tensor(STANDARDISED, channels_first=True),
    optimizer=Optimizer(decay_every=7),
)
CHANNEL_LAST = Recipe(
    "hwc",
    train_steps=(Resize(SIDE, SIDE),),
    eval_steps=(Resize(SIDE, SIDE),),
    tensor=Tensor(SYMMETRIC, channels_first=False),
    optimizer=Optimizer(),
)
RECIPES = {recipe.name: recipe for recipe in (CHANNEL_FIRST, CHANNEL_LAST)}
