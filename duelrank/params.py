"""Training configuration and presets."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

MIN_BATCH_SIZE = 1000

_REGULARIZATIONS = (
    "user_regularization",
    "positive_regularization",
    "negative_regularization",
    "bias_regularization",
)
_EXECUTION_PARAMS = ("loss_every", "checkpoint_every", "partitions")


@dataclass(frozen=True)
class Params:
    """Training parameters; specify only those that differ from the defaults.

    Attributes:
        factors: Dimension of the user and movie vectors of a new model.
        steps: Number of minibatches to train on.
        batch_size: Triples per minibatch. If ``None``, derived from ``epochs`` and ``steps``.
        epochs: Triples sampled per positive over the whole run, if ``batch_size`` is ``None``.
        learning_rate: Multiplier applied to the mean gradient of a vector or bias in each step.
        user_regularization: Weight decay of user vectors.
        positive_regularization: Weight decay of a movie's vector when it is the rated movie.
        negative_regularization: Weight decay of a movie's vector when it is the unrated movie.
        bias_regularization: Weight decay of movie biases.
        min_support: A movie is kept if it has strictly more raters than this.
        init_low: Inclusive lower bound for uniform factor initialization.
        init_high: Exclusive upper bound for uniform factor initialization.
        seed: Random seed for factor initialization and all sampling.
        loss_every: Steps between test loss evaluations; the final step is always evaluated.
        checkpoint_every: Steps between model checkpoints to the shared directory.
        partitions: Minimum number of partitions per step; scales up automatically for large steps.
    """

    factors: int = 25
    steps: int = 4000
    batch_size: int | None = MIN_BATCH_SIZE
    epochs: int = 1
    learning_rate: float = 0.05
    user_regularization: float = 0.005
    positive_regularization: float = 0.003
    negative_regularization: float = 0.0003
    bias_regularization: float = 0.002
    min_support: int = 1
    init_low: float = 0.0
    init_high: float = 1.0
    seed: int = 42
    loss_every: int = 1
    checkpoint_every: int = 10
    partitions: int = 2

    def __post_init__(self) -> None:
        for name in ("factors", "batch_size", "epochs", *_EXECUTION_PARAMS):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
        for name in ("steps", "min_support", "learning_rate", *_REGULARIZATIONS):
            value = getattr(self, name)
            if not 0 <= value < math.inf:
                raise ValueError(f"{name} must be finite and not negative, not {value}")
        if not -math.inf < self.init_low < self.init_high < math.inf:
            raise ValueError(
                "init_low and init_high must be finite, and init_low the lower"
            )

    def without_pacing(self) -> dict[str, float | None]:
        """Return the parameters that affect the trained model, excluding execution settings."""
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in _EXECUTION_PARAMS
        }

    def batch_size_for(self, positive_count: int) -> int:
        """Return the minibatch size for a training set with ``positive_count`` positives."""
        if self.batch_size is not None:
            return self.batch_size
        return max(
            MIN_BATCH_SIZE, math.ceil(self.epochs * positive_count / max(self.steps, 1))
        )

    def with_rates(self, learning_rate: float, reg_scale: float) -> Params:
        """Return a copy with a new learning rate and all regularizations scaled by ``reg_scale``."""
        scaled = {name: getattr(self, name) * reg_scale for name in _REGULARIZATIONS}
        return replace(self, learning_rate=learning_rate, **scaled)


DEFAULT = Params()
"""Many small steps. Each has a fixed Spark overhead, so the presets below run much faster."""

ONE_EPOCH = Params(steps=20, batch_size=None)
"""One epoch (as many triples as positives) in 20 steps; the batch size scales with the data."""

MANY_EPOCHS = Params(
    steps=48,
    batch_size=None,
    epochs=16,
    init_low=-0.1,
    init_high=0.1,
    checkpoint_every=8,
).with_rates(learning_rate=2.0, reg_scale=3)
"""Fits the factors with a high learning rate, small initial values and three steps per epoch.

Biases converge within the first eight steps. Learning user preferences takes about 20 more.
"""
