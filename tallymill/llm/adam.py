"""The Adam optimiser (Kingma and Ba, 2015), for small models fitted on a bounded sample."""

from collections.abc import Sequence

import numpy as np

MOMENTUM, SCALE_MOMENTUM = 0.9, 0.999


class Adam:
    """Updates ``parameters`` in place, with a learning rate that decays linearly to zero over ``num_steps`` steps."""

    def __init__(self, parameters: Sequence[np.ndarray], lr: float, num_steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = lr
        self._steps = num_steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self._rate * (1 - self._done / self._steps)
        self._done += 1
        lr *= (1 - SCALE_MOMENTUM**self._done) ** 0.5 / (1 - MOMENTUM**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - SCALE_MOMENTUM) * (
                gradient * gradient - second_moment
            )
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
