"""Parameter validation that runs before any Spark job starts."""

import math
import warnings
from dataclasses import dataclass
from numbers import Integral, Real

DEFAULT_SEED = 42


def require_integer(name: str, value: int, minimum: int) -> None:
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )


def require_positive(name: str, value: float) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not 0 < value < math.inf
    ):
        raise ValueError(f"{name} must be a finite number above 0, got {value!r}")


def require_fraction(name: str, value: float) -> None:
    if not isinstance(value, Real) or not 0 < value < 1:
        raise ValueError(f"{name} must lie strictly between 0 and 1, got {value!r}")


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {choices}, got {value!r}")


@dataclass(frozen=True)
class FrequencyTarget:
    """Support threshold and error bounds for frequent-item estimation.

    An item is frequent if it makes up at least a fraction ``phi`` of its stream. An estimate may also report items
    with a frequency as low as ``phi - epsilon``, and may miss a frequent item with probability ``delta``.
    """

    phi: float
    epsilon: float
    delta: float

    def __post_init__(self) -> None:
        for name in ("phi", "epsilon", "delta"):
            require_fraction(name, getattr(self, name))
        if self.epsilon >= self.phi:
            warnings.warn(
                "epsilon is not below phi: sticky sampling will report all it tracks",
                stacklevel=3,
            )

    @property
    def reservoir_size(self) -> int:
        """Minimum sample size at which a frequent item is expected to appear at least once."""
        return math.ceil(1 / self.phi)

    @property
    def sticky_budget(self) -> float:
        """Expected number of sampled rows per stream. Dividing by the stream length gives the sampling rate."""
        return math.log(1 / (self.delta * self.phi)) / self.epsilon

    @property
    def sticky_share(self) -> float:
        """Minimum fraction of the stream that an item's sticky count must reach to be reported."""
        return self.phi - self.epsilon
