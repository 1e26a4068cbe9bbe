"""Column-expression helpers and reusable distributed primitives."""

from homescope.functions.columns import (
    clamp,
    finite,
    is_finite,
    pearson,
    round_even,
    safe_div,
)

__all__ = ["clamp", "finite", "is_finite", "pearson", "round_even", "safe_div"]
