"""Minimising convex functions whose value and gradient are costly, such as sums over a distributed table.

``minimum`` is a generator: it yields each point at which it needs the function's value and gradient, is sent
both, and returns the last point reached. Many functions can so be minimised side by side, with one pass over
their common data for a step of all of them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator
from typing import NamedTuple

import numpy as np

Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


class _Trial(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def _curved(gradient: np.ndarray, moves: deque) -> np.ndarray:
    """The gradient times the inverse curvature that the last moves suggest (Nocedal and Wright, 7.4)."""
    out, shares = gradient, []
    for moved, turned in reversed(moves):
        shares.append(moved @ out / (moved @ turned))
        out = out - shares[-1] * turned
    if moves:
        moved, turned = moves[-1]
        out = out * (moved @ turned) / (turned @ turned)
    for (moved, turned), share in zip(moves, reversed(shares), strict=True):
        out = out + (share - turned @ out / (moved @ turned)) * moved
    return out


def _between(a: _Trial, b: _Trial) -> float:
    """The lowest point of the cubic through both trials, kept off their ends."""
    a, b = sorted((a, b), key=lambda trial: trial.step)
    width = b.step - a.step
    d1 = a.slope + b.slope + 3 * (a.value - b.value) / width
    d2 = np.sqrt(max(d1 * d1 - a.slope * b.slope, 0.0))
    bend = b.slope - a.slope + 2 * d2
    step = b.step - width * (b.slope + d2 - d1) / bend if bend else a.step + width / 2
    return float(np.clip(step, a.step + 0.1 * width, a.step + 0.9 * width))


def _along(point: np.ndarray, way: np.ndarray, start: _Trial, step: float, trials: int = 20):
    """A step that lowers the value and flattens the slope enough (strong Wolfe conditions), or None."""
    low, high = start, None
    for _ in range(trials):
        value, gradient = yield point + step * way
        here = _Trial(step, value, float(gradient @ way), gradient)
        if not value <= start.value + 1e-4 * step * start.slope or value >= low.value:
            high = here
        elif abs(here.slope) <= 0.9 * abs(start.slope):
            return here
        elif high is None and here.slope < 0:
            low, step = here, 1.5 * step
            continue
        else:
            low, high = here, low if high is None or here.slope * (high.step - low.step) >= 0 else high
        step = _between(low, high)
    return None


def minimum(point: np.ndarray, steps: int, memory: int = 10, tolerance: float = 1e-6) -> Search:
    """Descend from ``point`` for at most ``steps`` steps by the limited-memory BFGS method."""
    value, gradient = yield point
    moves = deque(maxlen=memory)
    for _ in range(steps):
        if np.linalg.norm(gradient) <= max(tolerance * abs(value), 1e-8):
            break
        way = -_curved(gradient, moves)
        start = _Trial(0.0, value, float(gradient @ way), gradient)
        found = yield from _along(point, way, start, 1.0 if moves else 1.0 / float(np.linalg.norm(way)))
        if found is None:
            break
        moves.append((found.step * way, found.gradient - gradient))
        point, value, gradient = point + found.step * way, found.value, found.gradient
    return point
