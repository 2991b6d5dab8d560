"""Level shifts in a series of whole numbers."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import log


def level_runs(values: Sequence[int], weight: float = 3.0) -> list[tuple[int, int, Fraction]]:
    """Cut a series into runs of one level each, as (first index, length, mean).

    The squared deviations from each run's mean, plus ``weight * ln(n) * v`` for each cut, are smallest;
    ``v`` is half the mean squared difference between neighbours.  Of equal results the one with the fewest
    runs is taken.  Sums are exact, so a constant series stays whole.  The time grows with the square of the
    series' length.
    """
    n = len(values)
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1)) if n > 1 else Fraction(0)
    per_cut = Fraction(weight * log(n)) * noise if n else Fraction(0)
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    best: list[tuple[Fraction, int, int]] = [(-per_cut, 0, 0)]  # cost, runs, where the last run begins
    for end in range(1, n + 1):
        best.append(min(
            (best[start][0] + per_cut + squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start), best[start][1] + 1, start)
            for start in range(end)
        ))
    runs, end = [], n
    while end:
        start = best[end][2]
        runs.append((start, end - start, Fraction(sums[end] - sums[start], end - start)))
        end = start
    return runs[::-1]
