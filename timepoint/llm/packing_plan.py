"""Plan which combinations of lengths to pack, and how often, using only the length histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends on the
number of distinct lengths, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

Recipe = tuple[int, ...]

_TOLERANCE = 1e-9


def plan_recipes(
    histogram: np.ndarray, max_depth: int, length_classes: int = 256
) -> Counter[Recipe]:
    """Return packing recipes and their sequence counts, using every piece exactly once.

    ``histogram[length]`` is the number of pieces of that length, and the last index is the sequence capacity.
    A recipe lists the piece lengths in one sequence. For fitting only, lengths are rounded up into
    ``length_classes`` size classes. Combinations of up to ``max_depth`` sizes that fill a sequence are fitted to
    the histogram, their repeat counts are rounded, and each is assigned the longest pieces in its size classes.
    The remaining pieces are packed by exact length using best-fit decreasing.
    """
    capacity = len(histogram) - 1
    num_classes = min(length_classes, capacity)
    size_by_length = -(-np.arange(capacity + 1) * num_classes // capacity)
    combinations = list(enumerate_exact_fills(num_classes, max_depth, num_classes))
    repeats = np.rint(
        fit_repeat_counts(combinations, np.bincount(size_by_length, histogram))
    ).astype(np.int64)
    remaining = histogram.astype(np.int64)
    recipes: Counter[Recipe] = Counter()
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        while repeats[idx] and (
            recipe := _longest_remaining_pieces(
                combinations[idx], size_by_length, remaining
            )
        ):
            count = int(
                min(
                    repeats[idx],
                    *(
                        remaining[length] // needed
                        for length, needed in Counter(recipe).items()
                    ),
                )
            )
            recipes[recipe] += count
            repeats[idx] -= count
            np.subtract.at(remaining, list(recipe), count)
    return _best_fit_decreasing(remaining, recipes)


def enumerate_exact_fills(
    capacity: int, max_depth: int, max_size: int
) -> Iterator[Recipe]:
    """Yield every descending tuple of at most ``max_depth`` sizes up to ``max_size`` that sums to ``capacity``."""
    if capacity == 0:
        yield ()
        return
    for size in range(min(capacity, max_size), -(-capacity // max_depth) - 1, -1):
        for rest in enumerate_exact_fills(capacity - size, max_depth - 1, size):
            yield (size, *rest)


def fit_repeat_counts(combinations: list[Recipe], histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares.

    The Lawson-Hanson active-set method selects no more combinations than there are sizes, which
    keeps the error from rounding the counts small.
    """
    max_depth = max(map(len, combinations))
    sizes = np.array(
        [recipe + (0,) * (max_depth - len(recipe)) for recipe in combinations]
    )
    scale = max(1, histogram[1:-1].max(initial=0))
    target = histogram[1:] / scale
    active = np.empty(0, np.int64)
    columns = np.empty((0, len(target)))
    repeats = np.empty(0)
    error = np.inf
    while (residual := target - repeats @ columns) @ residual < error:
        error = residual @ residual
        gains = np.append(0, residual)[sizes].sum(axis=1)
        if gains[best := gains.argmax()] < _TOLERANCE * max(1, target[-1]):
            break
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack(
            [columns, np.bincount(sizes[best], minlength=len(histogram))[1:]]
        )
        while (
            unconstrained := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            steps = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats += steps.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(active)) != infeasible[steps.argmin()]
            active = active[keep_mask]
            columns = columns[keep_mask]
            repeats = repeats[keep_mask].clip(0)
        repeats = unconstrained
    return np.bincount(active, repeats * scale, len(combinations))


def _longest_remaining_pieces(
    sizes: Recipe, size_by_length: np.ndarray, remaining: np.ndarray
) -> Recipe:
    """Return the longest remaining piece length for each size class, or an empty tuple if any is exhausted."""
    available, lengths = remaining.copy(), []
    for size in sizes:
        candidates = np.flatnonzero((size_by_length == size) & (available > 0))
        if not len(candidates):
            return ()
        lengths.append(int(candidates[-1]))
        available[candidates[-1]] -= 1
    return tuple(lengths)


def _best_fit_decreasing(
    histogram: np.ndarray, initial_recipes: Counter[Recipe]
) -> Counter[Recipe]:
    """Pack each piece, longest first, into the fullest sequence it fits in, handling equal lengths in bulk."""
    capacity = len(histogram) - 1
    groups = [
        (capacity - sum(recipe), recipe, num_seqs)
        for recipe, num_seqs in initial_recipes.items()
    ]
    groups = sorted([*groups, (capacity, (), int(histogram.sum()))])
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space, recipe, num_seqs = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(free_space // length, remaining)
            num_filled = min(num_seqs, remaining // per_seq)
            insort(
                groups,
                (
                    free_space - per_seq * length,
                    recipe + (length,) * per_seq,
                    num_filled,
                ),
            )
            if num_filled < num_seqs:
                insort(groups, (free_space, recipe, num_seqs - num_filled))
            remaining -= num_filled * per_seq
    recipes: Counter[Recipe] = Counter()
    for _, recipe, num_seqs in groups:
        recipes[recipe] += num_seqs
    del recipes[()]
    return recipes
