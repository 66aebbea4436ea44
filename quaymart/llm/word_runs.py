"""Join keys for runs of a single repeated word.

Such a run produces the same shingle at every position and in many unrelated texts. A duplicate span
that matches this shingle either stays inside the run or also matches an adjacent shingle. Each run is
therefore joined as a unit, keyed by its shingle paired with each neighbour, so two texts match only if
they share a pair. Pairing the shingle with itself matches all runs of that word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quaymart.llm.arrays import run_starts, permute_int64
from quaymart.llm.compact_windows import window_sums


def tag_uniform_shingles(shingles: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Set the low bit of each shingle hash in a text if all its words are equal, and clear it otherwise."""
    pairs_per_shingle = len(words) - len(shingles)
    return shingles & ~1 | (
        window_sums(words[1:] == words[:-1], pairs_per_shingle) == pairs_per_shingle
    )


def find_word_runs(shingles: np.ndarray, max_gap: int) -> Iterator[np.ndarray]:
    """Yield the positions of each run: occurrences of one tagged (odd) shingle at most `max_gap` apart."""
    positions = np.flatnonzero(shingles & 1)
    if len(positions):
        positions = positions[np.argsort(shingles[positions], kind="stable")]
        is_run_start = run_starts(shingles[positions])[1:] | (
            np.diff(positions) > max_gap
        )
        yield from np.split(positions, np.flatnonzero(is_run_start) + 1)


def compute_run_keys(
    shingles: np.ndarray, run: np.ndarray, radius: int, include_self: bool = True
) -> list[int]:
    """Return odd join keys pairing the run's shingle with each distinct shingle within `radius` positions."""
    run_shingle = shingles[run[:1]]
    neighbours = np.unique(shingles[max(run[0] - radius, 0) : run[-1] + radius + 1])
    return (
        permute_int64(
            permute_int64(run_shingle)
            + neighbours[(neighbours != run_shingle) | include_self]
        )
        | 1
    ).tolist()
