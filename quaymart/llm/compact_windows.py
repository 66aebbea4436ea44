"""NumPy routines for substring deduplication: compact windows, interval overlaps and match verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from quaymart.llm.arrays import sizes_to_offsets, enumerate_segments, true_runs

_LOW_32_MASK = 2**32 - 1
_HASH_MULTIPLIER = 0x9E3779B1


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return rows `text_ids`, `left`, `centre`, `right` for Cartesian-tree nodes spanning at least `min_length` tokens.

    A text's tree has its smallest hash at the root, with subtrees built from the tokens on either side,
    so every subrange of `left:right` that contains `centre` has the same min-hash. A text of n tokens
    has about 2n / min_length such nodes. All trees in the batch are built level by level. Hash ties
    are broken by hashed position, which keeps the tree of a repetitive text shallow.
    """
    lengths = np.diff(offsets)
    keys = np.append(
        (hashes & ~_LOW_32_MASK)
        | (enumerate_segments(lengths)[1] * _HASH_MULTIPLIER & _LOW_32_MASK),
        0,
    )
    text_ids = np.arange(len(lengths))
    left = np.zeros_like(lengths)
    right = lengths
    levels = [np.empty((4, 0), np.int64)]
    while (is_long_enough := right - left >= min_length).any():
        text_ids = text_ids[is_long_enough]
        left = left[is_long_enough]
        right = right[is_long_enough]
        min_keys = np.minimum.reduceat(
            keys, _interleave(offsets[text_ids] + left, offsets[text_ids] + right)
        )[::2]
        centre = min_keys * pow(_HASH_MULTIPLIER, -1, 2**32) & _LOW_32_MASK
        levels.append(np.stack((text_ids, left, centre, right)))
        text_ids = np.repeat(text_ids, 2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    return np.concatenate(levels, axis=1)


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.stack((first, second), axis=1).ravel()


def find_overlaps(
    group: np.ndarray, begin: np.ndarray, end: np.ndarray, min_depth: int
) -> tuple[np.ndarray, ...]:
    """Return `group`, `begin` and `end` of the maximal ranges covered by at least `min_depth` intervals of a group."""
    events = np.sort(
        np.concatenate((group << 33 | begin << 1, group << 33 | end << 1 | 1))
    )
    opening, closing = (
        events[edge] for edge in true_runs(np.cumsum(1 - 2 * (events & 1)) >= min_depth)
    )
    non_empty = opening >> 1 < closing >> 1
    return (
        opening[non_empty] >> 33,
        opening[non_empty] >> 1 & _LOW_32_MASK,
        closing[non_empty] >> 1 & _LOW_32_MASK,
    )


def dilate_runs(mask: np.ndarray, before: int, after: int) -> list[list[int]]:
    """Extend each run of true values, merge runs that touch or overlap, and return their start and end indices."""
    runs: list[list[int]] = []
    for start, stop in zip(*(edges.tolist() for edges in true_runs(mask)), strict=True):
        if runs and start - before <= runs[-1][1]:
            runs[-1][1] = stop + after
        else:
            runs.append([max(start - before, 0), stop + after])
    return runs


def window_sums(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in each full sliding window of size `width`."""
    prefix_sums = sizes_to_offsets(mask)
    return prefix_sums[width:] - prefix_sums[: max(len(prefix_sums) - width, 0)]


def min_required_matches(min_length: int, threshold: float) -> int:
    """Return how many tokens two windows of `min_length` must share to reach the Jaccard `threshold`."""
    return math.ceil(2 * min_length * threshold / (1 + threshold) - 1e-9)


def find_dense_matches(
    matched: np.ndarray, min_length: int, threshold: float
) -> Iterator[np.ndarray]:
    """Yield the match positions in each chain of windows with enough matches, if they span at least `min_length`."""
    is_dense = window_sums(matched, min_length) >= min_required_matches(
        min_length, threshold
    )
    for begin, end in dilate_runs(is_dense, 0, min_length - 1):
        hits = begin + np.flatnonzero(matched[begin:end])
        if hits[-1] - hits[0] + 1 >= min_length:
            yield hits


def find_repeated_spans(
    target: np.ndarray,
    source: np.ndarray,
    shifts: tuple[int, int],
    min_length: int,
    threshold: float,
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return the spans of `target` that are near-duplicates of `source`, and the starts of exact-match windows.

    Token i can match an equal source token between i + shifts[0] and i + shifts[1]. A span lies in a chain of
    windows of `min_length` tokens with enough matches. It begins and ends with a match, is at least as long
    as a window, reaches the Jaccard `threshold` with its source span, and is not contained in another such span.
    """
    if min(len(target), len(source)) == 0:
        return [], np.empty(0, np.int64)
    min_pos, max_pos = (np.arange(len(target)) + shift for shift in shifts)
    keys = np.sort(source & ~_LOW_32_MASK | np.arange(len(source)))
    source_pos = (
        keys.take(
            np.searchsorted(keys, target & ~_LOW_32_MASK | np.maximum(min_pos, 0)),
            mode="clip",
        )
        & _LOW_32_MASK
    )
    matched = (
        (source[source_pos] == target)
        & (min_pos <= source_pos)
        & (source_pos <= max_pos)
    )
    if np.count_nonzero(matched) < min_required_matches(min_length, threshold):
        return [], np.empty(0, np.int64)

    chains = find_dense_matches(matched, min_length, threshold)
    spans = [
        span
        for hits in chains
        for span in _find_similar_spans(hits, source_pos[hits], min_length, threshold)
    ]
    is_consecutive = matched[1:] & matched[:-1] & (np.diff(source_pos) == 1)
    return spans, np.flatnonzero(
        window_sums(is_consecutive, min_length - 1) == min_length - 1
    )


def _find_similar_spans(
    hits: np.ndarray, source_pos: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the maximal spans between hits that meet `min_length` and the Jaccard `threshold`. Spans may overlap."""
    union = hits[-1] - hits[0] + source_pos[-1] - source_pos[0] + 2 - len(hits)
    if len(hits) >= threshold * union and (source_pos[1:] > source_pos[:-1]).all():
        yield int(hits[0]), int(hits[-1]) + 1
        return
    order = np.argsort(source_pos, kind="stable")
    prev_occurrence = np.full(len(hits), -1)
    is_duplicate = np.diff(source_pos[order]) == 0
    prev_occurrence[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    # The score drops by at most 1 - threshold across a similar span, which bounds the end for each start.
    score = (1 + threshold) * np.arange(len(hits)) - threshold * (hits + source_pos)
    suffix_max = np.maximum.accumulate(score[::-1])[::-1]
    limits = np.searchsorted(-suffix_max, 1 - threshold + 1e-6 - score, "right")
    last_stop = 0
    for first in np.flatnonzero(hits[limits - 1] - hits + 1 >= min_length).tolist():
        if limits[first] <= last_stop:
            continue
        window = slice(first, limits[first])
        length = hits[window] - hits[first] + 1
        overlap = np.cumsum(prev_occurrence[window] < first)
        source_length = (
            np.maximum.accumulate(source_pos[window])
            - np.minimum.accumulate(source_pos[window])
            + 1
        )
        is_similar = (length >= min_length) & (
            overlap >= threshold * (length + source_length - overlap) - 1e-9
        )
        if (
            stop := (first + 1 + np.flatnonzero(is_similar)).max(initial=0)
        ) > last_stop:
            last_stop = stop
            yield int(hits[first]), int(hits[stop - 1]) + 1
        if last_stop == len(hits):
            return
