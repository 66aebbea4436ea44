"""Select the shingles to probe in order to find every source that could cause further removals from a text."""

from __future__ import annotations

import numpy as np

from quaymart.llm.arrays import (
    ranges_by_bytes,
    run_sizes,
    run_starts,
    permute_int64,
    true_runs,
)
from quaymart.llm.compact_windows import (
    find_dense_matches,
    min_required_matches,
    window_sums,
)


def select_probe_positions(
    frequencies: np.ndarray, is_removed: np.ndarray, min_length: int, similarity: float
) -> np.ndarray:
    """Return the positions to probe, given each shingle's frequency in other texts (zero if no earlier text has it).

    A window that allows k mismatches must match one of any k + 1 shingles, so probing its rarest is enough.
    Its remaining (not yet removed) shingles are probed instead if their total frequency is lower, unless a
    duplicate passage could span them without matching any.
    """
    min_matches = min_required_matches(min_length, similarity)
    seen = frequencies > 0
    max_mismatches = min_length - min_matches
    removable, in_gap, selected = np.zeros((3, len(frequencies)), bool)
    for matches in find_dense_matches(seen, min_length, similarity):
        removable[matches[0] : matches[-1] + 1] = True
    removable &= ~is_removed
    if not removable.any():
        return np.empty(0, np.int64)
    for begin, end in zip(*true_runs(~is_removed), strict=True):
        in_gap[begin:end] = (
            begin > 0 and end < len(is_removed) and end - begin <= 2 * max_mismatches
        )

    # Break ties consistently so that overlapping windows select the same shingles.
    sort_keys = frequencies << 16 | permute_int64(np.arange(len(frequencies))) & 0xFFFF
    starts = np.flatnonzero(
        (window_sums(seen, min_length) >= min_matches)
        & (window_sums(removable, min_length) > 0)
    )
    for rows in ranges_by_bytes(
        np.full(len(starts), min_length * frequencies.itemsize)
    ):
        positions = starts[rows, None] + np.arange(min_length)
        rarest = np.take_along_axis(
            positions,
            sort_keys[positions].argsort(axis=1)[:, : max_mismatches + 1],
            axis=1,
        )
        is_cheaper = frequencies[rarest].sum(axis=1) <= (
            frequencies[positions] * removable[positions]
        ).sum(axis=1)
        use_rarest = is_cheaper | in_gap[positions].any(axis=1)
        selected[rarest[use_rarest]] = True
        selected[positions[removable[positions] & ~use_rarest[:, None]]] = True
    return np.flatnonzero(selected & seen)


def companions(
    positions: np.ndarray,
    shingles: np.ndarray,
    first_docs: np.ndarray,
    is_probe: np.ndarray,
    min_length: int,
    similarity: float,
    is_removed: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return the companion shingles of each probe among a text's previously seen shingles.

    Every similar window that matches a probe also matches at least one of its companions. Take a core span
    too short to count as a duplicate: the window exceeds it by more shingles than it may mismatch, so it must
    match a flanking shingle. The core is centred on the probe's phrase (adjacent shingles first seen in the same
    document), so containing that phrase alone isn't enough. If that document also contains a companion, most
    others will too, and would be matched once per companion. In that case the probe is its own only companion.

    An already removed shingle only matters to a duplicate that extends past the removed span. The shingles just
    outside that span are therefore preferred, which skips documents that contain only the removed passage.
    """
    if not is_probe.any():
        return []
    core_size = min_required_matches(min_length, similarity) - 1
    order = np.argsort(positions)
    probes = positions[is_probe]
    positions, shingles, first_docs, flank_size = (
        positions[order],
        shingles[order],
        first_docs[order],
        min_length - core_size,
    )
    starts = run_starts(positions - np.arange(len(positions)), first_docs)
    centred_starts = positions[starts] + (run_sizes(starts) - core_size) // 2
    core_starts = np.clip(
        centred_starts[positions[starts].searchsorted(probes, "right") - 1],
        probes - core_size + 1,
        probes,
    )
    bounds = positions.searchsorted(
        core_starts[:, None] + [-flank_size, 0, core_size, core_size + flank_size]
    ).tolist()
    companion_sets = []
    removed_spans = None if is_removed is None else true_runs(is_removed)
    for probe_idx, (first, left, right, stop) in zip(
        positions.searchsorted(probes), bounds, strict=True
    ):
        candidates = [[*range(first, left), *range(right, stop)]]
        if removed_spans and is_removed[positions[probe_idx]]:
            candidates.insert(
                0,
                _indices_outside_cut(
                    positions,
                    positions[probe_idx],
                    removed_spans,
                    min_length,
                    2 * flank_size - 1,
                ),
            )
        companion_idx = next(
            (
                rows
                for rows in candidates
                if first_docs[probe_idx] not in first_docs[rows]
            ),
            [probe_idx],
        )
        companion_sets.append(np.unique(shingles[companion_idx]))
    return companion_sets


def _indices_outside_cut(
    positions: np.ndarray,
    pos: int,
    spans: tuple[np.ndarray, ...],
    min_length: int,
    margin: int,
) -> list[int]:
    """Return the indices of sorted `positions` that lie up to `margin` outside the removed span containing `pos`.

    Only span boundaries that a window covering `pos` can cross are considered.
    """
    begin, end = (bounds[spans[1].searchsorted(pos, "right")] for bounds in spans)
    left_margin = margin * (pos - begin + 1 < min_length)
    right_margin = margin * (end - pos < min_length)
    first, left, right, stop = positions.searchsorted(
        [begin - left_margin, begin, end, end + right_margin]
    )
    return [*range(first, left), *range(right, stop)]
