"""Small numpy and Arrow helpers for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in pieces of about this size, so that the temporary arrays stay small.
CHUNK_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def permute_int64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A random-looking permutation of the 64-bit integers, another one for each seed."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * _GOLDEN % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


@lru_cache(maxsize=2)
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(2**bits, base, np.uint64))
        for base in (_GOLDEN, pow(_GOLDEN, -1, 2**64))
    )


def range_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `values[begin:end]` that doesn't depend on where the range lies."""
    powers, inverses = _hash_powers(max(20, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    sums[1:] = values
    sums[1:] *= powers[: len(values)]
    np.cumsum(sums, out=sums)
    return permute_int64((sums[end] - sums[begin]) * inverses[begin])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes begin, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return bounds.cumsum(out=bounds)


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive pieces of these sizes: its piece, and its place in it."""
    piece = np.repeat(np.arange(len(sizes)), sizes)
    return piece, np.arange(len(piece)) - sizes_to_offsets(sizes)[piece]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_sizes(starts: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(starts), append=len(starts))


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values begins and ends."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    edges = (padded[1:] != padded[:-1]).nonzero()[0]
    return edges[::2], edges[1::2]


def look_up(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The value of each key, or zero for an unknown one."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[place] == keys, values[place], 0)


def lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def numbers(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as numpy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def ranges_by_bytes(sizes: np.ndarray) -> Iterator[slice]:
    """Ranges of whole rows of these sizes, with about `CHUNK_BYTES` each."""
    cuts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes + 1)[:-1] // CHUNK_BYTES)
    ).tolist()
    return (slice(begin, end) for begin, end in pairwise([*cuts, len(sizes)]))


def chunk_ranges(texts: pa.Array) -> Iterator[slice]:
    return ranges_by_bytes(pc.binary_length(texts).fill_null(0).to_numpy())


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column `text` has about `CHUNK_BYTES`."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_ranges(batch["text"]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """The same rows in tables of about `rows` rows, cut only where the integer `key` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, held)) + len(batch) > rows:
            cut = int(np.flatnonzero(run_starts(batch[key].to_numpy())).max(initial=0))
            if cut:
                yield pa.Table.from_batches([*held, batch[:cut]])
                held, batch = [], batch[cut:]
        held.append(batch)
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)
