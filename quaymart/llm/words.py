"""Tokenize batches of texts into flat arrays of word and shingle hashes."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from quaymart.llm.arrays import (
    sizes_to_offsets,
    enumerate_segments,
    range_hashes,
    true_runs,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to the replacement character."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the concatenated, newline-terminated texts and each text's start offset."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64) + 1
    )


@cache
def _build_default_alphabet() -> np.ndarray:
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] = symbols[ord("a") : ord("z") + 1]
    symbols[list(map(ord, WHITESPACE))] = 0
    return symbols


@dataclass(frozen=True)
class Words:
    """Word hashes and offsets for a batch of texts. Text `i` has the words in `bounds[i]:bounds[i + 1]`.

    `begin` and `end` are code point offsets from the start of the batch; text `i` starts at `origins[i]`.
    """

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        """Split texts on ASCII whitespace, ignoring ASCII case."""
        code_points, text_offsets = to_code_points(texts)
        return cls.of_symbols(_build_default_alphabet().take(code_points), text_offsets)

    @classmethod
    def of_symbols(cls, symbols: np.ndarray, text_offsets: np.ndarray) -> Words:
        """Split a symbol array into words, using zero as the delimiter."""
        begin, end = true_runs(symbols != 0)
        return cls(
            range_hashes(symbols, begin, end),
            begin,
            end,
            np.searchsorted(begin, text_offsets),
            text_offsets,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in order, and each text's offsets into them.

        A text shorter than `width` produces one shingle of all its words. A text with no words produces none.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        text_indices, positions = enumerate_segments(shingle_counts)
        starts = self.bounds[text_indices] + positions
        return range_hashes(
            self.hashes, starts, starts + np.minimum(word_counts, width)[text_indices]
        ), sizes_to_offsets(shingle_counts)
