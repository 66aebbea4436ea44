"""Build the prefix-filtered shingle sets of a corpus for an exact similarity join.

Two sets with a Jaccard similarity of at least t share one of the first `size - ceil(t * size) + 1`
shingles of each, under any global ordering. Every ordering here starts with the shingles unique to
one set. Those can't match, so most sets are pruned immediately and the rest get short prefixes.
The first ordering continues by ascending frequency; the others are independent random permutations.

Shingles are counted over the whole corpus. They are shuffled as packed arrays, since one row per
shingle would be several times the size of the text. A large corpus is shuffled in waves: each handles
a subset of the shingles, keeps the shared ones, and frees its shuffle files before the next starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from quaymart.llm import arrays
from quaymart.llm.words import Words, decode_texts
from quaymart.operators.reshape import union_all
from quaymart.operators.sizing import Materializer

# Number of (shingle, set) pairs a task holds in memory at a time, before and after the shuffle.
POSTINGS_BATCH_SIZE = 1_500_000
# Shingles in at least this many sets are salted across all buckets to avoid skew. Only the top
# `MAX_FREQUENT_SHINGLES` are broadcast; any other accounts for under a millionth of the postings.
BUSY_FROM_SETS = 1_000
MAX_FREQUENT_SHINGLES = 2**20
# With this many buckets, a set has too few postings per bucket for its key to compress, and a posting
# grows from 10 bytes towards 16. Waves offset the extra disk usage, but each one rereads the texts.
WAVES_FROM_BUCKETS = 128
WAVES = 2

_MIN_REPORTED_FREQUENCY = 4
_MIN_BUCKETS = 64

_STATS_SCHEMA = "is_document boolean, doc_id long, key long, size long"
_POSTING_SCHEMA = "bucket int, shingle binary, set_key binary"
_PREFIX_SCHEMA = pa.schema(
    {
        "set_key": pa.int64(),
        "size": pa.int64(),
        "unshared": pa.int64(),
        "commonness": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "other_prefixes": pa.list_(pa.list_(pa.int64())),
    }
)

Frequencies = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShingleSets:
    """The document-to-set mapping and set prefixes of a corpus.

    `members` has `doc_id`, `set_key` and `size` for every input row; identical sets have the same key.

    `prefixes` has a row for each distinct set that might match another: its `shared` shingles, the
    number of `unshared` ones, the shared part of its `prefix` under the first ordering and of its
    `other_prefixes`, and its `commonness`, the mean frequency of the first prefix.
    """

    members: DataFrame
    prefixes: DataFrame


def build_shingle_sets(
    documents: DataFrame,
    width: int,
    threshold: Fraction,
    orders: int,
    checkpoint: Materializer,
) -> ShingleSets:
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    stats = checkpoint(
        texts.mapInArrow(
            lambda batches: _compute_shingle_stats(batches, width), _STATS_SCHEMA
        )
    )
    members = stats.where("is_document").select(
        "doc_id", col("key").alias("set_key"), "size"
    )
    frequent_bc = documents.sparkSession.sparkContext.broadcast(
        _collect_frequent_shingles(stats)
    )
    n_postings = members.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(n_postings / POSTINGS_BATCH_SIZE))

    def find_shared_postings(wave: range) -> DataFrame:
        return (
            texts.mapInArrow(
                lambda batches: _partition_postings(
                    batches, width, n_buckets, wave, frequent_bc.value
                ),
                _POSTING_SCHEMA,
            )
            .repartitionById(len(wave), "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda rows: _count_shared(rows, n_buckets, frequent_bc.value),
                f"{_POSTING_SCHEMA}, frequency binary",
            )
        )

    if n_buckets < WAVES_FROM_BUCKETS:
        shared = find_shared_postings(range(n_buckets))
    else:
        waves = (
            range(n_buckets * wave // WAVES, n_buckets * (wave + 1) // WAVES)
            for wave in range(WAVES)
        )
        shared = union_all(checkpoint(find_shared_postings(wave)) for wave in waves)
    sizes = members.select(
        pmod("set_key", lit(n_buckets)).cast("int").alias("bucket"), "set_key", "size"
    ).distinct()
    prefixes = (
        shared.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(
            lambda postings, set_sizes: _build_prefixes(
                postings, set_sizes, threshold, orders
            ),
            from_arrow_schema(_PREFIX_SCHEMA),
        )
    )
    return ShingleSets(members, checkpoint(prefixes))


def _collect_frequent_shingles(stats: DataFrame) -> Frequencies:
    counts = (
        stats.where("NOT is_document").groupBy("key").agg(F.sum("size").alias("sets"))
    )
    most_frequent = (
        counts.where(col("sets") >= BUSY_FROM_SETS)
        .orderBy(desc("sets"), "key")
        .limit(MAX_FREQUENT_SHINGLES)
    )
    shingles, set_counts = arrays.numbers(
        most_frequent.toArrow().sort_by("key"), "key", "sets"
    )
    return shingles, set_counts


@dataclass(frozen=True)
class _Block:
    """A block of documents, with one posting per shingle of each distinct set in the block."""

    documents: list[pa.RecordBatch]
    shingles: np.ndarray
    set_keys: np.ndarray


def _shingle_texts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles in one flat array, plus each set's size and key."""
    shingles, offsets = Words.of(decode_texts(texts)).shingles(width)
    for begin, end in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        shingles[begin:end].sort()
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    distinct = arrays.run_starts(text_idx, shingles)
    shingles = shingles[distinct]
    sizes = np.bincount(text_idx[distinct], minlength=len(texts))
    offsets = arrays.sizes_to_offsets(sizes)
    return shingles, sizes, arrays.range_hashes(shingles, offsets[:-1], offsets[1:])


def _iter_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[_Block]:
    documents = []
    shingles = []
    set_keys = []
    seen = set()

    def flush() -> _Block:
        block = _Block(
            documents.copy(), np.concatenate(shingles), np.concatenate(set_keys)
        )
        for buffer in (documents, shingles, set_keys, seen):
            buffer.clear()
        return block

    for chunk in arrays.text_chunks(batches):
        chunk_shingles, sizes, keys = _shingle_texts(chunk["text"], width)
        is_new = np.zeros(len(keys), bool)
        for row, key in enumerate(keys.tolist()):
            is_new[row] = key not in seen
            seen.add(key)
        documents.append(_build_stats_batch(True, chunk["doc_id"], keys, sizes))
        shingles.append(chunk_shingles[np.repeat(is_new, sizes)])
        set_keys.append(np.repeat(keys[is_new], sizes[is_new]))
        if sum(map(len, shingles)) + sum(map(len, documents)) >= POSTINGS_BATCH_SIZE:
            yield flush()
    if documents:
        yield flush()


def _build_stats_batch(
    is_document: bool, doc_ids: pa.Array, keys: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    document_flags = np.full(len(keys), is_document)
    return pa.record_batch(
        {"is_document": document_flags, "doc_id": doc_ids, "key": keys, "size": sizes}
    )


def _compute_shingle_stats(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set key and size, and the set count of each shingle that recurs within a block."""
    for block in _iter_blocks(batches, width):
        yield from block.documents
        block.shingles.sort()
        starts = arrays.run_starts(block.shingles)
        set_counts = arrays.run_sizes(starts)
        recurring = set_counts >= _MIN_REPORTED_FREQUENCY
        yield _build_stats_batch(
            False,
            pa.nulls(recurring.sum(), pa.int64()),
            block.shingles[starts][recurring],
            set_counts[recurring],
        )


def _partition_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_buckets: int,
    wave: range,
    frequent_shingles: Frequencies,
) -> Iterator[pa.RecordBatch]:
    """Assign postings to buckets and yield those that belong to this `wave`."""
    for block in _iter_blocks(batches, width):
        is_frequent = arrays.look_up(block.shingles, *frequent_shingles) > 0
        bucket = (block.shingles ^ np.where(is_frequent, block.set_keys, 0)) % n_buckets
        in_wave = (wave.start <= bucket) & (bucket < wave.stop)
        bucket = bucket[in_wave] - wave.start
        yield _pack(
            bucket, shingle=block.shingles[in_wave], set_key=block.set_keys[in_wave]
        )


def _count_shared(
    rows: pa.Table, n_buckets: int, frequent_shingles: Frequencies
) -> pa.Table:
    """Return a bucket's postings for shingles in multiple sets, with their frequencies, rebucketed by set key."""
    shingles, set_keys = _unpack(rows, "shingle", "set_key")
    order = np.argsort(shingles)
    run_lengths = arrays.run_sizes(arrays.run_starts(shingles[order]))
    order = order[
        np.repeat(run_lengths > 1, run_lengths)
        | (arrays.look_up(shingles[order], *frequent_shingles) > 0)
    ]
    order = order[np.lexsort((set_keys[order], shingles[order]))]
    order = order[arrays.run_starts(shingles[order], set_keys[order])]
    shingles, set_keys = shingles[order], set_keys[order]

    counts = arrays.run_sizes(arrays.run_starts(shingles))
    estimate = arrays.look_up(shingles, *frequent_shingles)
    frequency = np.where(estimate > 0, estimate, np.repeat(counts, counts))
    shingles, set_keys, frequency = (
        column[frequency > 1] for column in (shingles, set_keys, frequency)
    )
    return pa.table(
        _pack(
            set_keys % n_buckets,
            shingle=shingles,
            set_key=set_keys,
            frequency=frequency,
        )
    )


def _build_prefixes(
    shared: pa.Table, set_sizes: pa.Table, threshold: Fraction, orders: int
) -> pa.Table:
    shingles, set_keys, frequency = _unpack(shared, "shingle", "set_key", "frequency")
    set_order = np.argsort(set_keys)
    starts = arrays.run_starts(set_keys[set_order])
    keys = set_keys[set_order][starts]
    offsets = arrays.sizes_to_offsets(arrays.run_sizes(starts))
    size = arrays.look_up(
        keys, *arrays.numbers(set_sizes.sort_by("set_key"), "set_key", "size")
    )
    n_unshared = size - np.diff(offsets)
    prefix_size = size + (-threshold.numerator * size // threshold.denominator) + 1

    rows = []
    for row in np.flatnonzero(n_unshared < prefix_size):
        posting_idx = set_order[offsets[row] : offsets[row + 1]]
        posting_idx = posting_idx[
            np.lexsort((shingles[posting_idx], frequency[posting_idx]))
        ]
        sorted_shingles, length = (
            shingles[posting_idx],
            prefix_size[row] - n_unshared[row],
        )
        other_prefixes = [
            np.sort(arrays.permute_int64(sorted_shingles, seed))[:length]
            for seed in range(1, orders)
        ]
        mean_frequency = (
            frequency[posting_idx[:length]].sum() + n_unshared[row]
        ) / prefix_size[row]
        values = (
            keys[row],
            size[row],
            n_unshared[row],
            mean_frequency,
            sorted_shingles,
            sorted_shingles[:length],
            other_prefixes,
        )
        rows.append(dict(zip(_PREFIX_SCHEMA.names, values, strict=True)))
    return pa.Table.from_pylist(rows, _PREFIX_SCHEMA)


def _pack(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's 64-bit values packed into a binary field."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket = bucket[order]
    starts = np.flatnonzero(arrays.run_starts(bucket))
    offsets = pa.py_buffer((np.append(starts, len(bucket)) * 8).astype(np.int32))
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values[order])]
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[starts].astype(np.int32), **packed})


def _unpack(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name].to_pylist()), np.int64) for name in names]
