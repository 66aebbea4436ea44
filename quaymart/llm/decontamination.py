"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Corpus and benchmark texts are converted to templates and joined on token window hashes. Windows
that place an item at roughly the same offset in a text form an alignment. An alignment is a match
if it covers enough of the item and fills the slots consistently: each item value maps to a single
value in the text, and distinct names stay distinct. Windows made up almost entirely of slots cannot
anchor an alignment, but count towards one when they share a diagonal with an anchor.

The benchmark can be any size. Only a Bloom filter of its windows (at most 32 MB) is broadcast, to
prune non-matching corpus windows before the join.

Matching ignores case and punctuation. Results depend only on the text, so duplicate rows and null
ids need no special handling. Null and empty texts are never contaminated and, as benchmark items,
match nothing. Items are deduplicated by text, keeping the smallest id. Texts are never truncated,
an empty benchmark flags nothing, and no other columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    min_by,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from quaymart.llm import arrays
from quaymart.llm.steps import checkpoint_store, text_key, anti_join_keys
from quaymart.llm.templates import LITERAL, NAME, Template, extract_templates
from quaymart.llm.words import decode_texts
from quaymart.operators.sizing import materialize

_MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_WINDOW = 256
_PROBE_SHIFTS = (0, 18, 36)
# Maximum shift in tokens, caused by insertions and deletions, between windows of the same alignment.
_MAX_DRIFT = 4
# Require some literal tokens, since placeholders alone match any numeric table or list of names.
_LITERALS_PER_ANCHOR = 2
_LITERALS_PER_ALIGNMENT = 5

_WINDOW_SCHEMA = "key long, view byte, window long, position long, length long, kinds array<byte>, values array<long>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for contamination detection.

    A text is contaminated if it contains `verbatim_words` words of an item verbatim, or a `coverage`
    fraction of it either verbatim or as a template. Only runs of `window` tokens count. Shorter
    items must match in full, and items under `shortest_item` tokens are ignored. Template matches
    must also reach `consistency`, the fraction of slot replacements that do not conflict.
    """

    window: int = 8
    verbatim_words: int = 13
    coverage: float = 0.7
    consistency: float = 0.85
    shortest_item: int = 5


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match (null if none) for each row.

    The match columns are `item_id`, `match` (verbatim or reparameterised), the item's `coverage` and
    the number of `changed_slots`. The best match has the highest coverage, with ties broken by fewest
    changed slots, then smallest id. Empty input returns no rows.
    """
    doc_keys = documents.select("doc_id", text_key(col("text")).alias("key"))
    return doc_keys.join(
        _find_contaminated_texts(documents, benchmark, config), "key", "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "match",
        "coverage",
        "changed_slots",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that match a benchmark item, preserving all columns."""
    contaminated = _find_contaminated_texts(documents, benchmark, config)
    return anti_join_keys(
        documents, text_key(documents["text"]), contaminated.select("key")
    )


def _find_contaminated_texts(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    spark = documents.sparkSession
    text = col("text").cast("string")
    items = benchmark.groupBy(text_key(text).alias("key"), text.alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    with checkpoint_store(spark) as checkpoint:
        item_windows = checkpoint(
            items.mapInArrow(
                lambda batches: _item_windows(batches, config), _WINDOW_SCHEMA
            )
        )
        num_windows, widths = item_windows.agg(
            count("*"), collect_set(size("values"))
        ).first()
        bloom_filter = spark.sparkContext.broadcast(
            _build_bloom_filter(item_windows, num_windows)
        )
        corpus_windows = documents.select(
            text_key(text).alias("key"), text.alias("text")
        ).mapInArrow(
            lambda batches: _corpus_windows(batches, widths, bloom_filter.value),
            _WINDOW_SCHEMA,
        )
        tokens = _align_tokens(checkpoint(corpus_windows), item_windows)
        matches = _find_leaks(tokens, config).join(
            items.selectExpr("key AS item", "item_id"), "item"
        )
        sort_key = struct(-col("coverage"), "changed_slots", "item_id")
        best_matches = matches.groupBy("key").agg(
            count_distinct("item").alias("n_items"),
            min_by(struct("item_id", "coverage", "changed_slots"), sort_key).alias(
                "best"
            ),
        )
        match_type = when(col("best.changed_slots") > 0, "reparameterised").otherwise(
            "verbatim"
        )
        return materialize(
            best_matches.select("key", "n_items", "best.*", match_type.alias("match"))
        )


def _match_windows(corpus_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join text windows `t` to equal item windows `i`. Non-anchor windows must lie on an anchor's diagonal."""
    is_anchor = (
        size(F.filter("kinds", lambda kind: kind == LITERAL)) >= _LITERALS_PER_ANCHOR
    )

    def select_windows(windows: DataFrame, alias: str, condition: Column) -> DataFrame:
        return windows.filter(condition).select(
            "view", "window", struct("*").dropFields("view", "window").alias(alias)
        )

    anchors = select_windows(corpus_windows, "t", is_anchor).join(
        select_windows(item_windows, "i", is_anchor), ["view", "window"]
    )
    diagonals = anchors.selectExpr(
        "t.key", "i.key AS item", "view", "t.position - i.position AS diagonal"
    ).distinct()
    expected = diagonals.join(
        select_windows(item_windows, "i", ~is_anchor).withColumn("item", col("i.key")),
        ["item", "view"],
    )
    expected = expected.selectExpr(
        "key", "view", "window", "i.position + diagonal AS position", "i"
    )
    observed = select_windows(corpus_windows, "t", ~is_anchor).select(
        "t.key", "view", "window", "t.position", "t"
    )
    return anchors.unionByName(
        observed.join(expected, ["key", "view", "window", "position"]).drop(
            "key", "position"
        )
    )


def _align_tokens(corpus_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return one row per item token matched by a text, labelled with its `alignment` number."""
    matches = _match_windows(corpus_windows, item_windows)
    tokens = matches.selectExpr(
        "*", "posexplode(i.kinds) AS (offset, kind)"
    ).selectExpr(
        "t.key",
        "i.key AS item",
        "view",
        "i.length",
        "t.position - i.position AS diagonal",
        "i.position + offset AS position",
        "kind",
        "i.values[offset] AS original",
        "t.values[offset] AS replacement",
    )
    by_diagonal = Window.partitionBy("key", "item", "view").orderBy("diagonal")
    exceeds_drift = col("diagonal") - lag("diagonal").over(by_diagonal) > _MAX_DRIFT
    return (
        tokens.distinct()
        .withColumn("jumps", exceeds_drift)
        .withColumn("alignment", count_if("jumps").over(by_diagonal))
    )


def _find_leaks(tokens: DataFrame, config: ContaminationConfig) -> DataFrame:
    def count_distinct_if(value: Column, condition: Column) -> Column:
        return size(collect_set(when(condition, value)))

    position = col("position")
    original = col("original")
    replacement = col("replacement")
    is_slot = col("kind") != LITERAL
    is_name = col("kind") == NAME
    pair_hash = xxhash64(original, replacement)
    value_conflicts = count_distinct_if(pair_hash, is_slot) - count_distinct_if(
        original, is_slot
    )
    name_collisions = count_distinct_if(pair_hash, is_name) - count_distinct_if(
        replacement, is_name
    )
    alignments = tokens.groupBy("key", "item", "view", "length", "alignment").agg(
        (count_distinct_if(position, lit(True)) / col("length")).alias("coverage"),
        count_distinct_if(position, ~is_slot).alias("literals"),
        count_distinct_if(position, original != replacement).alias("changed_slots"),
        (
            1
            - (value_conflicts + name_collisions)
            / greatest(count_distinct_if(pair_hash, is_slot), lit(1))
        ).alias("consistency"),
    )
    is_covered = col("coverage") >= config.coverage
    is_verbatim = (col("view") == LITERAL) & (
        is_covered | (col("literals") >= config.verbatim_words)
    )
    is_template_match = (
        is_covered
        & (col("literals") >= _LITERALS_PER_ALIGNMENT)
        & (col("consistency") >= config.consistency)
    )
    return alignments.filter(is_verbatim | is_template_match)


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    num_bits = min(
        _MAX_FILTER_BITS, _FILTER_BITS_PER_WINDOW << num_windows.bit_length()
    )
    probes = array(
        *(
            shiftright("window", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    bits_by_cell = windows.select(explode(probes).alias("bit")).groupBy(
        shiftright("bit", 6).alias("cell")
    )
    bitmasks = bits_by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _item_windows(
    batches: Iterable[pa.RecordBatch], config: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches):
        for template in extract_templates(decode_texts(chunk["text"])):
            lengths = np.diff(template.bounds)
            widths = np.minimum(lengths, config.window)
            text_idx, offsets = arrays.enumerate_segments(
                (lengths - widths + 1) * (lengths >= config.shortest_item)
            )
            starts = template.bounds[text_idx] + offsets
            yield _window_rows(
                chunk["key"], template, starts, starts + widths[text_idx]
            )


def _corpus_windows(
    batches: Iterable[pa.RecordBatch], widths: Sequence[int], bloom_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches):
        for template in extract_templates(decode_texts(chunk["text"])):
            for width in widths:
                starts = np.arange(len(template.tokens) - width + 1)
                hashes = arrays.range_hashes(template.tokens, starts, starts + width)
                for shift in _PROBE_SHIFTS:
                    bit_idx = hashes >> shift & (64 * len(bloom_filter) - 1)
                    hits = np.flatnonzero(
                        bloom_filter[bit_idx >> 6] >> (bit_idx & 63) & 1
                    )
                    starts, hashes = starts[hits], hashes[hits]
                yield _window_rows(chunk["key"], template, starts, starts + width)


def _window_rows(
    keys: pa.Array, template: Template, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch of the given windows, dropping any that cross a text boundary."""
    text_idx = np.searchsorted(template.bounds, starts, side="right") - 1
    in_bounds = ends <= template.bounds[text_idx + 1]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    window_idx, offsets = arrays.enumerate_segments(ends - starts)
    return pa.record_batch(
        {
            "key": keys.take(text_idx),
            "view": np.full(len(text_idx), template.view, np.int8),
            "window": arrays.range_hashes(template.tokens, starts, ends),
            "position": starts - template.bounds[text_idx],
            "length": np.diff(template.bounds)[text_idx],
            "kinds": arrays.lists(
                template.kinds[starts[window_idx] + offsets], ends - starts
            ),
            "values": arrays.lists(
                template.values[starts[window_idx] + offsets], ends - starts
            ),
        }
    )
