"""Mix sources to target weights using pivotal dependent rounding.

Each document's sampling rate is `target / source_size`. The integer part is its guaranteed number
of copies. For the fractional part, documents are paired and mass (expected word count) is randomly
transferred between them until one is rounded up or down. This preserves each document's inclusion
probability and the pair's total mass. Documents that remain fractional move up a reduction tree, so
no task holds more than one tree node. A source's last fractional document is rounded on its own,
and a few smaller documents are flipped to offset the error where possible. The result differs from
the target by at most half a document, and usually by only a few words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from quaymart.llm.arrays import numbers, permute_int64
from quaymart.llm.steps import columns_of, checkpoint_store
from quaymart.llm.words import WORD_PATTERN
from quaymart.operators.ordering import with_row_number, with_running_totals
from quaymart.operators.sizing import Materializer, materialize

ROWS_PER_NODE = 4_096

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weights = Callable[[DataFrame], DataFrame]

_UNIT_SCHEMA = "source string, node long, key long, words long, mass double"


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_idx = ((col("number") - 1) % len(weights)).cast("int")
        ordered = with_row_number(sources, [asc_nulls_last("source")], "number")
        return ordered.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_idx)
        ).drop("number")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for each row.

    Sizes are word counts. A budget of `share` times the total word count is allocated to sources by
    weight. Each target is capped at `max_repeats` times its source size, and the excess is
    redistributed to the other sources. A null source is treated as its own source.

    Null and blank texts have size 0 and no copies. Duplicate rows are rounded as one unit, so they
    get the same number of copies. The result depends on the rows and the seed, not on row order.
    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    plan = _build_plan(documents, weights, share, max_repeats, seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to `plan_mix`, adding or overwriting a one-based `copy_no` column.

    The output is sorted by the join key, a row hash, so sources are interleaved.
    """
    plan = _build_plan(documents, weights, share, max_repeats, seed)
    copy_counts = materialize(
        plan.filter("copies > 0").select("key", "copies").distinct()
    )
    joined = documents.join(
        copy_counts.hint("merge"), _row_key(documents) == copy_counts["key"]
    )
    return joined.select(
        columns_of(documents, copy_no=explode(sequence(lit(1), copy_counts["copies"])))
    )


def _row_key(documents: DataFrame) -> Column:
    return xxhash64(
        *(documents[name] for name in ("doc_id", "source", "text")),
        documents["text"].isNull(),
    )


def _build_plan(
    documents: DataFrame, weights: Weights, share: float, max_repeats: int, seed: int
) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    with checkpoint_store(documents.sparkSession) as checkpoint:
        source = col("source").cast("string")
        doc_sizes = checkpoint(
            documents.select(
                "doc_id",
                source,
                _row_key(documents).alias("key"),
                word_count.alias("size"),
            )
        )
        sources = checkpoint(
            doc_sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), count("*").alias("rows")
            )
        )
        targets = checkpoint(
            _allocate_targets(weights(sources), share, max_repeats).withColumnRenamed(
                "source", "name"
            )
        )
        doc_rates = doc_sizes.join(targets, col("source").eqNullSafe(col("name")))
        doc_rates = doc_rates.withColumn(
            "rate", when(col("size") > 0, expr("target / source_size")).otherwise(0.0)
        )

        leaf_id = pmod("key", ceil(col("rows") / ROWS_PER_NODE))
        units = (
            doc_rates.filter("rate % 1 > 0")
            .groupBy("source", leaf_id.alias("node"), "key")
            .agg(
                F.sum("size").alias("words"),
                (F.sum("size") * (F.max("rate") % 1)).alias("mass"),
            )
        )
        max_rows = targets.agg(F.max("rows")).first()[0] or 1
        rounded_up = _round_in_tree(
            units, -(-max_rows // ROWS_PER_NODE), seed, checkpoint
        ).withColumn("extra", lit(1))
        copies = (floor("rate") + coalesce("extra", lit(0))).cast("int")
        plan = doc_rates.join(rounded_up, "key", "left").withColumn("copies", copies)
        return materialize(
            plan.select(
                "doc_id", "key", "source", "size", "source_size", "target", "copies"
            )
        )


def _allocate_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a `target` column by water-filling: weight times a common scale factor, up to the source's cap.

    Sources saturate in order of cap / weight. Each source gives a candidate scale factor by assuming
    that all earlier sources are saturated and the rest split the remaining budget. The largest
    candidate is the correct one.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capped = sources.withColumn("cap", col("source_size") * max_repeats)
    saturation_order = [col("cap") / col("weight"), "source"]
    running_totals = with_running_totals(
        capped.filter("weight > 0"), [], saturation_order, ["cap", "weight"]
    )
    candidate_scale = (budget - expr("running_cap - cap")) / expr(
        "total_weight - running_weight + weight"
    )
    scale = running_totals.agg(F.max(candidate_scale)).first()[0] or 0.0
    return capped.withColumn(
        "target", least("cap", greatest("weight", lit(0.0)) * scale)
    )


def _round_in_tree(
    units: DataFrame, num_nodes: int, seed: int, checkpoint: Materializer
) -> DataFrame:
    """Return the `key` of each rounded-up unit. `num_nodes` is the maximum leaf count across sources."""
    is_fractional = (col("mass") > 0) & (col("mass") < col("words"))
    levels: list[DataFrame] = []
    while True:
        units = checkpoint(
            _apply_per_group(
                units, ["source", "node"], pivotal_round, 64 * seed + len(levels)
            )
        )
        levels.append(units.filter(~is_fractional))
        if num_nodes == 1:
            break
        num_nodes = -(-num_nodes // ROWS_PER_NODE)
        units = units.filter(is_fractional).withColumn("node", col("node") % num_nodes)
    leaves, *upper_levels = levels
    finalized = _apply_per_group(
        units.filter(is_fractional).union(leaves.filter("node = 0")),
        ["source"],
        finalize_rounding,
        ~seed,
    )
    return (
        reduce(DataFrame.union, [finalized, leaves.filter("node != 0"), *upper_levels])
        .filter("mass > 0")
        .select("key")
    )


def _apply_per_group(
    units: DataFrame, keys: list[str], round_fn: Callable[..., np.ndarray], seed: int
) -> DataFrame:
    def round_group(group: pa.Table) -> pa.Table:
        mass = round_fn(*numbers(group, "key", "words", "mass"), seed)
        return group.drop_columns("mass").append_column("mass", pa.array(mass))

    return units.groupBy(keys).applyInArrow(round_group, _UNIT_SCHEMA)


def pivotal_round(
    keys: np.ndarray, words: np.ndarray, mass: np.ndarray, seed: int
) -> np.ndarray:
    """Round all but at most one mass to 0 or the unit's `words`, preserving the sum and expected values.

    Units of similar size are paired, so large units are rounded against each other and the remaining
    fractional unit tends to be small.
    """
    mass = mass.copy()
    random_bits = permute_int64(keys, seed)
    pending = np.lexsort((random_bits, -words))
    while (
        len(pending := pending[(mass[pending] > 0) & (mass[pending] < words[pending])])
        > 1
    ):
        left, right = pending[:-1:2], pending[1::2]
        total = mass[left] + mass[right]
        left_max = np.minimum(words[left], total)
        right_max = np.minimum(words[right], total)
        left_min = total - right_max
        random_bits[left] = permute_int64(random_bits[left] ^ random_bits[right])
        left_gains = (
            random_bits[left].view(np.uint64) / 2**64 * (left_max - left_min)
            < mass[left] - left_min
        )
        mass[left] = np.where(left_gains, left_max, left_min)
        mass[right] = np.where(left_gains, total - left_max, right_max)
    return mass


def finalize_rounding(
    keys: np.ndarray, words: np.ndarray, mass: np.ndarray, seed: int
) -> np.ndarray:
    """Round the last fractional unit to the nearer of 0 and `words`, then offset the rounding error.

    Units are visited in random order and flipped if that reduces the error without overshooting.
    """
    is_selected = mass > words / 2
    rounding_error = (words * is_selected - mass).sum()
    for i in np.argsort(permute_int64(keys, seed)):
        if is_selected[i] == (rounding_error > 0) and words[i] <= abs(rounding_error):
            rounding_error -= np.sign(rounding_error) * words[i]
            is_selected[i] = not is_selected[i]
    return (words * is_selected).astype(np.float64)
