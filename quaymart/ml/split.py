"""Stratified train/validation/test splitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, when, xxhash64

from quaymart.operators.joins import lookup
from quaymart.operators.sizing import materialize

SEED = 42
TRAIN, VALIDATION, TEST = SETS = ("train", "validation", "test")

# Cumulative split boundaries within each class: 70% train, 15% validation, 15% test.
_TRAIN_END, _VALIDATION_END = 0.70, 0.85

# A split deviates from its target size by at most one bucket: one item, or 0.0004% of a large class.
_NUM_BUCKETS = 2**18


@dataclass(frozen=True)
class Split:
    """Items with a `split` column, and item counts keyed by (split, target)."""

    items: DataFrame
    sizes: dict[tuple[str, int], int]

    def size(self, split_name: str) -> int:
        return self.sizes[split_name, 0] + self.sizes[split_name, 1]

    @property
    def late_weight(self) -> float | None:
        """The class weight for late items that balances the training set."""
        return (
            self.sizes[TRAIN, 0] / self.sizes[TRAIN, 1]
            if self.sizes[TRAIN, 1]
            else None
        )

    def report(self) -> dict:
        """Return each split's size and class proportions, along with the class weight."""
        split_stats = {
            split_name: {
                "items": self.size(split_name),
                "class_shares": [
                    self.sizes[split_name, target] / max(self.size(split_name), 1)
                    for target in (0, 1)
                ],
            }
            for split_name in SETS
        }
        return {**split_stats, "late_weight": self.late_weight}


def stratified_split(
    items: DataFrame, seed: int = SEED, key: str = "order_item_id"
) -> Split:
    """Split items that are unique by `key`, stratifying on the binary `target`.

    Items are bucketed by a seeded hash of the key, and per-class bucket counts determine the split
    boundaries. The items are never sorted or joined, and the result is independent of row order and partitioning.
    """
    bucket = pmod(xxhash64(lit(seed), key), lit(_NUM_BUCKETS))
    bucket_counts = items.groupBy("target", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )
    class_window = Window.partitionBy("target")
    midpoint = (F.sum("n").over(class_window.orderBy("bucket")) - col("n") / 2) / F.sum(
        "n"
    ).over(class_window)
    split_name = (
        when(midpoint < _TRAIN_END, TRAIN)
        .when(midpoint < _VALIDATION_END, VALIDATION)
        .otherwise(TEST)
    )
    boundaries = (
        bucket_counts.withColumn("split", split_name)
        .groupBy("split", "target")
        .agg(F.min("bucket"), F.sum("n"))
    )

    sizes = {(split_name, target): 0 for split_name in SETS for target in (0, 1)}
    split_expr = lit(TRAIN)
    for split_name, target, first_bucket, size in sorted(
        boundaries.collect(), key=lambda row: row[2]
    ):
        sizes[split_name, target] = size
        split_expr = when(
            (col("target") == target) & (bucket >= first_bucket), split_name
        ).otherwise(split_expr)
    return Split(items.withColumn("split", split_expr), sizes)


def split_by_order(items: DataFrame, seed: int = SEED) -> tuple[Split, Split]:
    """Return item-level and order-level splits, keeping each order's items together to prevent label leakage.

    An order's class is the maximum `target` of its items. An item with a null `order_id` counts as its own order.
    """
    keyed_items = items.withColumn(
        "_order",
        expr("struct(coalesce(order_id, order_item_id), int(order_id IS NULL))"),
    )
    order_labels = materialize(
        keyed_items.groupBy("_order").agg(F.max("target").alias("target"))
    )
    order_split = stratified_split(order_labels, seed, key="_order")
    assigned_items = materialize(
        lookup(keyed_items, order_split.items.drop("target"), "_order").drop("_order")
    )
    counts = {
        (split_name, target): size
        for split_name, target, size in assigned_items.groupBy("split", "target")
        .count()
        .collect()
    }
    return (
        Split(assigned_items, dict.fromkeys(order_split.sizes, 0) | counts),
        order_split,
    )
