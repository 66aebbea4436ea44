"""Shared utilities for multi-step Spark operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quaymart.operators.sizing import (
    Materializer,
    is_broadcastable,
    materialize,
    temporary_materializer,
)
from quaymart.session import session_setting, ship_package

# The Bloom filter uses one 64-bit cell per four keys, up to this limit.
_MAX_FILTER_CELLS = 2**20


@contextmanager
def checkpoint_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to shared storage, where it is kept until the context exits.

    A checkpoint survives executor loss and no longer needs its shuffle files, so eager shuffle cleanup is
    enabled. An operator's peak disk usage is then that of its largest step rather than the sum of all steps.
    Texts are sent to Python in small Arrow batches, which bounds each task's off-heap memory.
    """
    ship_package(spark)
    with (
        session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"),
        temporary_materializer(spark) as checkpoint,
    ):
        yield checkpoint


def text_key(text: Column) -> Column:
    """Return a 64-bit hash of the text, treating null as an empty string."""
    return xxhash64(coalesce(text, lit("")))


def columns_of(df: DataFrame, **overrides: Column) -> list[Column]:
    """Return the columns of `df`, bound to it to avoid ambiguous references after a join.

    Each column in `overrides` replaces the column of the same name, or is appended if there is none.
    """
    remaining = dict(overrides)
    columns = [
        remaining.pop(name.lower(), df[f"`{name.replace('`', '``')}`"]).alias(name)
        for name in df.columns
    ]
    return [*columns, *(column.alias(name) for name, column in remaining.items())]


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer `key` may be in `keys_df` and rows whose key definitely isn't.

    `keys_df` is a materialized single-column DataFrame. The split uses a broadcast Bloom filter of
    bounded size. Only the possible matches need a join, so most texts are never shuffled.
    """
    n_cells = min(_MAX_FILTER_CELLS, keys_df.count() // 4 + 1)

    def get_cell_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value.cast("long"))
        one = lit(1).cast("long")
        bit_positions = (
            shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52, 58)
        )
        mask = reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", one, position) for position in bit_positions),
        )
        return pmod(hashed, lit(n_cells)), mask

    cell, mask = get_cell_and_mask(keys_df[0])
    bloom = broadcast(
        materialize(keys_df.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits")))
    )
    cell, mask = get_cell_and_mask(key)
    might_contain = (cell == bloom["cell"]) & (bloom["bits"].bitwiseAND(mask) == mask)
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `key` is not in `keys_df`.

    Only the possible matches from `split_by_bloom_filter` are shuffled, and none if the keys can be broadcast.
    """
    candidates, unmatched = (
        (df, df.limit(0))
        if is_broadcastable(keys_df)
        else split_by_bloom_filter(df, key, keys_df)
    )
    return candidates.join(keys_df, key == keys_df[0], "left_anti").union(unmatched)
