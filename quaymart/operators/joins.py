"""Dimension lookups that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, first, struct, when

from quaymart.operators.sizing import is_broadcastable, materialize, ensure_size_stats

# Number of most frequent keys treated as hot keys. Any other key accounts for less than 0.01% of the rows.
BUSY_KEYS = 10_000


def aggregate_per_key(rows: DataFrame, key: str, /, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, allowing skew join optimization when the result is joined back.

    Spark splits skewed join partitions only if both sides come directly from a shuffle, and an
    aggregate on the join key needs no further shuffle. Deriving the key with `first` forces one.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(col(key).alias("_group"))
        .agg(first(key).alias(key), *agg_exprs)
        .drop("_group")
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    spread_by: str = "order_item_id",
) -> DataFrame:
    """Left join `facts` to `dimension`, which must have one row per key.

    A null single-column key matches nothing; composite keys use null-safe equality. A dimension
    whose measured size is small enough is broadcast. Otherwise, its rows for the `BUSY_KEYS` most
    frequent keys are materialized once and broadcast. A shuffle join, salted as in `lookup_sql`,
    follows only if the facts reach that many distinct keys. The plan references `facts` only once.
    """
    if not isinstance(key, str):
        composite_key = struct(*key)
        dimension = dimension.withColumn("_key", composite_key).drop(*key)
        return lookup(
            facts.withColumn("_key", composite_key), dimension, "_key", spread_by
        ).drop("_key")
    dimension = ensure_size_stats(dimension)
    attributes = [name for name in dimension.columns if name != key]
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, "left").select(
            *facts.columns, *attributes
        )

    dimension_rows = dimension.select(key, struct(*attributes).alias("_row"))
    hot_keys = (
        facts.groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(BUSY_KEYS)
        .select(key)
    )
    hot_rows = materialize(
        hot_keys.join(
            dimension_rows.join(broadcast(hot_keys), key, "semi"), key, "left"
        )
    )
    broadcast_joined = facts.join(
        broadcast(hot_rows.selectExpr(key, "_row AS _busy_row", "true AS _is_busy")),
        key,
        "left",
    )
    if hot_rows.count() < BUSY_KEYS:
        return broadcast_joined.select(*facts.columns, "_busy_row.*")
    salted = broadcast_joined.withColumn(
        "_salt", when(col("_is_busy"), F.hash(spread_by)).otherwise(F.hash(key))
    )
    joined = salted.join(
        dimension_rows.withColumn("_salt", F.hash(key)), [key, "_salt"], "left"
    )
    return joined.withColumn("_row", coalesce("_busy_row", "_row")).select(
        *facts.columns, "_row.*"
    )


def lookup_sql(
    facts: str,
    dimension: str,
    fact_key: str,
    dimension_key: str,
    attributes: Sequence[str],
    spread_by: str,
) -> str:
    """Build SQL that left joins a dimension of any size, for persistent views, which can't run size checks.

    The dimension rows for the `BUSY_KEYS` most frequent keys are broadcast. Facts with a hot or null
    key need no match from the shuffle join that handles the remaining keys, so they are salted with
    `spread_by` to distribute them across its tasks. (If the salt is also constant, as with many
    duplicates of one row, adaptive query execution splits the skewed partition.)
    """
    select_list = ", ".join(
        f"coalesce(f._busy_row.{name}, d.{name}) AS {name}" for name in attributes
    )
    return f"""
        WITH busy_keys AS (
            SELECT {fact_key} AS _busy_key FROM {facts}
            GROUP BY {fact_key} ORDER BY count(*) DESC, _busy_key LIMIT {BUSY_KEYS}
        ), busy_rows AS (
            SELECT /*+ BROADCAST(k) */ d.{dimension_key} AS _row_key,
                   struct({", ".join(attributes)}) AS _busy_row
            FROM {dimension} d SEMI JOIN busy_keys k ON d.{dimension_key} = k._busy_key
        ), salted AS (
            SELECT /*+ BROADCAST(k, r) */ f.*, r._busy_row,
                   if(f.{fact_key} IS NULL OR k._busy_key IS NOT NULL,
                      hash(f.{spread_by}), hash(f.{fact_key})) AS _salt
            FROM {facts} f
            LEFT JOIN busy_keys k ON f.{fact_key} = k._busy_key
            LEFT JOIN busy_rows r ON f.{fact_key} = r._row_key
        )
        SELECT f.* EXCEPT (_busy_row, _salt), {select_list}
        FROM salted f
        LEFT JOIN {dimension} d
          ON f.{fact_key} = d.{dimension_key} AND f._salt = hash(d.{dimension_key})"""
