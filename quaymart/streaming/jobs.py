"""Streaming jobs. Each stores its checkpoint in its target warehouse.

A job restarted with the same warehouse resumes from its checkpoint. With a `trigger_interval`, such
as '1 minute', it keeps running; otherwise it processes the available data and stops.

No watermarks are used, because duplicates and late rows must be handled however late they arrive.
State grows with the number of ids, so it is kept on disk in RocksDB unless the session configures
another state store.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.streaming import StreamingQuery

from quaymart.ml.features import add_engineered_features
from quaymart.ml.model import with_models
from quaymart.ml.scoring import score
from quaymart.quality.load_rules import failed_columns
from quaymart.session import ship_package
from quaymart.sources.catalog import BRONZE, GOLD, Warehouse
from quaymart.streaming.sinks import make_batch_appender, start
from quaymart.warehouse import marts, star

ACCEPTED_TABLE = "order_deliveries"
QUARANTINE_TABLE = "quarantined_deliveries"
MARKET_MONTH_KPIS_TABLE = "market_month_kpis"
ALERTS_TABLE = "late_risk_alerts"


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, before any shuffle.

    Spark's streaming deduplication has no map-side combine, so every row of a hot key would go to one task.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), pa.array(range(len(keys)), pa.int32()))

    return df.filter(is_first_occurrence.asNondeterministic()(key))


def _deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    return deduplicate_within_batches(df, key).dropDuplicates([key])


def load_validated(
    updates: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and validate order updates, appending valid rows to bronze and quarantining the rest."""
    validated_df = _deduplicate_stream(updates, "update_id").withColumn(
        "failed_columns", failed_columns()
    )
    append_accepted = make_batch_appender(
        warehouse, BRONZE, ACCEPTED_TABLE, updates.schema
    )
    append_quarantined = make_batch_appender(
        warehouse, BRONZE, QUARANTINE_TABLE, validated_df.schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_accepted(batch_df.filter("failed_columns = ''"), batch_id)
            append_quarantined(batch_df.filter("failed_columns != ''"), batch_id)
        finally:
            batch_df.unpersist()

    return start(validated_df, route_batch, warehouse, ACCEPTED_TABLE, trigger_interval)


def track_market_month_kpis(
    orders: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    versions_to_retain: int = 10,
) -> StreamingQuery:
    """Maintain a table of sales and delivery risk KPIs by month and market.

    Each batch commits a new version. A run keeps its latest `versions_to_retain` versions for in-flight readers.
    """
    kpis = marts.summarise(
        star.items_from_bronze(orders, ["market"]),
        marts.MONTH,
        "market",
        total_order_items=marts.ITEM_COUNT,
        late_order_items=marts.LATE_ITEM_COUNT,
        late_delivery_rate=marts.LATE_RATE,
        total_sales=marts.SALES,
        total_profit=marts.PROFIT,
    ).withColumn(
        "delivery_risk_level",
        marts.DELIVERY_RISK_BANDS.label(col("late_delivery_rate")),
    )

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_table(GOLD, MARKET_MONTH_KPIS_TABLE, snapshot_df)
        warehouse.retain(GOLD, MARKET_MONTH_KPIS_TABLE, versions_to_retain)

    return start(
        kpis,
        write_snapshot,
        warehouse,
        MARKET_MONTH_KPIS_TABLE,
        trigger_interval,
        output_mode="complete",
    )


def raise_alerts(
    items: DataFrame,
    models: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score items with the saved `models` and append one alert per item and model with a late prediction."""
    ship_package(warehouse.spark)
    passthrough_columns = ["order_item_id", "order_id", "shipping_mode"]

    def select_alerts(scored_df: DataFrame) -> DataFrame:
        return scored_df.filter("predicted_late = 1").select(
            "order_item_id", "model_id", *passthrough_columns[1:], "probability"
        )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().count()
            append_alerts(
                select_alerts(
                    with_models(
                        models,
                        lambda model_batch: score(
                            batch_df, model_batch, passthrough_columns
                        ),
                    )
                ),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    features_df = add_engineered_features(_deduplicate_stream(items, "order_item_id"))
    append_alerts = make_batch_appender(
        warehouse,
        GOLD,
        ALERTS_TABLE,
        select_alerts(score(features_df, [], passthrough_columns)).schema,
    )
    return start(features_df, write_alerts, warehouse, ALERTS_TABLE, trigger_interval)
