"""Exactly-once streaming sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quaymart.sources.catalog import Warehouse
from quaymart.sources.tables import create_local_dataframe

BatchWriter = Callable[[DataFrame, int], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def make_batch_appender(
    warehouse: Warehouse, layer: str, name: str, schema: StructType
) -> BatchWriter:
    """Return an idempotent writer that appends each batch as its own partition, overwritten on replay."""
    if not warehouse.exists(layer, name):
        empty_df = create_local_dataframe(warehouse.spark, [], schema).withColumn(
            "batch_id", lit(0).cast("bigint")
        )
        warehouse.replace_table(layer, name, empty_df, "batch_id")
    return lambda batch_df, batch_id: warehouse.write_partition(
        layer, name, batch_id, batch_df
    )


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the warehouse, leaving the session config unchanged."""
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/checkpoints/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)
