"""Test that streaming jobs match batch results across micro-batches, late duplicates and a mid-batch failure."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quaymart.sources.catalog import BRONZE, GOLD, Warehouse
from quaymart.sources.tables import read_table, stream_files
from quaymart.streaming import jobs, queries
from tests.comparison import assert_same_rows
from tests.samples import run_reference_sql, inject_failure


@pytest.fixture
def run_with_a_stop(spark, untidy_dir, tmp_path, monkeypatch):
    def run(
        table_name: str, start_query, failing_method: str, fail_at_call: int
    ) -> None:
        source_table = pq.read_table(f"{untidy_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        chunks = [
            pa.Table.from_batches([batch])
            for batch in source_table.to_batches(source_table.num_rows // 3 + 1)
        ]
        for index, chunk in enumerate(chunks[:2]):
            pq.write_table(chunk, input_dir / f"{index}.parquet")
        with inject_failure(
            monkeypatch, Warehouse, failing_method, fail_at_call
        ), pytest.raises(StreamingQueryException):
            start_query(
                stream_files(spark, str(input_dir), table_name, files_per_batch=1)
            ).awaitTermination()
        pq.write_table(chunks[2], input_dir / "2.parquet")
        start_query(
            stream_files(spark, str(input_dir), table_name, files_per_batch=1)
        ).awaitTermination()

    return run


def test_validated_load_matches_batch_after_restart(
    spark, warehouse, untidy_dir, run_with_a_stop
):
    run_with_a_stop(
        "order_updates",
        lambda stream_df: jobs.load_validated(stream_df, warehouse),
        "write_partition",
        4,
    )
    assert_same_rows(
        queries.delivery_destinations(warehouse),
        run_reference_sql(untidy_dir, "delivery_destinations"),
    )
    accepted_df = warehouse.table(BRONZE, jobs.ACCEPTED_TABLE).drop("batch_id")
    assert accepted_df.exceptAll(
        read_table(spark, untidy_dir, "order_updates")
    ).isEmpty()


def test_market_month_kpis_match_batch_after_restart(
    warehouse, untidy_dir, run_with_a_stop
):
    run_with_a_stop(
        "orders_raw",
        lambda stream_df: jobs.track_market_month_kpis(stream_df, warehouse),
        "commit",
        2,
    )
    assert_same_rows(
        warehouse.table(GOLD, jobs.MARKET_MONTH_KPIS_TABLE),
        run_reference_sql(untidy_dir, "market_month_kpis"),
    )


def test_alerts_match_batch_after_restart(
    spark, warehouse, untidy_dir, run_with_a_stop
):
    models_df = read_table(spark, untidy_dir, "saved_models")
    run_with_a_stop(
        "new_orders",
        lambda stream_df: jobs.raise_alerts(stream_df, models_df, warehouse),
        "write_partition",
        2,
    )
    assert_same_rows(
        warehouse.table(GOLD, jobs.ALERTS_TABLE).drop("batch_id"),
        run_reference_sql(untidy_dir, "late_risk_alerts"),
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    batch_df = spark.range(200_000, numPartitions=2).selectExpr(
        "if(id % 100 = 0, nullif(id, 500), 7) AS key"
    )
    deduplicated_df = jobs.deduplicate_within_batches(batch_df, "key")
    assert (
        "Exchange"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert deduplicated_df.filter("key = 7").count() <= 20
    assert_same_rows(deduplicated_df.distinct(), batch_df.distinct())
