"""Helpers for building small test inputs. All values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quaymart.duckdb_sql import build_statement
from quaymart.sources.schemas import ORDER_COLUMNS, TABLE_SCHEMAS
from quaymart.sources.tables import create_local_dataframe

_VALID_ORDER = dict.fromkeys(ORDER_COLUMNS) | {
    "order_id": 1,
    "order_customer_id": 10,
    "product_card_id": 100,
    "order_date_dateorders": "3/7/2022 9:05",
    "shipping_date_dateorders": "3/10/2022 9:05",
    "market": "Europe",
    "order_city": "Åsbyn",
    "shipping_mode": "Second Class",
    "delivery_status": "Late delivery",
    "order_status": "COMPLETE",
    "late_delivery_risk": 1,
    "days_for_shipping_real": 3,
    "days_for_shipment_scheduled": 2,
    "order_item_quantity": 1,
    "sales_per_customer": 20.0,
    "order_profit_per_order": 5.0,
    "customer_id": 10,
    "customer_segment": "Consumer",
    "product_name": 'Tent, 2" poles',
}

# Non-nullable key columns of each table.
_KEYS = {
    "orders_raw": ["order_item_id"],
    "order_updates": ["update_id", "changed_at", "order_item_id"],
    "new_orders": ["order_item_id"],
    "risk_scores": ["order_item_id", "candidate_id", "dataset"],
    "chat_replies": ["reply_id", "replied_at"],
}


def order(item_id: int | None, **overrides) -> dict:
    """Build a bronze order row from valid defaults and the given overrides."""
    return _VALID_ORDER | {"order_item_id": item_id} | overrides


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_local_dataframe(
        spark,
        [[row[name] for name in ORDER_COLUMNS] for row in rows],
        TABLE_SCHEMAS["orders_raw"],
    )


def create_updates_df(spark: SparkSession, *rows: tuple[int, int, dict]) -> DataFrame:
    """Create an order updates DataFrame from (update_id, change time in epoch seconds, order row) tuples."""
    records = [
        [update_id, epoch_seconds * 1_000_000, *row.values()]
        for update_id, epoch_seconds, row in rows
    ]
    return create_local_dataframe(spark, records, TABLE_SCHEMAS["order_updates"])


def build_csv_extract(
    *rows: dict, columns=tuple(ORDER_COLUMNS), line_end: str = "\n"
) -> bytes:
    """Serialize order rows in the source system's CSV format."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(name.replace("_", " ").title() for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue().encode("latin-1")


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables in random row order, injecting nulls, duplicates and skew into those listed in `_KEYS`.

    The skew comes from repeating one row until it makes up a third of its table.
    """
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in _KEYS:
            for row in rows:
                rng = random.Random(repr([row[key] for key in _KEYS[name]]))
                row.update(
                    {
                        column: None
                        for column in row
                        if column not in _KEYS[name] and rng.random() < 0.04
                    }
                )
            rows += rows[::7] + [rows[3]] * (len(rows) // 2)
        random.Random(1).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def run_reference_sql(
    data_dir: str, query_name: str, bronze: str = "orders_raw"
) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(build_statement(query_name, bronze)).to_arrow_table()


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def inject_failure(monkeypatch, target, method_name: str, at_call: int = 1):
    """Patch a method to raise `SimulatedCrash` on call number `at_call`; all other calls run normally."""
    original, calls = getattr(target, method_name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(1)
        if len(calls) == at_call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(target, method_name, fail_on_nth_call)
        yield
