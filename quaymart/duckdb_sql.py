"""Reference implementations of the queries in DuckDB SQL.

Each package keeps its reference statements in its `sql` directory. They are written for clarity,
independently of the Spark code, and the tests compare the two. A statement may reference the input
tables and any other statement by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_statement(name: str, bronze_table: str = "orders_raw") -> str:
    """Build the named statement with its dependencies as CTEs. Warehouse models read from `bronze_table`."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            f"SELECT * FROM {bronze_table}\n"
            if cte_name == "bronze"
            else _SQL_FILES[cte_name].read_text("utf-8")
        )
        for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if (source in _SQL_FILES or source == "bronze") and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
