"""The warehouse catalog: Spark schemas of versioned Parquet tables and views."""

from __future__ import annotations

import hashlib
import re
import threading
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from quaymart.sources import storage

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
ORDERS_RAW = "orders_raw"

_DEFINITION_FILE = "_definition.json"
_COMMITTED = "_COMMITTED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each partition value, as a string, to its folder.
Partitions = dict[str | None, str]


class MissingObjectError(LookupError):
    """Raised when a table or view does not exist in the warehouse."""


@dataclass(frozen=True)
class StagedTable:
    """A fully written table version that is not visible to readers until it is committed."""

    layer: str
    name: str
    folder: str
    rows: DataFrame


class Warehouse:
    """The bronze, silver and gold schemas under one root location.

    Replacing an object writes a new version to `<location>/<layer>/<name>/<version>` and then adds
    a commit marker. This is atomic: an interrupted job leaves either the old or the new contents,
    and a job can read the table it is replacing. The catalog points to the latest committed version,
    which also lets a session without a metastore read objects built by earlier sessions. A version
    can reference partitions of earlier versions in place. `superseded_folders` lists the paths that
    are no longer needed. Each object supports only one writer at a time.

    The schemas are named `<prefix>bronze` and so on. The default prefix is derived from the
    location, so that multiple warehouses can share a session.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str | None = None):
        self.spark = spark
        self.location = storage.qualify_path(spark, str(location))
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.prefix = f"wh{digest}_" if prefix is None else prefix
        self._registered: dict[tuple[str, str], str] = {}
        self._definitions: dict[str, dict] = {}
        self._schemas: set[str] = set()
        self._written: dict[tuple[str, str], list[str]] = defaultdict(list)
        self._catalog_lock = threading.RLock()

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> Warehouse:
        """Create a new, empty warehouse in shared storage."""
        return cls(spark, storage.run_folder(spark, "warehouse"))

    @property
    def reports(self) -> str:
        """The output folder for job reports on this warehouse."""
        return f"{self.location}/reports"

    def sql_name(self, layer: str, name: str) -> str:
        return f"`{self.prefix}{layer}`.`{name}`"

    def create_schemas(self, layers: Sequence[str] = LAYERS) -> None:
        with self._catalog_lock:
            for layer in set(layers) - self._schemas:
                folder = _sql_literal(f"{self.location}/{layer}")
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS `{self.prefix}{layer}` LOCATION {folder}"
                )
                self._schemas.add(layer)

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._committed(layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a table or view."""
        return self._rows(layer, name, self._current(layer, name))

    def partition_column(self, layer: str, name: str) -> str | None:
        """Return the partition column, or None if the table is unpartitioned or doesn't exist."""
        versions = self._committed(layer, name)
        return self._definition(versions[-1]).get("partition_by") if versions else None

    def partitions(self, layer: str, name: str) -> Partitions:
        """Return the current partitions. A partition rewritten by a new version gets a new folder."""
        folder = self._current(layer, name)
        discovered = {
            unquote(path.rpartition("=")[2]): path
            for path in storage.glob_paths(self.spark, folder, "*=*")
        }
        version_partitions = {
            None if value == _NULL_PARTITION else value: path
            for value, path in discovered.items()
        }
        return dict(self._definition(folder).get("kept", ())) | version_partitions

    def note(self, layer: str, name: str) -> Any:
        """Return the current version's custom metadata, or None if it has none or the table doesn't exist."""
        versions = self._committed(layer, name)
        return self._definition(versions[-1]).get("note") if versions else None

    def objects(self) -> list[tuple[str, str, str]]:
        """List every warehouse object as (layer, name, 'table' or 'view')."""
        entries = []
        for layer in LAYERS:
            current_folders = {
                folder.split("/")[-2]: folder for folder in self._committed(layer, "*")
            }
            for name, folder in current_folders.items():
                entries.append(
                    (
                        layer,
                        name,
                        "view" if "sql" in self._definition(folder) else "table",
                    )
                )
        return entries

    def superseded_folders(self) -> list[str]:
        """List old versions for a retention policy to delete, or only their replaced partitions if others are in use."""
        superseded = []
        for layer, name, _ in self.objects():
            current_folder = self._current(layer, name)
            in_use = set(self.partitions(layer, name).values())
            for folder in storage.glob_paths(
                self.spark, self.location, f"{layer}/{name}/v*"
            ):
                if folder < current_folder:
                    partition_paths = set(storage.glob_paths(self.spark, folder, "*=*"))
                    superseded += (
                        sorted(partition_paths - in_use)
                        if partition_paths & in_use
                        else [folder]
                    )
        return superseded

    def retain(self, layer: str, name: str, max_versions: int) -> None:
        """Delete unpartitioned versions committed by this instance, keeping the latest `max_versions` (at least one)."""
        written_folders = self._written[layer, name]
        while len(written_folders) > max(max_versions, 1):
            folder = written_folders.pop(0)
            storage.remove_own_folder(self.spark, folder)
            del self._definitions[folder]

    def stage(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        keeping: Partitions | None = None,
        note: Any = None,
    ) -> StagedTable:
        """Write the next version of a table so it can be validated before it is committed.

        The version contains `df` plus the partitions in `keeping`, which are referenced rather than
        copied. `note` is any JSON-serializable metadata.
        """
        folder = self._next_version(layer, name)
        schema = df.schema.toNullable()
        df.write.parquet(folder, partitionBy=partition_by)
        retained_partitions = list((keeping or {}).items())
        self._define(
            folder,
            schema=schema.jsonValue(),
            partition_by=partition_by,
            kept=retained_partitions,
            note=note,
        )
        return StagedTable(
            layer, name, folder, self.spark.read.schema(schema).parquet(folder)
        )

    def commit(self, staged: StagedTable) -> DataFrame:
        self._commit(staged.layer, staged.name, staged.folder)
        if not self._definition(staged.folder)["partition_by"]:
            self._written[staged.layer, staged.name].append(staged.folder)
        return self._rows(staged.layer, staged.name, staged.folder)

    def replace_table(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the committed table."""
        return self.commit(self.stage(layer, name, df, partition_by))

    def link_table(self, layer: str, name: str, path: str) -> None:
        """Register existing Parquet files as the table's contents. The files are never copied or modified."""
        folder = self._next_version(layer, name)
        path = storage.qualify_path(self.spark, path)
        self._define(
            folder, schema=self.spark.read.parquet(path).schema.jsonValue(), path=path
        )
        self._commit(layer, name, folder)

    def replace_view(
        self, layer: str, name: str, sql: str, source_layers: Mapping[str, str]
    ) -> None:
        """Create or replace a view. `sql` references each source as `{object}`; `source_layers` maps it to its layer."""
        folder = self._next_version(layer, name)
        self._define(folder, sql=sql, reads=source_layers)
        self._register(layer, name, folder)
        self._commit(layer, name, folder)

    def write_partition(
        self, layer: str, name: str, partition_value: int, df: DataFrame
    ) -> None:
        """Add or overwrite one integer-valued partition in place, without scanning the others."""
        folder = self._current(layer, name)
        sql_name = self.sql_name(layer, name)
        definition = self._definition(folder)
        if not (partition_by := definition.get("partition_by")):
            raise ValueError(f"{layer}.{name} has no partitions")
        self._register(layer, name, folder)
        data_columns = [
            field
            for field in StructType.fromJson(definition["schema"]).names
            if field != partition_by
        ]
        df.select(*data_columns).write.parquet(
            f"{folder}/{partition_by}={partition_value:d}", mode="overwrite"
        )
        self.spark.sql(
            f"ALTER TABLE {sql_name} ADD IF NOT EXISTS PARTITION ({partition_by} = {partition_value:d})"
        )
        self.spark.catalog.refreshTable(sql_name)

    def _committed(self, layer: str, name: str) -> list[str]:
        markers = storage.glob_paths(
            self.spark, self.location, f"{layer}/{name}/v*/{_COMMITTED}"
        )
        return [marker.removesuffix(f"/{_COMMITTED}") for marker in markers]

    def _next_version(self, layer: str, name: str) -> str:
        versions = storage.glob_paths(self.spark, self.location, f"{layer}/{name}/v*")
        version_number = int(versions[-1].rsplit("/v", 1)[1]) + 1 if versions else 1
        return f"{self.location}/{layer}/{name}/v{version_number:09d}"

    def _current(self, layer: str, name: str) -> str:
        versions = self._committed(layer, name)
        if not versions:
            raise MissingObjectError(
                f"{layer}.{name} does not exist in {self.location}"
            )
        return versions[-1]

    def _define(self, folder: str, **definition) -> None:
        storage.write_json(self.spark, f"{folder}/{_DEFINITION_FILE}", definition)
        self._definitions[folder] = definition

    def _definition(self, folder: str) -> dict:
        if folder not in self._definitions:
            self._definitions[folder] = storage.read_json(
                self.spark, f"{folder}/{_DEFINITION_FILE}"
            )
        return self._definitions[folder]

    def _commit(self, layer: str, name: str, folder: str) -> None:
        storage.write_bytes(self.spark, f"{folder}/{_COMMITTED}", b"")
        self._register(layer, name, folder)

    def _rows(self, layer: str, name: str, folder: str) -> DataFrame:
        self._register(layer, name, folder)
        df = self.spark.table(self.sql_name(layer, name))
        definition = self._definition(folder)
        if definition.get("partition_by"):
            return df.to(StructType.fromJson(definition["schema"]))
        return df

    def _register(self, layer: str, name: str, folder: str) -> None:
        """Register a version in the Spark catalog. The entry's comment records which version it points to."""
        definition = self._definition(folder)
        for source, source_layer in definition.get("reads", {}).items():
            self._register(source_layer, source, self._current(source_layer, source))
        with self._catalog_lock:
            if self._registered.get((layer, name)) != folder:
                self.create_schemas([layer])
                self._point_at(self.sql_name(layer, name), folder, definition)
                self._registered[layer, name] = folder

    def _point_at(self, sql_name: str, folder: str, definition: dict) -> None:
        """Create or update the catalog entry for a version.

        An unpartitioned table with an unchanged schema is altered in place, so it stays available to readers.
        """
        catalog = self.spark.catalog
        if catalog.tableExists(sql_name):
            entry = catalog.getTable(sql_name)
            if entry.description == folder:
                return
            if entry.tableType == "MANAGED" or not re.search(
                r"/v\d{9}$", entry.description or ""
            ):
                raise RuntimeError(
                    f"{sql_name} is not an object of this warehouse; use another prefix"
                )
            if self._has_same_columns(entry, definition):
                self.spark.sql(
                    f"ALTER TABLE {sql_name} SET LOCATION {_sql_literal(definition.get('path', folder))}"
                )
                self.spark.sql(f"COMMENT ON TABLE {sql_name} IS {_sql_literal(folder)}")
                return
            # The tables are external, so dropping one doesn't delete its data files.
            self.spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {sql_name}"
            )
        create = self._create_view if "sql" in definition else self._create_table
        create(sql_name, folder, definition)

    def _has_same_columns(self, entry: Table, new: dict) -> bool:
        if "sql" in new or not storage.exists(
            self.spark, f"{entry.description}/{_DEFINITION_FILE}"
        ):
            return False
        old = self._definition(entry.description)
        return old.get("schema") == new["schema"] and not (
            old.get("partition_by") or new.get("partition_by")
        )

    def _create_view(self, sql_name: str, folder: str, definition: dict) -> None:
        sources = {
            name: self.sql_name(layer, name)
            for name, layer in definition["reads"].items()
        }
        self.spark.sql(
            f"CREATE VIEW {sql_name} COMMENT {_sql_literal(folder)} AS {definition['sql'].format(**sources)}"
        )

    def _create_table(self, sql_name: str, folder: str, definition: dict) -> None:
        schema = StructType.fromJson(definition["schema"])
        partition_by = definition.get("partition_by")
        if partition_by is None:
            path = definition.get("path", folder)
            self.spark.catalog.createTable(
                sql_name, path, "parquet", schema, description=folder
            )
            return
        self.spark.sql(f"""
            CREATE TABLE {sql_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({partition_by})
            LOCATION {_sql_literal(folder)} COMMENT {_sql_literal(folder)}""")
        self.spark.catalog.recoverPartitions(sql_name)
        if retained := definition.get("kept"):
            specs = (
                f"PARTITION ({partition_by} = {_sql_literal(value)}) LOCATION {_sql_literal(path)}"
                for value, path in retained
            )
            self.spark.sql(f"ALTER TABLE {sql_name} ADD {' '.join(specs)}")


def _sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
