"""A directory of Parquet tables with atomic multi-table transactions.

A transaction writes new directories alongside the existing ones, then commits a versioned manifest
listing the directories of every table. Readers use the latest manifest, so a failed run leaves the
previous version readable and partial writes are never visible. Nothing is overwritten or deleted;
directories that no active manifest references can be left to the storage retention policy. A store
supports one writer at a time. The cost of a transaction does not grow with the commit history.

The manifest also records the current version of each export. Exports are finalized after the
commit by the writer or, if the writer crashed, by the next process that opens the store.
"""

import copy
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom.operators.columns import quoted, union_all
from ledgerloom.session import run_concurrently
from ledgerloom.sources.exports import Export
from ledgerloom.sources.shared_path import SharedPath, escape_glob

# Tiered compaction: this many layers at one level are merged into one layer at the next level.
LAYERS_PER_MERGE = 8


@dataclass
class StoredTable:
    """Manifest entry for a table. Each transaction adds one layer of rows, keys or both."""

    schema: dict
    partition_by: str | None = None
    sort_by: list[str] = field(default_factory=list)
    parquet_options: dict[str, str] = field(default_factory=dict)
    layers: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    # Equality deletes by folder: layers whose keys mask matching rows in all earlier layers.
    key_layers: dict[str, list[str]] = field(default_factory=dict)
    # Compaction level of each layer. Uncompacted layers have no entry.
    levels: dict[str, int] = field(default_factory=dict)

    def all_layers(self) -> list[str]:
        """Return all data and delete-key layers, oldest first."""
        return sorted(set(self.layers).union(*self.key_layers.values()))

    def due_for_merging(self) -> list[str]:
        """Return the newest layers if enough share a level to compact, otherwise an empty list."""
        latest_layers = self.all_layers()[-LAYERS_PER_MERGE:]
        levels = [self.levels.get(layer, 0) for layer in latest_layers]
        return latest_layers if levels == levels[-1:] * LAYERS_PER_MERGE else []

    def part(self, layers: Sequence[str]) -> "StoredTable":
        """Return a copy of this entry restricted to the given layers."""
        key_layers = {
            folder: [x for x in layers if x in ids]
            for folder, ids in self.key_layers.items()
        }
        return replace(
            self,
            layers=[layer for layer in layers if layer in self.layers],
            key_layers={folder: ids for folder, ids in key_layers.items() if ids},
            levels={
                layer: level for layer, level in self.levels.items() if layer in layers
            },
        )


class Snapshot:
    """A store's tables, exports and `properties` at a single version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.version: int = manifest.get("version", 0)
        self.properties: dict = manifest.get("properties", {})
        self.exports: dict[str, str | None] = manifest.get("exports", {})
        self.export_versions: dict[str, str] = manifest.get("export_versions", {})
        self.tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def read(self, name: str, or_empty_like: DataFrame | None = None) -> DataFrame:
        """Read a table at this version.

        If the table does not exist, return an empty DataFrame with the schema of `or_empty_like`,
        or raise `LookupError` if that argument is omitted.
        """
        if name not in self.tables:
            if or_empty_like is None:
                raise LookupError(f"No table {name!r} in {self.root}")
            return self.spark.createDataFrame([], or_empty_like.schema).limit(0)
        return self._visible_rows(name, self.tables[name])

    def export_folder(self, name: str) -> str:
        """Return the directory containing the latest committed version of an export."""
        if name not in self.exports:
            raise LookupError(f"No export {name!r} in {self.root}")
        return self.exports[name] or f"{self.root}/{name}"

    def finish_exports(self) -> None:
        """Finalize any pending exports of this committed version."""
        for name in self.export_versions:
            self._export(name).finish()

    def _export(self, name: str) -> Export:
        return Export(self.spark, self.export_folder(name), self.export_versions[name])

    def _visible_rows(self, name: str, table: StoredTable) -> DataFrame:
        rows = self._read_layers(name, table, table.layers)
        if table.key_layers:
            key_conditions = [
                col(f"rows.{key}").eqNullSafe(col(f"by.{key}")) for key in table.keys
            ]
            is_older = col("rows._layer") < col("by._layer")
            delete_keys_df = self._hidden_keys(table).alias("by")
            rows = rows.alias("rows").join(
                delete_keys_df, [*key_conditions, is_older], "left_anti"
            )
        return rows.drop("_layer")

    def _hidden_keys(self, table: StoredTable) -> DataFrame:
        return union_all(
            self._read_layers(folder, table, layers).select(*table.keys, "_layer")
            for folder, layers in table.key_layers.items()
        )

    def _read_layers(
        self, folder: str, table: StoredTable, layers: list[str]
    ) -> DataFrame:
        base_path = f"{self.root}/{folder}"
        schema = StructType.fromJson(table.schema).add("_layer", "string")
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{escape_glob(base_path)}/_layer={layer}" for layer in layers)
        )


class StoreTransaction(Snapshot):
    """The uncommitted next version of a store, with read-your-writes semantics."""

    def __init__(self, base_snapshot: Snapshot):
        super().__init__(
            base_snapshot.spark,
            base_snapshot.root,
            copy.deepcopy(_build_manifest(base_snapshot)),
        )
        self.before = base_snapshot
        self.version += 1
        self._layer = f"v{self.version:010d}-{uuid.uuid4().hex[:12]}"

    def start_layer(self) -> None:
        """Start a new layer, ordering subsequent writes as if they were in the next transaction."""
        self._layer += "x"

    def append(self, name: str, rows: DataFrame, **layout) -> None:
        """Append rows to a table. The first write creates it and sets its schema and layout.

        Supported layout options are `partition_by`, `sort_by` and `parquet_options`.
        """
        new_table = StoredTable(rows.schema.jsonValue(), **layout)
        table = self.tables.setdefault(name, new_table)
        rows = rows.select(
            *(quoted(column["name"]) for column in table.schema["fields"])
        )
        partition_columns = [table.partition_by] if table.partition_by else []
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        writer = rows.write.options(**table.parquet_options).partitionBy(
            partition_columns
        )
        writer.parquet(f"{self.root}/{name}/_layer={self._layer}")
        table.layers.append(self._layer)

    def replace(self, name: str, rows: DataFrame, **layout) -> DataFrame:
        """Replace a table's contents with `rows` and return the table read back from storage."""
        self.drop(name)
        self.append(name, rows, **layout)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables, running their Spark jobs concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key without rewriting existing data files."""
        self.append(name, rows)
        if name in self.before.tables:
            self._hide_keys(name, name, keys)

    def remove(self, name: str, keys_df: DataFrame) -> None:
        """Delete rows that match `keys_df` and were written before this transaction."""
        if name in self.before.tables:
            folder = f"{name}.removed"
            keys_df.write.parquet(f"{self.root}/{folder}/_layer={self._layer}")
            self._hide_keys(name, folder, keys_df.columns)

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self.tables.pop(name, None)

    def added(self, name: str) -> DataFrame:
        """Read back the rows written to a table in this transaction's current layer."""
        return self._read_layers(name, self.tables[name], [self._layer]).drop("_layer")

    def compact(self, name: str, latest_layers: Sequence[str] = ()) -> None:
        """Compact `latest_layers` (all layers by default) into one layer to reduce read cost."""
        table = self.tables[name]
        layers = list(latest_layers) or table.all_layers()
        to_compact = table.part(layers)
        older_layers = table.all_layers()[: -len(layers)]
        rows = self._visible_rows(name, to_compact)
        self.tables[name] = table.part(older_layers)
        self.append(name, rows.hint("rebalance", *filter(None, [table.partition_by])))
        if older_layers and to_compact.key_layers:
            self.remove(name, self._hidden_keys(to_compact).drop("_layer").distinct())
        self.tables[name].levels[self._layer] = (
            max(to_compact.levels.values(), default=0) + 1
        )

    def new_export_folder(self, name: str, location: str | None = None) -> str:
        """Return a new staging directory for an export in another file format.

        On commit, its contents replace the export at `location`, which defaults to the store's
        `name` subdirectory.
        """
        self.exports[name] = location and SharedPath(self.spark, location).absolute()
        self.export_versions[name] = self._layer
        return self._export(name).draft

    def publish(self) -> None:
        """Commit this version, failing if another writer has already committed it."""
        for name, _ in (
            self.export_versions.items() - self.before.export_versions.items()
        ):
            self._export(name).seal()
        staged_manifest = SharedPath(
            self.spark, f"{self.root}/_drafts/{self._layer}.json"
        )
        staged_manifest.write_text(
            json.dumps(_build_manifest(self), ensure_ascii=False, indent=1)
        )
        # Use one directory level per three digits to keep directory listings small.
        version_path = f"{self.version:011,d}".replace(",", "/")
        staged_manifest.move_to(
            SharedPath(self.spark, f"{self.root}/_manifests/v{version_path}.json")
        )
        self.finish_exports()

    def _hide_keys(self, name: str, folder: str, keys: Sequence[str]) -> None:
        table = self.tables[name]
        if table.keys and table.keys != list(keys):
            raise ValueError(
                f"Table {name!r} is keyed by {table.keys}, not by {list(keys)}"
            )
        table.keys = list(keys)
        table.key_layers.setdefault(folder, []).append(self._layer)


class Store:
    """Versioned tables under one root directory, which the first transaction creates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, with tables and exports in a consistent state."""
        manifest_path = self._latest_manifest(f"{self.root}/_manifests")
        manifest_json = (
            SharedPath(self.spark, manifest_path).read_text() if manifest_path else "{}"
        )
        snapshot = Snapshot(self.spark, self.root, json.loads(manifest_json))
        snapshot.finish_exports()
        return snapshot

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[StoreTransaction]:
        """Open a transaction and commit it atomically if the block succeeds.

        After the commit, compact any table that has accumulated enough layers. After n commits,
        a table has O(log n) layers and each row has been rewritten O(log n) times.
        """
        txn = StoreTransaction(self.snapshot())
        yield txn
        txn.publish()
        for name, table in txn.tables.items():
            while latest_layers := table.due_for_merging():
                compaction_txn = StoreTransaction(self.snapshot())
                compaction_txn.compact(name, latest_layers)
                compaction_txn.publish()
                table = compaction_txn.tables[name]

    def _latest_manifest(self, path: str) -> str | None:
        if path.endswith(".json"):
            return path
        # The newest directory can be empty if a job stopped just before committing.
        names = SharedPath(self.spark, path).children_descending()
        return next(
            filter(None, (self._latest_manifest(f"{path}/{name}") for name in names)),
            None,
        )


def _build_manifest(snapshot: Snapshot) -> dict:
    return {
        "version": snapshot.version,
        "properties": snapshot.properties,
        "exports": snapshot.exports,
        "export_versions": snapshot.export_versions,
        "tables": {name: asdict(table) for name, table in snapshot.tables.items()},
    }
