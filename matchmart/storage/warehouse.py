"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist, and its append can expose partial
writes. Here every write goes to a new directory and becomes visible only once a numbered JSON manifest lists it:

    <warehouse>/<schema>/<generation>/<table>/rows-<random>/...
    <warehouse>/<schema>/<generation>/<table>/versions/<number>.json

Writes never modify or delete a committed file, so concurrent readers are safe. A table supports one writer
at a time; on a version conflict, the later writer fails instead of overwriting the other's commit.
"""

import hashlib
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchmart.operators.keys import deduplicate_keys, semi_join, anti_join
from matchmart.session import configure_session
from matchmart.storage import key_ranges
from matchmart.storage.files import Folder, OwnFolder
from matchmart.storage.key_ranges import TablePart
from matchmart.storage.scratch import create_scratch_folder
from matchmart.storage.views import CatalogViews

# At this many unsorted parts, the next append compacts the smaller half, which bounds a table's list of paths.
MAX_APPENDS = 64

_DIGEST_PREFIX = "sha256-"


class TableNotFoundError(LookupError):
    """Raised when reading a table that has no committed version."""


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a stream's micro-batch for idempotent writes. A table skips batches it has already committed."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: Sequence[TablePart] = ()
    # Sort key columns of the sorted parts.
    key: Sequence[str] = ()
    last_batches: Mapping[str, int] = field(default_factory=dict)

    @property
    def sorted_parts(self) -> list[TablePart]:
        return sorted(
            (part for part in self.parts if part.is_sorted),
            key=lambda part: (part.least, part.greatest),
        )

    @property
    def loose_parts(self) -> list[TablePart]:
        return [part for part in self.parts if not part.is_sorted]

    def schema_for(self, df: DataFrame) -> StructType:
        """Return the merged schema: the table's columns, followed by any new columns in `df`."""
        new_columns = [
            column for column in df.schema if column.name not in self.schema.names
        ]
        return StructType([*self.schema, *new_columns]).toNullable()

    def includes(self, batch: MicroBatch | None) -> bool:
        return batch is not None and batch.number <= self.last_batches.get(
            batch.stream_id, -1
        )


class Table:
    """A versioned table in a warehouse.

    Write methods create the table if it does not exist. Columns are resolved by name, with schema evolution:
    columns missing from the input are filled with null, and new columns are null for existing rows.
    """

    def __init__(self, folder: Folder, name: str, views: CatalogViews | None = None):
        self.spark = folder.spark
        self.folder = folder
        self._versions = folder / "versions"
        self._name = name
        self._views = views

    def stored_name(self) -> str:
        """Return the original table name. Very long names are hashed in the path, so they come from the manifest."""
        if not (self._name.startswith(_DIGEST_PREFIX) and self.exists()):
            return self._name
        return json.loads(self._versions.read_text("1.json"))["name"]

    def exists(self) -> bool:
        return self._versions.holds("1.json")

    def version(self) -> int:
        """Return the latest version number, or 0 if the table has no commits."""
        # Version numbers are consecutive, so exponential search finds the latest in a few probes.
        latest, step = 0, 1
        while step:
            if self._versions.holds(f"{latest + step}.json"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later commits do not affect the result."""
        current = self._current()
        if not current.number:
            raise TableNotFoundError(
                f"there is no finished table at {self.folder.path}"
            )
        return self._scan(current.schema, current.parts)

    def read_as(self, schema: StructType) -> DataFrame:
        """Read the table with exactly this schema. Missing columns are null, and a missing table reads as empty."""
        return self._scan(schema, self._current().parts)

    def read_near(
        self, keys_df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Read all rows of the files that may contain a key in `keys_df`, regardless of integer formatting."""
        current = self._current()
        files = current.sorted_parts
        if set(current.key) <= set(keys_df.columns):
            files = key_ranges.find_files_for_keys(files, keys_df.select(*current.key))
        return self._scan(schema or current.schema, [*files, *current.loose_parts])

    def paths(self) -> list[str]:
        """Return the Parquet directories and files of the current version, for use by external tools."""
        return [part.path for part in self._current().parts]

    def paths_since(self, timestamp: float) -> set[str]:
        """Return the paths of every version that was current at or after `timestamp` (Unix seconds)."""
        paths: set[str] = set()
        for version in range(self.version(), 0, -1):
            paths.update(part.path for part in self._read_version(version).parts)
            if (self._versions / f"{version}.json").modified() <= timestamp:
                break
        return paths

    def start_from(self, parquet_path: str, schema: StructType) -> None:
        """Make the table a shallow clone of Parquet data. The source files must remain and are never modified."""
        self._commit(
            self._current(),
            schema,
            [TablePart(Folder(self.spark, parquet_path).absolute_path(), len(schema))],
        )

    def overwrite(self, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Overwrite the table's data and schema. For a merge target, prefer sorting by the merge key."""
        parts = (
            self._stage_sorted(df, sort_by, df.count(), ())
            if sort_by
            else [self.stage(df)]
        )
        self._commit(self._current(), df.schema, parts, key=sort_by)

    def compact(self) -> None:
        """Rewrite the table to consolidate the small files left by incremental writes."""
        key = self._current().key
        self.overwrite(self.read() if key else self.read().hint("rebalance"), key)

    def truncate(self) -> None:
        """Remove all rows from an existing table, keeping its schema."""
        self._commit(self._current(), self.read().schema, [])

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append `df`. If it is empty and adds no columns, the table's data and schema are unchanged."""
        current = self._current()
        if current.includes(batch):
            return
        schema, parts_to_compact = current.schema_for(df), []
        df = df.to(schema)
        if len(current.loose_parts) >= MAX_APPENDS:
            parts_by_size = sorted(
                current.loose_parts,
                key=lambda part: Folder(self.spark, part.path).size(),
            )
            parts_to_compact = parts_by_size[: MAX_APPENDS // 2]
            df = df.union(self._scan(schema, parts_to_compact)).hint("rebalance")
        folder = OwnFolder(self.folder, "rows")
        df.write.parquet(folder.path)
        new_part = TablePart(folder.path, len(schema))
        if (
            schema == current.schema
            and not parts_to_compact
            and self._scan(schema, [new_part]).isEmpty()
        ):
            folder.remove()
        else:
            retained_parts = [
                part for part in current.parts if part not in parts_to_compact
            ]
            self._commit(
                current, schema, [*retained_parts, new_part], batch, current.key
            )

    def replace(
        self, keys_df: DataFrame, df: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Atomically delete the rows matching `keys_df` and insert `df`. Both inputs are evaluated multiple times.

        The first call sorts the table by its key columns. Later calls read and rewrite only the files whose key
        ranges are affected, along with any data appended in the meantime.
        """
        current = self._current()
        if current.includes(batch):
            return
        schema = current.schema_for(df)
        key = current.key or keys_df.columns
        files = current.sorted_parts
        keys_df = deduplicate_keys(keys_df)
        df = df.to(schema)
        unsorted_df = self._scan(schema, current.loose_parts)
        deletes_df = (
            keys_df
            if set(key) <= set(keys_df.columns)
            else semi_join(self._scan(schema, files), keys_df)
        )
        inserts_df = unsorted_df.union(df)
        touched_files = key_ranges.find_files_for_keys(
            files, deletes_df.select(*key).union(inserts_df.select(*key))
        )
        touched_set = set(touched_files)
        untouched_files = [file for file in files if file not in touched_set]

        merged_df = anti_join(
            self._scan(schema, [*touched_files, *current.loose_parts]), keys_df
        ).unionByName(df)
        new_files = self._stage_sorted(
            merged_df,
            key,
            inserts_df.count() + sum(file.rows for file in touched_files),
            untouched_files,
        )
        self._commit(current, schema, [*untouched_files, *new_files], batch, key)
        if key_ranges.needs_compaction([*untouched_files, *new_files]):
            self.compact()

    def stage(self, df: DataFrame) -> TablePart:
        """Write `df` to a new data directory. Staged data is not visible to readers until it is committed."""
        folder = OwnFolder(self.folder, "rows")
        df.write.parquet(folder.path)
        return TablePart(folder.path, len(df.columns))

    def publish(self) -> None:
        """Point the table's view at its current version, if the warehouse has a catalog. Called on every commit."""
        if self._views:
            current = self._current()
            self._views.show(self._name, current.schema, current.parts)

    def _stage_sorted(
        self,
        df: DataFrame,
        key: Sequence[str],
        row_count: int,
        existing_files: Sequence[TablePart],
    ) -> list[TablePart]:
        rows_per_file = key_ranges.rows_per_file(
            row_count + sum(file.rows for file in existing_files)
        )
        num_files = max(math.floor(row_count / rows_per_file), 1)
        return key_ranges.write_sorted(
            df, key, num_files, existing_files, OwnFolder(self.folder, "rows").path
        )

    def _scan(self, schema: StructType, parts: Sequence[TablePart]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[part.path for part in parts])

    def _current(self) -> _TableVersion:
        version = self.version()
        return self._read_version(version) if version else _TableVersion()

    def _read_version(self, version: int) -> _TableVersion:
        manifest = json.loads(self._versions.read_text(f"{version}.json"))
        parts = [TablePart(*fields) for fields in manifest["parts"]]
        return _TableVersion(
            version,
            StructType.fromJson(manifest["schema"]),
            parts,
            manifest["key"],
            manifest["last_batches"],
        )

    def _commit(
        self,
        base_version: _TableVersion,
        schema: StructType,
        parts: Sequence[TablePart],
        batch: MicroBatch | None = None,
        key: Sequence[str] = (),
    ) -> None:
        manifest = {
            "name": self._name,
            "schema": schema.toNullable().jsonValue(),
            "parts": [astuple(part) for part in parts],
            "key": key,
            "last_batches": {
                **base_version.last_batches,
                **({batch.stream_id: batch.number} if batch else {}),
            },
        }
        self._versions.write_new(
            f"{base_version.number + 1}.json", json.dumps(manifest)
        )
        self.publish()


def _get_safe_dir_name(table_name: str) -> str:
    """Encode or hash a table name. Names can come from document keys, so they may be path-like, empty or too long."""
    encoded = quote(table_name, safe="").replace(".", "%2E")
    return (
        encoded
        if 0 < len(encoded) <= 200
        else _DIGEST_PREFIX + hashlib.sha256(encoded.encode()).hexdigest()
    )


class Schema:
    """A namespace of tables, created implicitly when its first table is written."""

    def __init__(self, folder: Folder, views: CatalogViews | None = None):
        self.folder = folder
        self.views = views

    def table(self, name: str, generation: int | None = None) -> Table:
        return Table(
            self._tables_folder(generation) / _get_safe_dir_name(name), name, self.views
        )

    def table_names(self) -> list[str]:
        """Return the names of tables that have a committed version."""
        return [name for name in self.started_tables() if self.table(name).exists()]

    def started_tables(self, generation: int | None = None) -> list[str]:
        """Return the names of tables that have files, whether committed or not."""
        tables_folder = self._tables_folder(generation)
        return [
            Table(tables_folder / name, unquote(name)).stored_name()
            for name in tables_folder.names()
        ]

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.table(name).read() for name in self.table_names()}

    def recreate(self) -> None:
        """Atomically drop all tables by starting a new, empty generation of the schema."""
        if self.views:
            self.views.keep_only([])
        self.folder.write_new(f"{self.generation() + 1}.opened", "")

    def generation(self) -> int:
        """Return the current generation number, starting at 1."""
        return max(
            (
                int(name.split(".")[0])
                for name in self.folder.names()
                if name.endswith(".opened")
            ),
            default=1,
        )

    def dropped_at(self, generation: int) -> float:
        """Return when an earlier generation was dropped, as a Unix timestamp in seconds."""
        return (self.folder / f"{generation + 1}.opened").modified()

    def _tables_folder(self, generation: int | None) -> Folder:
        return self.folder / str(generation or self.generation())


class Warehouse:
    """A collection of schemas under one root directory.

    If `catalog_prefix` is set, even to an empty string, every commit to a raw table or a mart also updates the view
    `<prefix>raw.<table>` or `<prefix>analytics.<table>` in the session's catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, Folder(spark, root).absolute_path())

        def build_views(name: str) -> CatalogViews | None:
            location = (self.folder / "catalog").path
            return (
                None
                if catalog_prefix is None
                else CatalogViews(spark, catalog_prefix + name, location)
            )

        self.raw = Schema(self.folder / "raw", build_views("raw"))
        self.marts = Schema(self.folder / "analytics", build_views("analytics"))
        self.live = Schema(self.folder / "live")
        self.logs = Schema(self.folder / "logs")
        self.quarantine = Schema(self.folder / "quarantine")
        self.schemas = (self.raw, self.marts, self.live, self.logs, self.quarantine)

    @classmethod
    def temporary(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark).path, catalog_prefix)

    def publish(self) -> None:
        """Sync the catalog views with this warehouse's tables. Required in a new session without a metastore."""
        for schema in self.schemas:
            if schema.views:
                schema.views.keep_only(schema.table_names())
                for name in schema.table_names():
                    schema.table(name).publish()
