"""Register warehouse tables as views in the Spark catalog, so that SQL can query them by schema and name."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from matchmart.functions.text import quoted
from matchmart.storage.key_ranges import TablePart

# Identifies the views managed by this module. Other views in the same schema are left untouched.
_VIEW_COMMENT = "A table of a matchmart warehouse"


@dataclass(frozen=True)
class CatalogViews:
    """The views in one catalog schema. With a metastore, they outlive the session and are visible to other tools."""

    spark: SparkSession
    schema: str
    location: str

    def show(
        self, table: str, table_schema: StructType, parts: Sequence[TablePart]
    ) -> None:
        """Atomically create or replace the table's view so that it reads from `parts`."""
        self._create_schema()
        path_groups = defaultdict(list)
        for part in parts:
            path_groups[part.width, urlsplit(part.path)[:2]].append(part.path)
        scans = [
            f"{_build_select_clause(table_schema, width)} FROM parquet.{_build_path_glob(paths)}"
            for (width, _), paths in path_groups.items()
        ]
        query = (
            " UNION ALL ".join(scans)
            or f"{_build_select_clause(table_schema, 0)} WHERE false"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(view_name(table))} COMMENT '{_VIEW_COMMENT}' AS {query}"
        )

    def keep_only(self, table_names: Collection[str]) -> None:
        """Drop all managed views except those for `table_names`."""
        for name in set(self.names()).difference(map(view_name, table_names)):
            if (
                self.spark.catalog.getTable(self._qualified(name)).description
                == _VIEW_COMMENT
            ):
                self.spark.sql(f"DROP VIEW IF EXISTS {self._qualified(name)}")

    def names(self) -> list[str]:
        """Return the names of the schema's tables and views, excluding temporary views."""
        self._create_schema()
        rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.schema)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def _create_schema(self) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)} LOCATION {{folder}}",
            folder=self.location,
        )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.schema)}.{quoted(name)}"


def view_name(table: str) -> str:
    """Return a name the catalog accepts by hex-escaping all characters except a-z, digits and underscores."""
    is_allowed = set("abcdefghijklmnopqrstuvwxyz0123456789_").__contains__
    return (
        "".join(char if is_allowed(char) else f"_x{ord(char):x}_" for char in table)
        or "_"
    )


def _build_select_clause(schema: StructType, width: int) -> str:
    stored_columns = [quoted(field.name) for field in schema.fields[:width]]
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema.fields[width:]
    ]
    return f"SELECT {', '.join(stored_columns + null_columns)}"


def _build_path_glob(paths: Sequence[str]) -> str:
    if len(paths) == 1:
        return quoted(paths[0])
    common_dir = commonprefix(paths).rpartition("/")[0] + "/"
    return quoted(
        common_dir
        + "{"
        + ",".join(path.removeprefix(common_dir) for path in paths)
        + "}"
    )
