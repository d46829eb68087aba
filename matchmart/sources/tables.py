"""Readers for the input tables (`feed_responses`, `match_documents` and `raw_*`), stored as `<name>.parquet`."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchmart.schemas import DELIVERY_SCHEMA, RAW_TABLE_SCHEMAS, RESPONSE_SCHEMA
from matchmart.session import configure_session
from matchmart.storage.warehouse import TableNotFoundError, Warehouse

Tables = Mapping[str, DataFrame]

# Write-ahead log that holds a sync's documents until they are committed to every table.
SYNC_JOURNAL = "sync_journal"


class IncompleteSyncError(RuntimeError):
    """Raised when a sync was interrupted, so the raw tables may hold inconsistent versions of a match."""


class RawTables(Tables):
    """Mapping of the nine raw tables by name. Tables load lazily, so a job requires only the ones it reads."""

    def __init__(self, table_loader: Callable[[str, StructType], DataFrame]):
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name, RAW_TABLE_SCHEMAS[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_TABLE_SCHEMAS)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return configure_session(spark).read.schema(schema).parquet(path)


def under_input_names(raw: Tables) -> Tables:
    """Return the raw tables keyed by their names in the input directory, such as `raw_cards`."""
    return {f"raw_{name}": df for name, df in raw.items()}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/raw_{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str) -> Tables:
    return RawTables(
        lambda name, schema: _read(spark, raw_path(data_dir, name), schema)
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, f"{data_dir}/feed_responses.parquet", RESPONSE_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, f"{data_dir}/match_documents.parquet", DELIVERY_SCHEMA)


def has_incomplete_sync(warehouse: Warehouse) -> bool:
    return bool(warehouse.logs.table(SYNC_JOURNAL).paths())


def require_sync_complete(warehouse: Warehouse) -> None:
    if has_incomplete_sync(warehouse):
        raise IncompleteSyncError(
            f"a sync of {warehouse.folder.path} is unfinished; run it again or resume it"
        )


def read_warehouse_raw(warehouse: Warehouse) -> Tables:
    """Read a warehouse's raw tables with their declared schemas. Missing tables are empty; missing columns are null."""
    require_sync_complete(warehouse)
    if not warehouse.raw.table("matches").exists():
        raise TableNotFoundError(
            f"nothing has been loaded into {warehouse.folder.path}"
        )
    return RawTables(lambda name, schema: warehouse.raw.table(name).read_as(schema))


def import_raw(warehouse: Warehouse, data_dir: str, *table_names: str) -> Warehouse:
    """Initialize the named raw tables (all by default) as shallow clones of those in `data_dir`."""
    for name in table_names or RAW_TABLE_SCHEMAS:
        warehouse.raw.table(name).start_from(
            raw_path(data_dir, name), RAW_TABLE_SCHEMAS[name]
        )
    return warehouse


def stream_responses(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    return _read_stream(
        spark, data_dir, "feed_responses", RESPONSE_SCHEMA, files_per_batch
    )


def stream_deliveries(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    return _read_stream(
        spark, data_dir, "match_documents", DELIVERY_SCHEMA, files_per_batch
    )


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None,
) -> DataFrame:
    """Read the table's files as a stream, in arrival order."""
    reader = configure_session(spark).readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces turn the path into a glob, which can match either a single file or a growing directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
