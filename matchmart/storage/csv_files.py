"""Read and write reports as single, sorted CSV files (RFC 4180)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.text import named
from matchmart.storage.files import Folder, OwnFolder

_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(sorted_df: DataFrame, folder: Folder, file_name: str) -> None:
    """Write a single CSV file with a header, preserving row order and atomically replacing any existing file.

    The report is computed and sorted in parallel. The final write runs as one task to produce a single file.
    """
    indexed_df = sorted_df.withColumn("_place", F.monotonically_increasing_id())
    staging = OwnFolder(folder, "_draft")
    try:
        indexed_df.repartition(1).sortWithinPartitions("_place").drop(
            "_place"
        ).write.csv(staging.path, **_CSV_OPTIONS)
        [part_file] = (name for name in staging.names() if name.startswith("part-"))
        staging.move_out(part_file, folder, file_name)
    finally:
        staging.remove()


def read_csv_fields(folder: Folder, file_name: str) -> DataFrame:
    """Read a CSV file and unpivot it to `record_no` (1-based), `column_name` and `value` (null if empty)."""
    # Fields may contain line breaks, so the file is read as one partition and the generated IDs are consecutive.
    records_df = folder.spark.read.csv(
        f"{folder.path}/{file_name}", multiLine=True, **_CSV_OPTIONS
    )
    numbered_df = records_df.withColumn(
        "_record_no", F.monotonically_increasing_id() + 1
    )
    repartitioned_df = numbered_df.repartition("_record_no")
    fields_df = repartitioned_df.unpivot(
        "_record_no", [*map(named, records_df.columns)], "column_name", "value"
    )
    return fields_df.withColumnRenamed("_record_no", "record_no")
