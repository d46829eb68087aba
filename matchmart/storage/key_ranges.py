"""Range-partition a table's files by key, so that lookups can prune files using only min/max statistics."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.text import named

# Maximum number of files written when a whole table is sorted.
MAX_FILES = 8192

_MAX_KEY_LENGTH = 40


@dataclass(frozen=True)
class TablePart:
    """A Parquet file or directory that holds the first `width` columns of its table.

    A sorted file also records its row count (`rows`) and its min and max `sort_key` (`least` and `greatest`). The key
    ranges of a table's sorted files are ordered, and overlap only when a single key spans multiple files.
    """

    path: str
    width: int
    rows: int = 0
    least: str | None = None
    greatest: str | None = None

    @property
    def is_sorted(self) -> bool:
        return self.least is not None


def sort_key(key_columns: Sequence[str]) -> Column:
    """Encode the key columns as one short string. Integers are normalized and zero-padded to preserve their order."""

    def encode_column(name: str) -> Column:
        as_string = F.col(name).cast("string")
        padded_int = F.lpad(as_string.try_cast("bigint").cast("string"), 20, "0")
        return F.coalesce(
            padded_int,
            F.substring(F.make_valid_utf8(as_string), 1, _MAX_KEY_LENGTH),
            F.lit(""),
        )

    return F.concat_ws(" ", *map(encode_column, key_columns))


def rows_per_file(total_rows: int) -> int:
    """Return the target rows per file. Square-root scaling balances file rewrite cost against file listing cost."""
    return math.ceil(max(32 * math.sqrt(total_rows), total_rows / MAX_FILES, 1))


def needs_compaction(files: Sequence[TablePart]) -> bool:
    """Return whether small files left by merges at range boundaries have pushed the file count past 3x the target."""
    total_rows = sum(file.rows for file in files)
    return len(files) > 3 * math.ceil(total_rows / rows_per_file(total_rows))


def find_files_for_keys(
    files: Sequence[TablePart], keys_df: DataFrame
) -> list[TablePart]:
    """Prune a table's sorted `files` to those that contain, or would receive, the keys in `keys_df`."""
    if len(files) < 2:
        return list(files)
    key = F.col("key")
    last_index = F.greatest(
        _count_bounds_below([file.least for file in files], key, or_equal=True) - 1,
        F.lit(0),
    )
    first_index = F.least(
        _count_bounds_below([file.greatest for file in files], key, or_equal=False),
        last_index,
    )
    indices_df = keys_df.select(sort_key(keys_df.columns).alias("key")).select(
        F.explode(F.sequence(first_index, last_index))
    )
    return [files[index] for (index,) in sorted(indices_df.distinct().collect())]


def write_sorted(
    df: DataFrame,
    key_columns: Sequence[str],
    num_files: int,
    existing_files: Sequence[TablePart],
    output_dir: str,
) -> list[TablePart]:
    """Write `df` to about `num_files` sorted files, none of which spans the key range of one of `existing_files`."""
    keyed_df = df.withColumn("_key", sort_key(key_columns))
    # Salt with a row hash so that a skewed key can be split across multiple files.
    partitioned_df = keyed_df.repartitionByRange(
        num_files, "_key", F.xxhash64(*map(named, df.columns))
    )
    binned_df = partitioned_df.withColumn(
        "_gap",
        _count_bounds_below(
            [file.greatest for file in existing_files], F.col("_key"), or_equal=True
        ),
    )
    binned_df.sortWithinPartitions("_gap", "_key").drop("_key").write.partitionBy(
        "_gap"
    ).parquet(output_dir)

    written_df = df.sparkSession.read.schema(df.schema).parquet(output_dir)
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    stats_df = written_df.groupBy(relative_path).agg(
        F.count("*"), F.min(sort_key(key_columns)), F.max(sort_key(key_columns))
    )
    return [
        TablePart(f"{output_dir}/{name}", len(df.columns), *stats)
        for name, *stats in stats_df.collect()
    ]


def _count_bounds_below(bounds: Sequence[str], key: Column, or_equal: bool) -> Column:
    """Count the `bounds` below `key` (inclusive with `or_equal`) by binary search. `bounds` must be ascending."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")

    def advance(count: Column, step: Column) -> Column:
        bound = F.get(bounds_array, count + step - 1)
        return F.when(
            bound <= key if or_equal else bound < key, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))]),
        F.lit(0),
        advance,
    )
