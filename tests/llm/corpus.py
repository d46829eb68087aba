"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest document row spans span bytes score values gaps path features scores pattern mentions inserts shard "
    "cluster piece block part size end node weight scope fingerprint component_id ids lot toxic place x"
).split()


def generate_random_words(seed: object, count: int) -> list[str]:
    """Generate `count` random words. Different seeds produce unrelated texts."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    columns = ["doc_id", "text", "source"]
    schema = pa.schema(
        zip(columns, [pa.int64(), pa.string(), pa.string()], strict=True)
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=False)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (vec_id, embedding[, label]) rows, with extra columns to expose name collisions."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def read_input_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_shared_ngrams(texts: Iterable[str], n: int) -> set[tuple[str, ...]]:
    """Return the word n-grams that occur in more than one text."""
    seen, shared = set(), set()
    for words in (content.split() for content in texts):
        ngrams = {
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        }
        shared |= ngrams & seen
        seen |= ngrams
    return shared


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
