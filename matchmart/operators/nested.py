"""Flatten nested documents of any schema into tables of string columns."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from matchmart.functions.text import as_raw_text, named

ELEMENT_INDEX_COLUMN = "_element_no"


class NameClash(ValueError):
    """Raised when flattening a document would produce duplicate table or column names."""


@dataclass(frozen=True)
class LeafField:
    """A non-struct field: either a scalar or an entire array."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def name(self) -> str:
        """The flattened column name, or the child table name for an array."""
        return "_".join(self.path)

    @property
    def is_list(self) -> bool:
        return isinstance(self.data_type, ArrayType)

    def value(self, parent_struct: Column | None = None) -> Column:
        """Return this field as a column, resolved against `parent_struct` if given, otherwise the top-level row."""
        if parent_struct is None:
            return reduce(getitem, self.path[1:], named(self.path[0]))
        return reduce(getitem, self.path, parent_struct)


def leaves(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[LeafField]:
    """Yield the leaf fields in schema order, recursing into structs but not arrays."""
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from leaves(field.dataType, (*parent_path, field.name))
        else:
            yield LeafField((*parent_path, field.name), field.dataType)


def get_array_leaves(schema: StructType) -> list[LeafField]:
    return [leaf for leaf in leaves(schema) if leaf.is_list]


def get_scalar_leaves(schema: StructType) -> list[LeafField]:
    return [leaf for leaf in leaves(schema) if not leaf.is_list]


def flatten(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per document, with the `keep` columns unchanged and all other scalars as raw text."""
    scalar_leaves = [
        leaf for leaf in get_scalar_leaves(df.schema) if leaf.path[0] not in keep
    ]
    require_unique_names(
        [*keep, *(leaf.name for leaf in scalar_leaves)], "the document"
    )
    return df.select(
        *keep, *[as_raw_text(leaf.value()).alias(leaf.name) for leaf in scalar_leaves]
    )


def explode_array_field(
    df: DataFrame,
    array_field: LeafField,
    key_col: str,
    keep: Sequence[str] = (),
    null_elements: bool = True,
) -> DataFrame:
    """Return one row per array element: `keep`, `ELEMENT_INDEX_COLUMN`, its scalars and the parent's `key_col`.

    Null or empty arrays produce no rows. A null element produces a row of nulls if `null_elements` is true.
    """
    scalar_leaves = get_scalar_leaves(array_field.data_type.elementType)
    require_unique_names(
        [*keep, key_col, *(leaf.name for leaf in scalar_leaves)],
        f"the elements of {array_field.name}",
    )
    exploded_df = df.select(
        *keep, key_col, F.posexplode(array_field.value()).alias("_place", "_element")
    )
    element = F.col("_element")
    if not null_elements:
        exploded_df = exploded_df.filter(element.isNotNull())
    return exploded_df.select(
        *keep,
        (F.col("_place").cast("bigint") + 1).alias(ELEMENT_INDEX_COLUMN),
        *[as_raw_text(leaf.value(element)).alias(leaf.name) for leaf in scalar_leaves],
        as_raw_text(F.col(key_col)).alias(key_col),
    )


def split_documents(
    df: DataFrame,
    parent_table: str,
    key_col: str,
    keep: Sequence[str] = (),
    null_elements: bool = True,
) -> dict[str, DataFrame]:
    """Split documents into a flattened `parent_table` and one child table per array field, keyed by table name."""
    array_leaves = get_array_leaves(df.schema)
    require_unique_names(
        [parent_table, *(leaf.name for leaf in array_leaves)], "the set of tables"
    )
    child_tables = {
        leaf.name: explode_array_field(df, leaf, key_col, keep, null_elements).drop(
            ELEMENT_INDEX_COLUMN
        )
        for leaf in array_leaves
    }
    return {parent_table: flatten(df, keep), **child_tables}


def require_unique_names(names: Sequence[str], context: str) -> None:
    """Raise `NameClash` on duplicate names. The comparison is case-insensitive, as in Spark."""
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise NameClash(f"{', '.join(duplicates)} would occur twice in {context}")
