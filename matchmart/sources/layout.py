"""Infer the table layout from all pulled documents.

The feed's types are inconsistent: `lineup` is usually an object but sometimes `[]`, and a later version may
change a string to an object. A path can therefore have up to three kinds of value (scalar, object and array),
and each observed kind gets its own columns or table. Paths that flatten to the same name are merged.

Spark column names are case-insensitive. A column whose name differs from another only by case is stored with
a numeric suffix, and its original name is kept in the column metadata.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from matchmart.functions.json_text import scalar_to_text, get_value_at_path
from matchmart.functions.text import blank_to_null
from matchmart.operators.nested import NameClash
from matchmart.operators.profile import TRUE_NAME
from matchmart.operators.reshape import record, union_all
from matchmart.schemas import RAW_TABLE_SCHEMAS
from matchmart.sources.responses import sanitize_responses, rejected, with_documents
from matchmart.sources.shapes import ELEMENT, document_shapes
from matchmart.storage.scratch import materialize

PARENT_TABLE = "matches"
PARENT_KEY = "match_id"

# Objects are parsed into structs up to this nesting depth. Deeper values are extracted by path.
MAX_STRUCT_DEPTH = 8


@dataclass
class Layout:
    """A node of the inferred schema tree, recording the types observed at one document path."""

    is_scalar: bool = False
    fields: dict[str, "Layout"] = field(default_factory=dict)
    element: "Layout | None" = None
    # Leaves deeper than `MAX_STRUCT_DEPTH`, keyed by their remaining path, and whether this node is such a leaf.
    remote: dict[tuple[str, ...], "Layout"] = field(default_factory=dict)
    is_remote: bool = False

    def add(self, keys: Sequence[str | None], json_type: str) -> None:
        """Add a leaf at the path `keys`, relative to this node."""
        node = self
        for is_element, key_group in groupby(
            [*keys, ELEMENT] if json_type == "list" else keys,
            lambda key: key is ELEMENT,
        ):
            if is_element:
                node.element = node.element or Layout()
                node = node.element
                continue
            path = tuple(key_group)
            for key in path[:MAX_STRUCT_DEPTH]:
                node = node.fields.setdefault(key, Layout())
            if subpath := path[MAX_STRUCT_DEPTH:]:
                node = node.remote.setdefault(subpath, Layout(is_remote=True))
        node.is_scalar |= json_type not in ("list", "null")

    def object_type(self, renamed: bool = False) -> StructType:
        """Return the schema for parsing an object at this path. If `renamed`, fields are named by their index.

        An empty object gets a placeholder field because Parquet does not support empty structs.
        """
        fields = self.fields or {"nothing": Layout()}
        named_fields = dict(enumerate(fields.values())) if renamed else fields
        return StructType(
            [
                StructField(str(name), child._parsed_type(renamed))
                for name, child in named_fields.items()
            ]
        )

    def lists(self, document: Column) -> Iterator[tuple[str, "Layout", Column]]:
        """Yield the child table name, element layout and array column for each array in a parsed document."""
        for name, node, value in self._walk(document):
            if node.element:
                types = (
                    ArrayType(node.element.object_type(renamed))
                    for renamed in (False, True)
                )
                yield (
                    f"{name}_list" if name == PARENT_TABLE else name
                ), node.element, node._read(value, *types)

    def columns(self, struct: Column) -> dict[str, Column]:
        """Flatten a parsed object's scalar fields to raw string columns, skipping arrays."""
        sources = defaultdict(list)
        for name, node, value in self._walk(struct):
            if node.is_scalar or not node._readings():
                sources[name].append(
                    blank_to_null(
                        scalar_to_text(value) if node._is_variant() else value
                    )
                )
        return {
            name: F.coalesce(*values) if len(values) > 1 else values[0]
            for name, values in sources.items()
        }

    def _walk(
        self, struct: Column, prefix: str = ""
    ) -> Iterator[tuple[str, "Layout", Column]]:
        """Yield each path's name, layout and value for a struct with index-named fields, without entering arrays."""
        for index, (key, node) in enumerate(self.fields.items()):
            value = struct[str(index)]
            yield prefix + key, node, value
            if node.fields:
                yield from node._walk(
                    node._read(value, node.object_type(), node.object_type(True)),
                    f"{prefix}{key}_",
                )
            for subpath, leaf in node.remote.items():
                yield "_".join([prefix + key, *subpath]), leaf, get_value_at_path(
                    value, subpath
                )

    def _read(
        self, value: Column, parsed_type: DataType, renamed_type: DataType
    ) -> Column:
        """Cast a variant to `parsed_type` and then to `renamed_type`. Return other values unchanged."""
        return (
            value.try_cast(parsed_type).cast(renamed_type)
            if self._is_variant()
            else value
        )

    def _readings(self) -> int:
        return (
            self.is_scalar
            + bool(self.fields or self.remote)
            + (self.element is not None)
        )

    def _is_variant(self) -> bool:
        return self._readings() > 1 or bool(self.remote) or self.is_remote

    def _parsed_type(self, renamed: bool) -> DataType:
        if self._is_variant():
            return VariantType()
        if self.element is not None:
            return ArrayType(self.element.object_type(renamed))
        return self.object_type(renamed) if self.fields else StringType()


def discover_layout(responses: DataFrame) -> Layout:
    """Infer the document layout from all successful responses."""
    leaves = (
        document_shapes(responses, into_lists=True)
        .select(F.inline("leaves"))
        .distinct()
    )
    # The distinct paths become table columns, so all of them must be collected to the driver.
    paths = sorted(
        leaves.collect(), key=lambda leaf: [key or "" for key in leaf["keys"]]
    )
    root = Layout(fields={PARENT_KEY: Layout(is_scalar=True)})
    for keys, json_type in paths:
        root.add(keys, json_type)
    return root


def split_responses(responses: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Normalize successful responses into raw tables. Return the tables by name and the `rejected` responses.

    The parsed documents are staged in columnar form, so that each table reads only the columns it needs.
    """
    layout = discover_layout(responses)
    document = F.col("document")
    element = F.col("element")
    arrays = [
        (name, node.columns(element), elements)
        for name, node, elements in layout.lists(document)
    ]
    for name, columns, _ in arrays:
        if PARENT_KEY in columns:
            raise NameClash(f"the elements of {name} have a {PARENT_KEY} of their own")

    scalars = layout.columns(document)
    staging_cols = {
        f"list_{index}": elements for index, (_, _, elements) in enumerate(arrays)
    }
    staging_cols["scalars"] = record(
        {str(index): value for index, value in enumerate(scalars.values())}
    )
    documents = F.col("documents").cast(ArrayType(layout.object_type(renamed=True)))
    staged = materialize(
        sanitize_responses(with_documents(responses, layout.object_type()))
        .withColumn("document", F.explode_outer(documents))
        .withColumns(
            {
                **staging_cols,
                PARENT_KEY: scalars[PARENT_KEY],
                "is_document": document.isNotNull(),
            }
        )
        .drop("documents", "document")
    )

    staged_scalars = {
        name: F.col("scalars")[str(index)] for index, name in enumerate(scalars)
    }
    sources = defaultdict(
        list, {PARENT_TABLE: [(staged.filter("is_document"), staged_scalars)]}
    )
    for index, (name, columns, _) in enumerate(arrays):
        elements = staged.select(
            PARENT_KEY, F.explode(f"list_{index}").alias("element")
        ).filter(element.isNotNull())
        sources[name].append((elements, {**columns, PARENT_KEY: F.col(PARENT_KEY)}))
    tables = {
        name: _build_table(name, table_sources)
        for name, table_sources in sources.items()
    }
    return tables, rejected(staged.drop(*staging_cols, PARENT_KEY, "is_document"))


def _build_table(
    table_name: str, sources: list[tuple[DataFrame, dict[str, Column]]]
) -> DataFrame:
    """Select the named columns from each source DataFrame and union them into one table."""
    declared_cols = (
        RAW_TABLE_SCHEMAS[table_name].names
        if table_name in RAW_TABLE_SCHEMAS
        else [PARENT_KEY]
    )
    aliases = _resolve_case_collisions(
        [*declared_cols, *(column for _, columns in sources for column in columns)]
    )
    unioned = union_all(
        df.select(*[value.alias(aliases[column]) for column, value in columns.items()])
        for df, columns in sources
    )
    metadata = {
        alias: {TRUE_NAME: column}
        for column, alias in aliases.items()
        if alias != column
    }
    return unioned.to(
        StructType(
            [
                StructField(name, StringType(), True, metadata.get(name))
                for name in unioned.columns
            ]
        )
    )


def _resolve_case_collisions(names: Iterable[str]) -> dict[str, str]:
    """Map each name to a case-insensitively unique alias. When names collide, the first is left unchanged."""
    names, aliases, used = list(dict.fromkeys(names)), {}, set()
    reserved = {name.lower() for name in names}
    for name in names:
        candidates = (f"{name}_{suffix}" for suffix in count(2))
        available = (
            alias
            for alias in candidates
            if alias.lower() not in reserved and alias.lower() not in used
        )
        aliases[name] = next(available) if name.lower() in used else name
        used.add(aliases[name].lower())
    return aliases
