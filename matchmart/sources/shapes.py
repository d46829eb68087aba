"""Schema profiling for feed documents: their key paths and the JSON type at each path.

Documents that differ only in their values and array lengths are grouped together, and only one document per group
is traversed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from matchmart.functions.json_text import json_type, skeleton
from matchmart.operators.nested import leaves
from matchmart.operators.reshape import evaluate_once, record
from matchmart.schemas import DOCUMENT_SCHEMA
from matchmart.sources.responses import with_documents
from matchmart.storage.scratch import materialize

# Path segment that marks an array element. It cannot collide with a JSON key.
ELEMENT = None

_LEAVES_TYPE = "array<struct<keys: array<string>, json_type: string>>"
_TRAVERSAL_STATE_TYPE = f"struct<leaves: {_LEAVES_TYPE}, objects: array<struct<keys: array<string>, value: variant>>>"


def document_shapes(responses_df: DataFrame, into_lists: bool = False) -> DataFrame:
    """Return each document shape (its `leaves`) with its `document_count` and `first_document` per `fetch_month`.

    Arrays are treated as leaves. With `into_lists`, the leaves of their object elements are also included, and
    results are aggregated across all months. The same shape can appear in multiple rows.
    """
    documents_df = with_documents(responses_df, VariantType()).select(
        "fetched_at",
        "response_id",
        F.posexplode("documents").alias("place", "document"),
    )
    skeletons_df = documents_df.select(
        "*", evaluate_once({"skeleton": skeleton(F.col("document"))})
    )
    month = F.trunc(F.col("fetched_at").cast("date"), "month")
    grouped = skeletons_df.filter(F.col("skeleton").startswith("{")).groupBy(
        "skeleton", *([] if into_lists else [month])
    )
    counts_df = grouped.agg(
        F.min(month).alias("fetch_month"),
        F.count("*").alias("document_count"),
        F.min(F.struct("fetched_at", "response_id", "place")).alias("first_document"),
        F.first("document").alias("document"),
    )
    leaves_col = evaluate_once(
        {"leaves": _extract_leaves(F.col("document"), into_lists)}
    )
    return counts_df.select(
        "fetch_month", "document_count", "first_document", leaves_col
    )


def _extract_leaves(document: Column, into_lists: bool) -> Column:
    """Return the distinct `keys` and `json_type` of an object's leaves, using a breadth-first traversal."""

    def extract_fields(parent: Column) -> Column:
        def build_field(entry: Column) -> Column:
            keys = F.array_append(parent["keys"], entry["key"])
            return record(
                {
                    "keys": keys,
                    "json_type": json_type(entry["value"]),
                    "value": entry["value"],
                }
            )

        return F.transform(
            F.map_entries(parent["value"].try_cast("map<string, variant>")), build_field
        )

    def get_nodes_to_visit(field: Column) -> Column:
        """Return the field itself if it is an object, or its elements if it is an array to traverse."""
        nodes = F.when(
            field["json_type"] == "object", F.array(field.dropFields("json_type"))
        )
        if not into_lists:
            return nodes
        keys = F.array_append(field["keys"], F.lit(ELEMENT).cast("string"))
        values = field["value"].cast("array<variant>")
        elements = F.transform(
            values, lambda value: record({"keys": keys, "value": value})
        )
        return nodes.when(
            (field["json_type"] == "list") & ~F.exists(field["keys"], F.isnull),
            elements,
        )

    def traverse_level(state: Column, _: Column) -> Column:
        def build_next_state(fields: Column) -> Column:
            leaf_fields = F.filter(fields, lambda field: field["json_type"] != "object")
            new_leaves = F.array_distinct(
                F.transform(leaf_fields, lambda field: field.dropFields("value"))
            )
            objects = F.flatten(
                F.array_compact(F.transform(fields, get_nodes_to_visit))
            )
            return record(
                {"leaves": F.concat(state["leaves"], new_leaves), "objects": objects}
            ).cast(_TRAVERSAL_STATE_TYPE)

        fields = F.flatten(
            F.array_compact(F.transform(state["objects"], extract_fields))
        )
        return F.when(
            F.size(state["objects"]) > 0,
            F.transform(F.array(fields), build_next_state)[0],
        ).otherwise(state)

    initial_state = F.struct(F.array(), F.array(F.struct(F.array(), document))).cast(
        _TRAVERSAL_STATE_TYPE
    )
    # Upper bound on depth: one level per object-valued field, plus one for the root and one for an array element.
    max_depth = F.regexp_count(document.cast("string"), F.lit(r":\{")) + 2
    return F.aggregate(F.sequence(F.lit(1), max_depth), initial_state, traverse_level)[
        "leaves"
    ]


def schema_paths(responses_df: DataFrame) -> DataFrame:
    """Return every path and JSON type in the feed, flagging those present in the first document."""
    shapes_df = materialize(
        document_shapes(responses_df).withColumn(
            "shape", F.monotonically_increasing_id()
        )
    )
    is_first = (
        F.col("first_document") == shapes_df.select(F.min("first_document")).scalar()
    )
    return (
        shapes_df.withColumn("is_first", is_first)
        .select("shape", "document_count", "is_first", F.inline("leaves"))
        # Keys containing dots can produce the same path twice in a document. Deduplicate to avoid double counting.
        .groupBy(
            "shape",
            "document_count",
            "is_first",
            F.array_join("keys", ".").alias("path"),
            "json_type",
        )
        .agg(
            F.min(
                F.when(F.col("json_type") == "list", F.array_join("keys", "_"))
            ).alias("child_table")
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("document_count").alias("document_count"),
            F.bool_or("is_first").alias("in_first_document"),
            F.min("child_table").alias("child_table"),
        )
    )


def schema_drift(
    responses_df: DataFrame, expected_schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Report schema drift by month, labeling paths as `missing`, `wrong_type` or `unexpected`.

    A JSON null is treated as an absent field.
    """
    expected_types = {
        ".".join(leaf.path): "list" if leaf.is_list else "string"
        for leaf in leaves(expected_schema)
    }
    expected_paths = F.lit(list(expected_types))
    type_by_path = F.map_from_arrays(
        expected_paths, F.lit(list(expected_types.values()))
    )

    def validate_leaf(leaf: Column) -> Column:
        path = F.array_join(leaf["keys"], ".")
        expected_type = F.try_element_at(type_by_path, path)
        issue = F.when(expected_type.isNull(), "unexpected").when(
            expected_type != leaf["json_type"], "wrong_type"
        )
        return record({"path": path, "issue": issue})

    present = F.transform(
        F.filter("leaves", lambda leaf: leaf["json_type"] != "null"), validate_leaf
    )
    missing_paths = F.array_except(expected_paths, present["path"])
    missing = F.transform(
        missing_paths, lambda path: record({"path": path, "issue": F.lit("missing")})
    )
    findings = F.concat(present, missing)
    return (
        document_shapes(responses_df)
        .select(
            "fetch_month",
            "document_count",
            "first_document",
            F.inline(F.array_distinct(findings)),
        )
        .filter(F.isnotnull("issue"))
        .groupBy("fetch_month", "path", "issue")
        .agg(
            F.sum("document_count").alias("document_count"),
            F.min("first_document.fetched_at").alias("first_fetched_at"),
        )
    )
