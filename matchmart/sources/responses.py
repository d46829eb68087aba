"""Classify feed responses and parse their documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchmart.functions.json_text import is_too_deep, parse_json_array
from matchmart.operators.reshape import evaluate_once
from matchmart.schemas import DOCUMENT_SCHEMA, prune_document_schema
from matchmart.storage.scratch import repartition_if_small

HTTP_OK = 200

# Name of the query parameter that holds the secret access key.
ACCESS_KEY = "APIkey"


def with_documents(
    responses: DataFrame, document_schema: DataType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Add an `outcome` column and the parsed `documents` array, which is null for unsuccessful responses.

    A response is successful (`ok`) if its status is 200 and its body is one complete JSON array.
    Failures are classified as `request_error` (no status), `http_error` or `bad_body`. A body nested too
    deeply for Spark to parse cannot be validated and is classified as `too_deep`.
    """
    status = F.col("status_code")
    documents = F.when(
        status == HTTP_OK, parse_json_array(F.col("body"), document_schema)
    )
    outcome = (
        F.when(status.isNull(), "request_error")
        .when(status != HTTP_OK, "http_error")
        .when(F.isnotnull("documents"), "ok")
        .when(is_too_deep(F.col("body")), "too_deep")
        .otherwise("bad_body")
    )
    return (
        repartition_if_small(responses)
        .select("*", evaluate_once({"documents": documents}))
        .withColumn("outcome", outcome)
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Apply `with_documents` with a minimal schema, for jobs that only count the documents."""
    return with_documents(responses, prune_document_schema("match_id"))


def is_good() -> Column:
    return F.col("outcome") == "ok"


def sanitize_responses(parsed: DataFrame) -> DataFrame:
    """Remove access keys from parsed responses and keep the body only for unsuccessful ones."""
    return parsed.drop("request_url").withColumns(
        {
            "error_text": redact_access_key("error_text"),
            "body": F.when(~is_good(), F.col("body")),
        }
    )


def explode_documents(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode successful responses into one row per document, with `passthrough_cols` first."""
    return parsed.select(*passthrough_cols, F.inline("documents"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the unsuccessful responses with their window, rejection reason, error text and body."""
    return (
        sanitize_responses(parsed)
        .filter(~is_good())
        .drop("documents")
        .withColumnRenamed("outcome", "reason")
    )


def redact_access_key(text: Column | str) -> Column:
    return F.regexp_replace(text, rf"{ACCESS_KEY}=[^&\s]*", f"{ACCESS_KEY}=***")


def request_log(responses: DataFrame) -> DataFrame:
    """Build one log record per attempt with its outcome and query parameters, excluding the access key."""
    query = F.get(F.split("request_url", r"\?", 2), 1)
    sanitized_params = F.filter(
        F.split(query, "&"), lambda param: ~param.startswith(f"{ACCESS_KEY}=")
    )
    return with_outcome(responses).select(
        "response_id",
        "fetched_at",
        "status_code",
        "outcome",
        F.when(is_good(), "INFO").otherwise("ERROR").alias("log_level"),
        F.array_size("documents").cast("bigint").alias("document_count"),
        F.array_join(sanitized_params, "&").alias("request_params"),
        redact_access_key("error_text").alias("message"),
    )
