"""Read and write the landing folder, which stores raw response bodies before parsing.

Two file layouts are supported. `land_bodies` writes large JSON Lines files, one line per response, to
avoid the small files problem. Tools outside Spark can instead write individual files named
`<response_id>.json`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.schemas import DOCUMENT_SCHEMA, RESPONSE_SCHEMA
from matchmart.session import configure_session
from matchmart.sources.responses import (
    HTTP_OK,
    sanitize_responses,
    is_good,
    rejected,
    with_documents,
)
from matchmart.storage.scratch import materialize, repartition_if_small
from matchmart.storage.warehouse import Table

_LANDING_SCHEMA = StructType([RESPONSE_SCHEMA["response_id"], RESPONSE_SCHEMA["body"]])


def land_bodies(responses: DataFrame, landing_dir: str) -> None:
    """Append every non-empty HTTP 200 response body to the landing folder, unmodified."""
    ok_responses = responses.filter(
        (F.col("status_code") == HTTP_OK) & (F.col("body") != "")
    )
    repartition_if_small(ok_responses.select(*_LANDING_SCHEMA.names)).write.mode(
        "append"
    ).json(landing_dir)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the bodies written by `land_bodies` as responses."""
    return _to_responses(
        configure_session(spark)
        .read.schema(_LANDING_SCHEMA)
        .json(landing_dir, mode="FAILFAST")
    )


def read_json_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the landing folder's `<response_id>.json` files as responses."""
    files = configure_session(spark).read.text(
        landing_dir, wholetext=True, pathGlobFilter="*.json"
    )
    response_id = F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    return _to_responses(
        files.select(response_id.alias("response_id"), F.col("value").alias("body"))
    )


def _to_responses(bodies: DataFrame) -> DataFrame:
    return bodies.withColumn("status_code", F.lit(HTTP_OK)).to(RESPONSE_SCHEMA)


def scan_landed(responses: DataFrame, quarantine: Table) -> DataFrame:
    """Parse the landed bodies with the declared schema and return a summary row per document.

    A corrupt body produces a single row with `doc_no` 0, and its text is written to `quarantine`.
    """
    parsed = sanitize_responses(with_documents(responses, DOCUMENT_SCHEMA))
    summaries = materialize(
        parsed.withColumn("documents", F.transform("documents", _summarize_document))
    )
    quarantine.overwrite(rejected(summaries).select("response_id", "reason", "body"))
    return (
        summaries.select("*", F.posexplode_outer("documents").alias("place", "outline"))
        .filter(F.isnotnull("place") | ~is_good())
        .select(
            "response_id",
            F.coalesce(F.col("place") + 1, F.lit(0)).cast("bigint").alias("doc_no"),
            (~is_good()).alias("is_corrupt"),
            "outline.*",
        )
    )


def _summarize_document(document: Column) -> Column:
    def count_elements(array_col: Column) -> Column:
        return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")

    string_fields = (
        "match_id",
        "match_date",
        "match_hometeam_name",
        "match_hometeam_score",
    )
    home = document["lineup"]["home"]
    away = document["lineup"]["away"]
    return F.struct(
        *[document[name].alias(name) for name in string_fields],
        count_elements(document["goalscorer"]).alias("goal_count"),
        count_elements(document["cards"]).alias("card_count"),
        (
            count_elements(home["starting_lineups"])
            + count_elements(away["starting_lineups"])
        ).alias("starter_count"),
    )
