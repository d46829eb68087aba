"""The live feed, which delivers a match again and again as it changes."""

from pyspark.sql import Column, DataFrame

from matchmart.functions.text import blank_to_null
from matchmart.operators.nested import flatten
from matchmart.operators.pick import greatest_per_key
from matchmart.schemas import MATCH_FIELDS

# Sort keys for the versions of a match, by event time and by arrival time.
VERSION_ORDER = ["fetched_at", "delivery_id"]
ARRIVAL_ORDER = ["received_at", "delivery_id"]


def has_match_id() -> Column:
    return blank_to_null("match_id").isNotNull()


def match_rows(deliveries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert each delivery to a row of the raw matches table, with `passthrough_cols` first."""
    return flatten(
        deliveries.select(*passthrough_cols, *MATCH_FIELDS), passthrough_cols
    )


def get_latest_versions(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` of each match's latest version, regardless of arrival order. They must include `match_id`."""
    versions = deliveries.filter(has_match_id()).select(*VERSION_ORDER, *fields)
    return greatest_per_key(versions, ["match_id"], VERSION_ORDER)


def get_latest_match_rows(deliveries: DataFrame) -> DataFrame:
    """Return each match's latest version as a row of the raw matches table."""
    return match_rows(get_latest_versions(deliveries, *MATCH_FIELDS))
