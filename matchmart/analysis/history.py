"""Change history for matches and teams. The marts store only one version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT
from matchmart.functions.text import blank_to_null
from matchmart.marts.dimensions import extract_team_records
from matchmart.operators.ordered import OrderedGroups, lag
from matchmart.operators.pick import least_per_key
from matchmart.operators.reshape import explode_alternatives, record
from matchmart.sources.deliveries import VERSION_ORDER, has_match_id

TRACKED_FIELDS = (
    "match_status",
    "match_date",
    "match_time",
    "match_hometeam_score",
    "match_awayteam_score",
    "match_referee",
)


def match_change_feed(
    deliveries: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per change to any of `fields` between consecutive versions of a match."""
    values = record({name: blank_to_null(name) for name in fields})
    versions = (
        deliveries.filter(has_match_id())
        .select("match_id", *VERSION_ORDER, values.alias("new"))
        .distinct()
    )
    comparisons = [
        {
            "field_name": F.lit(name),
            "old_value": F.col("old")[name],
            "new_value": F.col("new")[name],
        }
        for name in fields
    ]
    return (
        OrderedGroups.of(versions, ["match_id"], VERSION_ORDER)
        .add(old=lag("new"))
        .rows.filter(F.col("old") != F.col("new"))
        .select("*", explode_alternatives(*comparisons))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "delivery_id",
            "field_name",
            "match_id",
            "fetched_at",
            "old_value",
            "new_value",
        )
    )


def team_name_history(matches: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of team names and badges, each valid from its first match until the next version."""
    team_records = extract_team_records(matches).select(
        LENIENT.long("team_id").alias("team_id"),
        LENIENT.date("match_date").alias("day"),
        "team_name",
        "badge",
    )
    valid_records = team_records.dropna(subset=["team_id", "day", "team_name"])
    daily_records = least_per_key(
        valid_records, ["team_id", "day"], ["team_name", "badge"], nulls_high=True
    )
    # Window partitions are small: each team has at most one row per calendar day after deduplication.
    team_window = Window.partitionBy("team_id").orderBy("day")
    attributes = F.struct("team_name", "badge")
    return (
        daily_records.withColumn(
            "is_new", ~attributes.eqNullSafe(F.lag(attributes).over(team_window))
        )
        .filter("is_new")
        .select(
            "team_id",
            F.row_number().over(team_window).cast("bigint").alias("version_no"),
            "team_name",
            "badge",
            F.col("day").alias("valid_from"),
            F.lead("day").over(team_window).alias("valid_to"),
        )
    )
