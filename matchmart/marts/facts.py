"""The four fact tables: raw rows renamed to business column names and cast to types, without deduplication."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.parsing import LENIENT, ValueParser, extract_stoppage_time
from matchmart.operators.reshape import union_all
from matchmart.schemas import MATCH_FIELDS, SIDES
from matchmart.sources.tables import Tables
from matchmart.storage.scratch import materialize_if_large

# The `player_type` value for each of the feed's two player lists.
STARTING = "STARTING"
PLAYER_TYPES = {"starting_lineups": STARTING, "substitutes": "SUBSTITUTE"}

# Per-side score column suffixes, mapped from mart name to feed name.
SCORE_COLUMNS = {
    "score": "score",
    "ht_score": "halftime_score",
    "et_score": "extra_score",
    "penalty_score": "penalty_score",
    "ft_score": "ft_score",
}


def natural_key(*parts: Column | str) -> Column:
    """Build a hyphen-separated key from `parts`. The key is null if any part is null."""
    return F.concat(*[token for part in parts for token in (F.lit("-"), part)][1:])


def typed_matches(matches: DataFrame, read: ValueParser = LENIENT) -> DataFrame:
    """Rename and cast the raw match columns to the `fact_matches` schema. Extra columns are appended unchanged."""
    extra_columns = [name for name in matches.columns if name not in MATCH_FIELDS]
    return matches.select(*_match_columns(read), *extra_columns)


@cache
def _match_columns(read: ValueParser) -> tuple[Column | str, ...]:
    return (
        *[
            read.long(name).alias(name)
            for name in ("match_id", "country_id", "league_id")
        ],
        "match_status",
        read.date("match_date").alias("match_date"),
        read.time("match_time").alias("match_time"),
        *[read.long(f"match_{side}team_id").alias(f"{side}_team_id") for side in SIDES],
        *[
            read.long(f"match_{side}team_{feed_name}").alias(f"{side}_team_{name}")
            for name, feed_name in SCORE_COLUMNS.items()
            for side in SIDES
        ],
        *[
            F.col(f"match_{side}team_system").alias(f"{side}_team_system")
            for side in SIDES
        ],
        read.long("match_round").alias("match_round"),
        F.col("match_stadium").alias("stadium"),
        F.col("match_referee").alias("referee"),
        "league_year",
    )


def union_lineup_tables(
    raw: Tables, list_names: Iterable[str] = tuple(PLAYER_TYPES)
) -> DataFrame:
    """Union the raw home and away lineup tables, adding `player_type` and `is_home`."""
    return union_all(
        raw[f"lineup_{side}_{list_name}"].withColumns(
            {
                "player_type": F.lit(PLAYER_TYPES[list_name]),
                "is_home": F.lit(side == "home"),
            }
        )
        for list_name in list_names
        for side in SIDES
    )


def union_coach_tables(raw: Tables) -> DataFrame:
    """Union the raw home and away coach tables, adding `is_home`."""
    return union_all(
        raw[f"lineup_{side}_coach"].withColumn("is_home", F.lit(side == "home"))
        for side in SIDES
    )


def aggregate_coaches_per_match(raw: Tables) -> DataFrame:
    """Return the coach row count and the lowest identified coach id for each raw `match_id` and side.

    `fan_out` is the number of `fact_matches` rows that the coach joins produce for each raw row of the match.
    """
    coaches = union_coach_tables(raw).withColumn("coach_id", LENIENT.long("player_key"))
    side_filters = {"home": F.col("is_home"), "away": ~F.col("is_home")}
    valid_coach_id = F.when(football.is_identified("coach_id"), F.col("coach_id"))
    counts = coaches.groupBy("match_id").agg(
        *[F.count_if(side_filters[side]).alias(f"{side}_coach_rows") for side in SIDES],
        *[
            F.min(F.when(side_filters[side], valid_coach_id)).alias(f"{side}_coach_id")
            for side in SIDES
        ],
    )
    home_fan_out, away_fan_out = (
        F.greatest(f"{side}_coach_rows", F.lit(1)) for side in SIDES
    )
    return counts.filter(F.isnotnull("match_id")).withColumn(
        "fan_out", home_fan_out * away_fan_out
    )


def fact_matches(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return one row per raw match row, home coach and away coach. Two coaches on one side duplicate the match."""
    matches = raw["matches"]
    for side in SIDES:
        coach_id = read.long("player_key").alias(f"{side}_coach_id")
        matches = matches.join(raw[f"lineup_{side}_coach"], "match_id", "left").select(
            *matches.columns, coach_id
        )
    return typed_matches(matches, read).withColumn("outcome", football.outcome())


def fact_matches_one_coach(raw: Tables) -> DataFrame:
    """Build `fact_matches` with one row per raw match row, keeping each side's lowest identified coach id."""
    coaches = materialize_if_large(
        aggregate_coaches_per_match(raw).select(
            "match_id", "home_coach_id", "away_coach_id"
        )
    )
    matches = raw["matches"].join(coaches, "match_id", "left")
    return typed_matches(matches).withColumn("outcome", football.outcome())


def fact_matches_with_counts(raw: Tables) -> DataFrame:
    """Build `fact_matches`, counting duplicate coach rows in `copies` instead of emitting extra rows."""
    matches = raw["matches"].withColumn("copies", F.lit(1))
    for side in SIDES:
        coach_id = LENIENT.long("player_key").alias(f"{side}_coach_id")
        coach_counts = materialize_if_large(
            raw[f"lineup_{side}_coach"].groupBy("match_id", coach_id).count()
        )
        copies = F.col("copies") * F.coalesce("count", F.lit(1))
        matches = (
            matches.join(coach_counts, "match_id", "left")
            .withColumn("copies", copies)
            .drop("count")
        )
    return typed_matches(matches).withColumn("outcome", football.outcome())


def weighted_matches(raw: Tables) -> DataFrame:
    """Return each raw match row once, typed and without coaches, with its `fact_matches` row count as `copies`."""
    fan_outs = materialize_if_large(
        aggregate_coaches_per_match(raw)
        .filter(F.col("fan_out") > 1)
        .select("match_id", "fan_out")
    )
    matches = raw["matches"].join(fan_outs, "match_id", "left")
    return (
        typed_matches(matches)
        .withColumn("copies", F.coalesce("fan_out", F.lit(1)))
        .drop("fan_out")
    )


def fact_match_goalscorers(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return one row per raw goal. If both sides list a player, the home player takes precedence."""
    scorer_id = F.coalesce("home_scorer_id", "away_scorer_id")
    scorer_names = F.concat_ws(" ", "home_scorer", "away_scorer")
    return raw["goalscorer"].select(
        natural_key("match_id", scorer_id, "score").alias("goal_id"),
        read.long("match_id").alias("match_id"),
        read.long(scorer_id).alias("scorer_player_id"),
        read.long(F.coalesce("home_assist_id", "away_assist_id")).alias(
            "assist_player_id"
        ),
        "score",
        scorer_names.contains(football.OWN_GOAL_MARKER).alias("is_own_goal"),
        F.col("info").eqNullSafe(football.PENALTY).alias("is_penalty_kick"),
        read.minute("time").alias("goal_time"),
        read.stoppage("time").alias("goal_stoppage_time"),
        extract_stoppage_time("time").isNotNull().alias("is_stoppage_time_goal"),
        F.when(scorer_id.isNotNull(), F.isnotnull("home_scorer_id")).alias(
            "is_home_goal"
        ),
        football.half("score_info_time").alias("half"),
    )


def fact_match_player_lineups(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return one row per raw starter or substitute, for both sides."""
    return _cast_lineups(union_lineup_tables(raw), read)


def starting_lineups(raw: Tables) -> DataFrame:
    """Return the `fact_match_player_lineups` rows for starters only."""
    return _cast_lineups(union_lineup_tables(raw, ["starting_lineups"]), LENIENT)


def _cast_lineups(lineups: DataFrame, read: ValueParser) -> DataFrame:
    return lineups.select(
        natural_key("match_id", "player_key").alias("player_lineup_id"),
        read.long("match_id").alias("match_id"),
        read.long("player_key").alias("player_id"),
        read.integer("lineup_position").alias("lineup_position"),
        "player_type",
        F.col("is_home").alias("is_home_lineup"),
    )


def fact_match_cards(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return one row per raw card. If both sides list a player, the away player takes precedence."""
    player_id = F.coalesce("away_player_id", "home_player_id")
    return raw["cards"].select(
        natural_key("match_id", player_id, "time", "card").alias("card_id"),
        read.long("match_id").alias("match_id"),
        read.long(player_id).alias("player_id"),
        "card",
        football.half("score_info_time").alias("half"),
        "time",
    )
