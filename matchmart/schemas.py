"""Schemas for the feed's documents and the raw tables derived from them."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SIDES = ("home", "away")
LEAGUE_SEASON = ["league_id", "league_year"]
# Sort key for league seasons. Sorting by year first clusters the active seasons into a few files.
SEASON_ORDER = ["league_year", "league_id"]
MATCH_ORDER = ["match_date", "match_id"]

# Maximum length, in characters, of a raw column in a warehouse that limits string length.
TEXT_WIDTH = 255

# The feed's field names for a match, a goal, a card, a lineup player and a coach.
MATCH_FIELDS = (
    "match_id",
    "country_id",
    "country_name",
    "league_id",
    "league_year",
    "match_date",
    "match_time",
    "match_status",
    "match_round",
    "match_hometeam_id",
    "match_hometeam_name",
    "team_home_badge",
    "match_hometeam_score",
    "match_hometeam_halftime_score",
    "match_hometeam_ft_score",
    "match_hometeam_extra_score",
    "match_hometeam_penalty_score",
    "match_hometeam_system",
    "match_awayteam_id",
    "match_awayteam_name",
    "team_away_badge",
    "match_awayteam_score",
    "match_awayteam_halftime_score",
    "match_awayteam_ft_score",
    "match_awayteam_extra_score",
    "match_awayteam_penalty_score",
    "match_awayteam_system",
    "match_stadium",
    "match_referee",
)
GOAL_FIELDS = (
    "time",
    "home_scorer",
    "home_scorer_id",
    "home_assist_id",
    "away_scorer",
    "away_scorer_id",
    "away_assist_id",
    "score",
    "info",
    "score_info_time",
)
CARD_FIELDS = ("time", "card", "home_player_id", "away_player_id", "score_info_time")
PLAYER_FIELDS = ("player_key", "lineup_player", "lineup_number", "lineup_position")
COACH_FIELDS = ("player_key", "lineup_player")
STATISTIC_FIELDS = ("type", "home", "away")


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


def _struct_array(names: Iterable[str]) -> ArrayType:
    return ArrayType(_struct(**_string_fields(names)))


def _child_table_schema(names: Iterable[str]) -> StructType:
    return _struct(**_string_fields(names), match_id=StringType())


_TEAM_LINEUP_SCHEMA = _struct(
    starting_lineups=_struct_array(PLAYER_FIELDS),
    substitutes=_struct_array(PLAYER_FIELDS),
    coach=_struct_array(PLAYER_FIELDS),
)
_MATCH_NESTED_FIELDS = {
    "goalscorer": _struct_array(GOAL_FIELDS),
    "cards": _struct_array(CARD_FIELDS),
    "lineup": _struct(home=_TEAM_LINEUP_SCHEMA, away=_TEAM_LINEUP_SCHEMA),
}

MATCH_SCHEMA = _struct(**_string_fields(MATCH_FIELDS))
MATCH_WITH_STATISTICS_SCHEMA = _struct(
    **_string_fields(MATCH_FIELDS), statistics=_struct_array(STATISTIC_FIELDS)
)

# One element of the JSON array in a response body.
DOCUMENT_SCHEMA = _struct(**_string_fields(MATCH_FIELDS), **_MATCH_NESTED_FIELDS)

# One version of a match from the live feed.
DELIVERY_SCHEMA = _struct(
    delivery_id=LongType(),
    fetched_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    **_string_fields(MATCH_FIELDS),
    venue=_struct(
        city=StringType(),
        capacity=IntegerType(),
        pitch=_struct(surface=StringType(), covered=BooleanType()),
    ),
    **_MATCH_NESTED_FIELDS,
)

# One attempt to pull a league's date window.
RESPONSE_SCHEMA = _struct(
    response_id=LongType(),
    request_id=LongType(),
    league_id=StringType(),
    date_from=DateType(),
    date_to=DateType(),
    request_url=StringType(),
    fetched_at=TimestampNTZType(),
    status_code=IntegerType(),
    error_text=StringType(),
    body=StringType(),
)

RAW_TABLE_SCHEMAS = {
    "matches": MATCH_SCHEMA,
    "goalscorer": _child_table_schema(GOAL_FIELDS),
    "cards": _child_table_schema(CARD_FIELDS),
    "lineup_home_starting_lineups": _child_table_schema(PLAYER_FIELDS),
    "lineup_away_starting_lineups": _child_table_schema(PLAYER_FIELDS),
    "lineup_home_substitutes": _child_table_schema(PLAYER_FIELDS),
    "lineup_away_substitutes": _child_table_schema(PLAYER_FIELDS),
    "lineup_home_coach": _child_table_schema(COACH_FIELDS),
    "lineup_away_coach": _child_table_schema(COACH_FIELDS),
}


def prune_document_schema(*field_names: str) -> StructType:
    """Return a subset of `DOCUMENT_SCHEMA`, for jobs that need only some fields of each document."""
    return StructType([DOCUMENT_SCHEMA[name] for name in field_names])
