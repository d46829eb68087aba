"""Feed constants and column expressions for football rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal values used by the feed. They are matched exactly.
FINISHED = "Finished"
POSTPONED = "Postponed"
HALF_TIME = "Half Time"
FIRST_HALF = "1st Half"
SECOND_HALF = "2nd Half"
PENALTY = "Penalty"
OWN_GOAL_MARKER = "(o.g)"
YELLOW_CARD = "yellow card"
RED_CARD = "red card"

# Sentinel key for people who have no id in the feed.
UNKNOWN_PERSON_ID = 0

WIN_POINTS = 3
DRAW_POINTS = 1


def _compare_scores(
    score_col: str, opponent_col: str, win: str | int, draw: str | int, loss: str | int
) -> Column:
    score = F.col(score_col)
    opponent_score = F.col(opponent_col)
    return (
        F.when(score > opponent_score, win)
        .when(score == opponent_score, draw)
        .when(score < opponent_score, loss)
    )


def outcome(
    home_score: str = "home_team_score", away_score: str = "away_team_score"
) -> Column:
    """Return `HW`, `D` or `AW` for a home win, draw or away win, or null if a score is missing."""
    return _compare_scores(home_score, away_score, "HW", "D", "AW")


def result(
    goals_for: str = "goals_for", goals_against: str = "goals_against"
) -> Column:
    """Return `W`, `D` or `L` from one team's perspective, or null if a score is missing."""
    return _compare_scores(goals_for, goals_against, "W", "D", "L")


def points(
    goals_for: str = "goals_for", goals_against: str = "goals_against"
) -> Column:
    """Return the league points earned, or null if a score is missing."""
    return _compare_scores(goals_for, goals_against, WIN_POINTS, DRAW_POINTS, 0).cast(
        "bigint"
    )


def result_counts() -> list[Column]:
    """Return the `won`, `draw` and `lost` count aggregates over a `result` column."""
    result_codes = {"won": "W", "draw": "D", "lost": "L"}
    return [
        F.count_if(F.col("result") == code).alias(name)
        for name, code in result_codes.items()
    ]


def half(period: str) -> Column:
    """Return 1 or 2 for the two halves, or null for any other period, including extra time."""
    return F.when(F.col(period) == FIRST_HALF, 1).when(F.col(period) == SECOND_HALF, 2)


def is_finished() -> Column:
    return F.col("match_status") == FINISHED


def is_in_play() -> Column:
    """Check whether a match is in progress, meaning its status is half time or the current minute."""
    status = F.col("match_status")
    return (status == HALF_TIME) | status.rlike(r"\A[0-9]+\z")


def is_identified(person_id: str) -> Column:
    """Check that a parsed player or coach id is neither null nor `UNKNOWN_PERSON_ID`."""
    return F.col(person_id).isNotNull() & (F.col(person_id) != UNKNOWN_PERSON_ID)


def standings_order() -> list[Column]:
    """Return the sort order for league standings, with team name and id as the final tiebreakers."""
    return [
        F.desc_nulls_first("points"),
        (F.col("goals_scored") - F.col("goals_conceded")).desc_nulls_first(),
        F.desc_nulls_first("goals_scored"),
        F.asc_nulls_last("goals_conceded"),
        F.desc_nulls_first("won"),
        F.asc_nulls_last("team_name"),
        F.asc("team_id"),
    ]
