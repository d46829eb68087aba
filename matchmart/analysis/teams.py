"""Team analyses: form, streaks, head-to-head records, home advantage, formations and coach tenures.

`team_matches` is the output of `team_results`, and `results` is the output of `match_results`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.parsing import LENIENT
from matchmart.marts.results import team_results
from matchmart.operators.ordered import (
    OrderedGroups,
    lead,
    with_run_number,
    collect_preceding,
    lag,
    running_count,
)
from matchmart.operators.subtotals import league_season_subtotals
from matchmart.schemas import MATCH_ORDER


def team_form(team_matches: DataFrame, window_size: int = 5) -> DataFrame:
    """For each match, compute each team's rest days and its form over the preceding `window_size` matches."""
    match_stats = F.struct("result", "points", "goals_for", "goals_against")
    history = OrderedGroups.of(team_matches, ["team_id"], MATCH_ORDER).add(
        recent=collect_preceding(match_stats, window_size),
        last_played=lag("match_date"),
    )

    def sum_recent(field: str) -> Column:
        return F.aggregate(
            F.col("recent")[field], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    return history.rows.select(
        "match_id",
        "team_id",
        "match_date",
        F.array_join("recent.result", "").alias("form"),
        *[
            sum_recent(field).alias(f"form_{field}")
            for field in ("points", "goals_for", "goals_against")
        ],
        F.datediff("match_date", "last_played").cast("bigint").alias("rest_days"),
    )


def team_streaks(team_matches: DataFrame) -> DataFrame:
    """Find each team's longest and current winning, unbeaten, losing and clean-sheet streaks."""
    conditions = {
        "winning": F.col("result") == "W",
        "unbeaten": F.col("result") != "L",
        "losing": F.col("result") == "L",
        "clean_sheet": F.col("goals_against") == 0,
    }
    # Gaps and islands: matches in the same streak share a running count of streak-breaking matches.
    history = OrderedGroups.of(team_matches, ["team_id"], MATCH_ORDER).add(
        **{kind: running_count(~cond) for kind, cond in conditions.items()},
        next_match=lead("match_id"),
    )
    with_streak_ids = history.rows.withColumns(
        {kind: F.when(cond, F.col(kind)) for kind, cond in conditions.items()}
    )
    streaks = (
        with_streak_ids.unpivot(
            ["team_id", "match_date", "next_match"],
            list(conditions),
            "kind",
            "interruptions",
        )
        .filter(F.isnotnull("interruptions"))
        .groupBy("team_id", "kind", "interruptions")
        .agg(
            F.count("*").alias("length"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.bool_or(F.isnull("next_match")).alias("is_current"),
        )
    )
    ranking_key = F.struct(
        F.col("length").alias("longest"),
        -F.col("interruptions"),
        "first_date",
        "last_date",
    )
    return (
        streaks.groupBy("team_id", "kind")
        .agg(
            F.max(ranking_key).alias("best"),
            F.max(F.when(F.col("is_current"), F.col("length")).otherwise(0)).alias(
                "current_length"
            ),
        )
        .select(
            "team_id",
            "kind",
            "best.longest",
            "best.first_date",
            "best.last_date",
            "current_length",
        )
    )


def head_to_head_records(team_matches: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of teams that have played each other. `team_a` has the lower ID."""
    result = F.col("result")
    winner = F.when(result == "W", F.col("team_id")).when(
        result == "L", F.col("opponent_id")
    )
    latest_match = F.max(F.struct(*MATCH_ORDER, winner.alias("winner")))
    return (
        team_matches.filter(F.col("team_id") < F.col("opponent_id"))
        .groupBy(F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b"))
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(result == "W").alias("a_wins"),
            F.count_if(result == "D").alias("draws"),
            F.count_if(result == "L").alias("b_wins"),
            F.sum("goals_for").alias("a_goals"),
            F.sum("goals_against").alias("b_goals"),
            latest_match["match_id"].alias("last_match_id"),
            latest_match["match_date"].alias("last_date"),
            latest_match["winner"].alias("last_winner_id"),
        )
    )


def home_advantage_totals(results: DataFrame) -> DataFrame:
    """Aggregate home wins and scoring by league season, with league and season subtotals and a grand total."""
    outcome = football.outcome()
    return league_season_subtotals(
        results,
        F.count("*").alias("match_count"),
        F.count_if(outcome == "HW").alias("home_wins"),
        F.count_if(outcome == "D").alias("draws"),
        F.count_if(outcome == "AW").alias("away_wins"),
        (F.count_if(outcome == "HW") / F.count("*")).alias("home_win_share"),
        F.avg("home_team_score").alias("home_goals_per_match"),
        F.avg("away_team_score").alias("away_goals_per_match"),
    )


def formation_matchups(results: DataFrame) -> DataFrame:
    """Aggregate results by team formation and opponent formation. Each match is counted once per team."""
    formation_cols = ["home_team_system", "away_team_system"]
    home_formation, away_formation = map(F.col, formation_cols)
    return (
        team_results(results.dropna(subset=formation_cols), *formation_cols)
        .groupBy(
            F.when(F.col("is_home"), home_formation)
            .otherwise(away_formation)
            .alias("team_system"),
            F.when(F.col("is_home"), away_formation)
            .otherwise(home_formation)
            .alias("opponent_system"),
        )
        .agg(
            F.count("*").alias("sides"),
            *football.result_counts(),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            F.avg("points").alias("points_per_match"),
        )
    )


def coach_tenures(team_matches: DataFrame, coaches: DataFrame) -> DataFrame:
    """Aggregate each team's results by coach tenure. `coaches` is the output of `union_coach_tables`.

    If a team lists several coaches for a match, the lowest ID is used. A match without an identified coach does not
    end a tenure.
    """
    match_coaches = (
        coaches.withColumns(
            {
                "match_id": LENIENT.long("match_id"),
                "coach_id": LENIENT.long("player_key"),
            }
        )
        .filter(football.is_identified("coach_id"))
        .groupBy("match_id", "is_home")
        .agg(F.min("coach_id").alias("coach_id"))
    )
    matches_with_coach = team_matches.join(
        match_coaches, ["match_id", "is_home"]
    ).select("team_id", *MATCH_ORDER, "coach_id", "result", "points")
    tenures = (
        with_run_number(
            matches_with_coach, ["team_id"], MATCH_ORDER, "coach_id", "tenure_no"
        )
        .groupBy("team_id", "tenure_no", "coach_id")
        .agg(
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.count("*").alias("matches_played"),
            F.count_if(F.col("result") == "W").alias("won"),
            F.sum("points").alias("points"),
            F.avg("points").alias("points_per_match"),
        )
    )
    ordered_tenures = OrderedGroups.of(tenures, ["team_id"], ["tenure_no"])
    return ordered_tenures.add(previous_points_per_match=lag("points_per_match")).rows
