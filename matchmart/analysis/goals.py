"""Goal analyses: timing, comebacks, top scorers and assist partnerships."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.marts.dimensions import get_players_by_id
from matchmart.marts.facts import fact_match_goalscorers
from matchmart.marts.results import team_id_for_side, team_results
from matchmart.operators.ordered import with_rank
from matchmart.operators.reshape import Fields, record
from matchmart.schemas import LEAGUE_SEASON
from matchmart.sources.tables import Tables
from matchmart.storage.scratch import materialize

# Regular time has six 15-minute buckets; all of extra time goes into a seventh.
LAST_QUARTER_HOUR = 7


def comeback_points(results: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compute points recovered after trailing and dropped after leading, per team and league season.

    Matches whose goal events do not reconcile with the final score are excluded, as their timeline is unreliable.
    """
    home_lead = F.col("home_goals") - F.col("away_goals")
    match_summaries = timeline.groupBy("match_id").agg(
        F.max("home_goals").alias("home_goals"),
        F.max("away_goals").alias("away_goals"),
        F.max(home_lead).alias("best_home_lead"),
        F.max(-home_lead).alias("best_away_lead"),
    )
    reconciled_matches = (
        results.join(match_summaries, "match_id", "left")
        .fillna(0, match_summaries.columns[1:])
        .filter(F.col("home_goals") == F.col("home_team_score"))
        .filter(F.col("away_goals") == F.col("away_team_score"))
    )
    home_led = F.col("best_home_lead") > 0
    away_led = F.col("best_away_lead") > 0
    team_led = F.when(F.col("is_home"), home_led).otherwise(away_led)
    team_trailed = F.when(F.col("is_home"), away_led).otherwise(home_led)
    return (
        team_results(reconciled_matches, "best_home_lead", "best_away_lead")
        .groupBy(*LEAGUE_SEASON, "team_id")
        .agg(
            F.count("*").alias("complete_matches"),
            F.count_if(team_trailed).alias("trailed"),
            F.count_if(team_led).alias("led"),
            F.count_if(team_trailed & (F.col("result") == "W")).alias("comeback_wins"),
            F.sum(F.when(team_trailed, F.col("points")).otherwise(0)).alias(
                "points_recovered"
            ),
            F.sum(
                F.when(team_led, football.WIN_POINTS - F.col("points")).otherwise(0)
            ).alias("points_dropped"),
        )
    )


def goal_timing_profile(timeline: DataFrame) -> DataFrame:
    """Count goals per league season in 15-minute buckets. Stoppage-time goals are bucketed by their base minute."""
    quarter_hour = F.least(
        F.greatest(F.ceil(F.col("goal_minute") / 15), F.lit(1)),
        F.lit(LAST_QUARTER_HOUR),
    )
    profile = timeline.groupBy(
        *LEAGUE_SEASON, quarter_hour.cast("int").alias("quarter_hour")
    ).agg(
        F.count("*").alias("goals"),
        F.count_if("is_home").alias("home_side_goals"),
        F.count_if(F.col("stoppage") > 0).alias("stoppage_goals"),
        F.count_if(F.col("home_goals") == F.col("away_goals")).alias("equalisers"),
    )
    # Window partitions are small: each league season has at most seven rows after aggregation.
    total_goals = F.sum("goals").over(Window.partitionBy(*LEAGUE_SEASON))
    return profile.withColumn("goal_share", F.col("goals") / total_goals)


def _credited_goals(goals: DataFrame) -> DataFrame:
    """Filter `fact_match_goalscorers` to goals with an identified scorer, excluding own goals."""
    return goals.filter(
        F.isnotnull("goal_id")
        & ~F.col("is_own_goal")
        & football.is_identified("scorer_player_id")
    )


def season_top_scorers(
    results: DataFrame, raw_tables: Tables, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` scorers per league season, including ties, with the team each scored the most goals for."""
    scorer_key = [*LEAGUE_SEASON, "player_id"]
    # Reloads can attribute the same goal to both teams. Count it for each team, but only once for the player.
    goals_by_team = (
        _credited_goals(fact_match_goalscorers(raw_tables))
        .join(results, "match_id")
        .groupBy(
            "match_id",
            "goal_id",
            *LEAGUE_SEASON,
            F.col("scorer_player_id").alias("player_id")
        )
        .agg(
            F.array(
                F.min(team_id_for_side("is_home_goal")),
                F.max(team_id_for_side("is_home_goal")),
            ).alias("teams")
        )
        .select(
            *scorer_key,
            F.posexplode(F.array_distinct("teams")).alias("repeat", "team_id")
        )
        .groupBy(*scorer_key, "team_id")
        .agg(
            F.count("*").alias("team_goals"),
            F.count_if(F.col("repeat") == 0).alias("goals"),
        )
    )
    scorer_totals = goals_by_team.groupBy(*scorer_key).agg(
        F.min_by("team_id", F.struct(-F.col("team_goals"), "team_id")).alias("team_id"),
        F.sum("goals").alias("goals"),
    )
    ranked = with_rank(
        scorer_totals, LEAGUE_SEASON, "goals", "player_id", "scorer_rank"
    )
    top_scorers = materialize(ranked.filter(F.col("scorer_rank") <= top_n))
    enriched = top_scorers.join(
        get_players_by_id(raw_tables, top_scorers.select("player_id")),
        "player_id",
        "left",
    )
    return enriched.select(
        *scorer_key, "scorer_rank", "player_name", "team_id", "goals"
    )


def assist_partnerships(goals: DataFrame) -> DataFrame:
    """Count assists in both directions for each provider-scorer pair, and rank each scorer's providers."""
    provider_id = F.col("assist_player_id")
    scorer_id = F.col("scorer_player_id")
    # Aggregate both directions under one canonical pair key to avoid a self-join for the reverse counts.
    goals_by_match = (
        _credited_goals(goals)
        .filter(
            F.isnotnull("match_id")
            & football.is_identified("assist_player_id")
            & (provider_id != scorer_id)
        )
        .groupBy(
            F.least(provider_id, scorer_id).alias("low"),
            F.greatest(provider_id, scorer_id).alias("high"),
            (provider_id < scorer_id).alias("from_low"),
            "match_id",
        )
        .agg(F.count_distinct("goal_id").alias("goals"))
    )

    def build_fields(
        provider_col: str, scorer_col: str, matches_direction: Column
    ) -> Fields:
        return {
            "assist_player_id": provider_col,
            "scorer_player_id": scorer_col,
            "goals": F.sum(F.when(matches_direction, F.col("goals")).otherwise(0)),
            "match_count": F.count_if(matches_direction),
            "goals_returned": F.sum(
                F.when(matches_direction, 0).otherwise(F.col("goals"))
            ),
        }

    from_low = F.col("from_low")
    directions = F.array(
        record(build_fields("low", "high", from_low)),
        record(build_fields("high", "low", ~from_low)),
    )
    pairs = (
        goals_by_match.groupBy("low", "high")
        .agg(directions.alias("both_ways"))
        .select(F.inline("both_ways"))
    )
    return with_rank(
        pairs.filter(F.col("goals") > 0),
        ["scorer_player_id"],
        "goals",
        "assist_player_id",
        "provider_rank",
    )
