"""Anomaly detection that ranks matches for manual review by how atypical they are for their teams.

Each side of a match has several count signals. Each is compared with the team's baseline for that league
season, which is close to the league average for teams with few matches. Only counts above the baseline
are anomalous: too few goals, cards or players indicate missing data, which `matchmart.quality` reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.marts.results import team_results
from matchmart.operators.ordered import with_row_number
from matchmart.operators.reshape import record
from matchmart.schemas import LEAGUE_SEASON
from matchmart.storage.scratch import materialize, materialize_if_large

SIGNALS = ("goals", "late_goals", "cards", "rare_starters")

# Goals scored after this minute count as late.
LATE_MINUTE = 80

# A starter counts as rare if their start count is below this fraction of the highest in the team.
RARE_SHARE = 0.25

# Smoothing strength: the number of pseudo-matches at the league average included in each team's mean.
PRIOR_MATCHES = 10

_SIDE_KEYS = ["match_id", "team_id"]
_TEAM_SEASON = [*LEAGUE_SEASON, "team_id"]


def rank_unusual_matches(
    results_with_cards_df: DataFrame, goals_df: DataFrame, starts_df: DataFrame
) -> DataFrame:
    """Rank all results by anomaly score (`surprise`), reporting the top contributing signal as `reason`.

    The score is on the scale of standard deviations. `team_id`, `observed` and `expected` refer to the top
    contributing signal.
    """
    signals_df = materialize(
        _compute_signals(results_with_cards_df, goals_df, starts_df)
    )

    def score_signal(signal: str) -> Column:
        observed = F.col(signal)
        expected = F.col(f"usual_{signal}")
        deviance = _excess_deviance(observed, expected)
        fields = {
            "reason": F.lit(signal),
            "team_id": "team_id",
            "observed": observed,
            "expected": expected,
        }
        return record({"deviance": deviance, **fields})

    scored_df = (
        signals_df.join(
            materialize_if_large(_compute_signal_baselines(signals_df)), _TEAM_SEASON
        )
        .withColumn("finding", F.explode(F.array(*map(score_signal, SIGNALS))))
        .groupBy("match_id", "match_date", *LEAGUE_SEASON)
        .agg(
            F.round(F.sqrt(F.sum("finding.deviance")), 6).alias("surprise"),
            F.max("finding").alias("main"),
        )
    )
    ranked_df = with_row_number(
        scored_df, [], [F.desc("surprise"), "match_id"], "review_rank"
    )
    return ranked_df.select(
        "review_rank", *scored_df.drop("main").columns, "main.*"
    ).drop("deviance")


def _excess_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance if `observed` exceeds `expected`, otherwise 0."""
    deviance = 2 * (
        observed * F.log(F.try_divide(observed, expected)) - observed + expected
    )
    return F.greatest(F.when(observed > expected, deviance), F.lit(0.0))


def _compute_signals(
    results_with_cards_df: DataFrame, goals_df: DataFrame, starts_df: DataFrame
) -> DataFrame:
    """Compute the `SIGNALS` for each side of each result."""
    late_df = (
        goals_df.filter(F.col("goal_minute") > LATE_MINUTE)
        .groupBy(*_SIDE_KEYS)
        .agg(F.count("*").alias("late_goals"))
    )
    team_cards = F.when(F.col("is_home"), F.col("home_cards")).otherwise(
        F.col("away_cards")
    )
    return (
        team_results(results_with_cards_df, "home_cards", "away_cards")
        .withColumns({"goals": F.col("goals_for"), "cards": team_cards})
        .join(late_df, _SIDE_KEYS, "left")
        .join(_rare_starters(starts_df), _SIDE_KEYS, "left")
        .select("match_id", "match_date", *_TEAM_SEASON, *SIGNALS)
        .fillna(0)
    )


def _rare_starters(starts_df: DataFrame) -> DataFrame:
    """Count each side's starters who rarely start for the team that season, across all competitions."""
    squad_keys = ["league_year", "team_id"]
    starts_df = materialize_if_large(
        starts_df.select("match_id", *squad_keys, "player_id")
    )
    counts_df = materialize_if_large(
        starts_df.groupBy(*squad_keys, "player_id").agg(F.count("*").alias("starts"))
    )
    max_starts_df = materialize_if_large(
        counts_df.groupBy(*squad_keys).agg(F.max("starts").alias("most_starts"))
    )
    rare_df = counts_df.join(max_starts_df, squad_keys).filter(
        F.col("starts") < RARE_SHARE * F.col("most_starts")
    )
    rare_starts_df = starts_df.join(rare_df, [*squad_keys, "player_id"], "left_semi")
    return rare_starts_df.groupBy(*_SIDE_KEYS).agg(F.count("*").alias("rare_starters"))


def _compute_signal_baselines(df: DataFrame) -> DataFrame:
    """Compute each signal's mean per team season, smoothed towards the league average."""
    team_df = df.groupBy(*_TEAM_SEASON).agg(
        F.count("*").alias("played"),
        *[F.sum(signal).alias(signal) for signal in SIGNALS],
    )
    league_df = df.groupBy(*LEAGUE_SEASON).agg(
        *[F.avg(signal).alias(f"league_{signal}") for signal in SIGNALS]
    )

    def smoothed_mean(signal: str) -> Column:
        total = F.col(signal) + PRIOR_MATCHES * F.col(f"league_{signal}")
        return (total / (F.col("played") + PRIOR_MATCHES)).alias(f"usual_{signal}")

    return team_df.join(materialize_if_large(league_df), LEAGUE_SEASON).select(
        *_TEAM_SEASON, *map(smoothed_mean, SIGNALS)
    )
