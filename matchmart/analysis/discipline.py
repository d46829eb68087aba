"""Discipline analyses: referee card rates, red card impact and suspensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.parsing import LENIENT
from matchmart.marts.results import card_is_home, parse_match_clock
from matchmart.operators.ordered import OrderedGroups, lead, running_sum
from matchmart.operators.pick import least_per_key
from matchmart.schemas import LEAGUE_SEASON, MATCH_ORDER
from matchmart.storage.scratch import materialize_if_large


def referee_season_profile(results_with_cards: DataFrame) -> DataFrame:
    """Aggregate cards by referee and league season, including the league-wide card rate for comparison."""
    count_cols = ["cards", "red_cards", "home_cards", "away_cards"]
    referee_totals = materialize_if_large(
        results_with_cards.groupBy(*LEAGUE_SEASON, "referee").agg(
            F.count("*").alias("match_count"),
            *[F.sum(name).alias(name) for name in count_cols]
        )
    )
    league_rate = (F.sum("cards") / F.sum("match_count")).alias(
        "league_cards_per_match"
    )
    return (
        referee_totals.filter(F.isnotnull("referee"))
        .withColumn("cards_per_match", F.col("cards") / F.col("match_count"))
        .join(
            materialize_if_large(
                referee_totals.groupBy(*LEAGUE_SEASON).agg(league_rate)
            ),
            LEAGUE_SEASON,
        )
    )


def red_card_impact(
    team_matches: DataFrame, goals: DataFrame, raw_cards: DataFrame
) -> DataFrame:
    """Count goals scored and conceded before and after each team's first red card in a match.

    `goals` is the output of `deduplicate_goals`. A goal at the same match time as the card counts as before it.
    """
    clock_cols = ["card_minute", "stoppage"]
    red_cards = raw_cards.filter(F.col("card") == football.RED_CARD).select(
        LENIENT.long("match_id").alias("match_id"),
        card_is_home().alias("is_home"),
        *parse_match_clock("card_minute")
    )
    first_red_cards = materialize_if_large(
        least_per_key(red_cards.dropna(), ["match_id", "is_home"], clock_cols)
    )
    timed_goals = goals.select(
        "match_id",
        F.col("is_home").alias("is_home_goal"),
        F.array("goal_minute", "stoppage").alias("goal_clock"),
    )
    is_team_goal = F.col("is_home_goal") == F.col("is_home")
    is_after_card = F.col("goal_clock") > F.array(*clock_cols)
    goal_conditions = {
        "scored_before": is_team_goal & ~is_after_card,
        "conceded_before": ~is_team_goal & ~is_after_card,
        "scored_after": is_team_goal & is_after_card,
        "conceded_after": ~is_team_goal & is_after_card,
    }
    goal_counts = (
        timed_goals.join(first_red_cards, "match_id")
        .groupBy("match_id", "is_home")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in goal_conditions.items()
            ]
        )
    )
    return (
        first_red_cards.join(team_matches, ["match_id", "is_home"])
        .join(goal_counts, ["match_id", "is_home"], "left")
        .fillna(0, list(goal_conditions))
        .select("match_id", "team_id", *clock_cols, *goal_conditions, "points")
    )


def card_suspensions(
    team_matches: DataFrame,
    appearances: DataFrame,
    cards: DataFrame,
    yellows_per_ban: int = 5,
) -> DataFrame:
    """Find suspensions triggered by a red card or accumulated yellow cards, and check whether they were served.

    A player's yellow cards accumulate per team and league season. `listed_next` indicates whether the player was
    listed for the team's next match in that league season despite the suspension.
    """
    team_season_key = [*LEAGUE_SEASON, "team_id"]
    appearances = materialize_if_large(appearances)
    bookings = (
        cards.filter(F.isnotnull("card_id"))
        .select("match_id", "player_id", "card_id", "card")
        .distinct()
        .groupBy("match_id", "player_id")
        .agg(
            F.count_if(F.col("card") == football.YELLOW_CARD).alias("yellows"),
            F.bool_or(F.col("card") == football.RED_CARD).alias("is_sent_off"),
        )
    )
    booked_appearances = appearances.join(bookings, ["match_id", "player_id"])
    reaches_yellow_limit = F.col("yellow_total") % yellows_per_ban < F.col("yellows")
    suspensions = (
        OrderedGroups.of(
            booked_appearances, [*team_season_key, "player_id"], MATCH_ORDER
        )
        .add(yellow_total=running_sum("yellows"))
        .rows.withColumn(
            "reason",
            F.when(F.col("is_sent_off"), "red").when(reaches_yellow_limit, "yellows"),
        )
        .filter(F.isnotnull("reason"))
    )
    schedule = (
        OrderedGroups.of(
            team_matches.select(*team_season_key, *MATCH_ORDER),
            team_season_key,
            MATCH_ORDER,
        )
        .add(next_match_id=lead("match_id"))
        .rows.select("match_id", "team_id", "next_match_id")
    )
    next_appearances = appearances.select(
        F.col("match_id").alias("next_match_id"),
        "team_id",
        "player_id",
        F.lit(True).alias("is_listed"),
    )
    listed_next = F.when(F.isnotnull("next_match_id"), F.isnotnull("is_listed")).alias(
        "listed_next"
    )
    return (
        suspensions.join(schedule, ["match_id", "team_id"])
        .join(next_appearances, ["next_match_id", "team_id", "player_id"], "left")
        .select(
            "match_id",
            "team_id",
            "player_id",
            "reason",
            "yellow_total",
            "next_match_id",
            listed_next,
        )
    )
