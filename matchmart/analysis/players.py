"""Player analyses: season statistics, career history, transfers, teammate pairs and lineup rotation.

`appearances` is the output of `player_appearances`, and `starts` is the same data filtered to starters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.marts.facts import STARTING
from matchmart.operators.ordered import (
    OrderedGroups,
    with_row_number,
    with_run_number,
    lag,
)
from matchmart.operators.reshape import Fields, explode_alternatives, union_all
from matchmart.operators.skew import (
    gather,
    repartition_by_row_count,
    on_both_sides,
    assign_comparison_tiles,
)
from matchmart.schemas import LEAGUE_SEASON, MATCH_ORDER
from matchmart.storage.scratch import materialize, materialize_if_large

TILE_PLAYERS = 64
LINEUP_KEY = ["match_id", "team_id"]


def player_season_stats(
    results: DataFrame, lineups: DataFrame, goals: DataFrame, cards: DataFrame
) -> DataFrame:
    """Aggregate the lineup, goal and card facts to one row per player and league season.

    The three fact tables are unioned into player events so that only one join and one deduplication are needed.
    """

    def build_event(
        player_col: str, role: Column, event_id: Column | str, is_special: Column | str
    ) -> Fields:
        return {
            "player_id": player_col,
            "role": role,
            "event": event_id,
            "is_special": is_special,
        }

    own_goal = F.col("is_own_goal")
    not_special = F.lit(False)
    appearance = build_event(
        "player_id", F.lit("listed"), F.lit(""), F.col("player_type") == STARTING
    )
    goal = build_event(
        "scorer_player_id",
        F.when(own_goal, "own goal").otherwise("goal"),
        "goal_id",
        "is_penalty_kick",
    )
    assist = build_event(
        "assist_player_id", F.when(~own_goal, "assist"), "goal_id", not_special
    )
    card_type = F.when(
        F.col("card").isin(football.YELLOW_CARD, football.RED_CARD), F.col("card")
    )
    events = union_all(
        [
            lineups.select("match_id", explode_alternatives(appearance)),
            goals.select("match_id", explode_alternatives(goal, assist)),
            cards.select(
                "match_id",
                explode_alternatives(
                    build_event("player_id", card_type, "card_id", not_special)
                ),
            ),
        ]
    )

    def count_events(role: str, only_special: bool = False) -> Column:
        is_matching_event = (F.col("role") == role) & F.isnotnull("event")
        return F.count_if(
            is_matching_event & F.col("is_special")
            if only_special
            else is_matching_event
        )

    return (
        repartition_by_row_count(
            events.filter(
                football.is_identified("player_id") & F.isnotnull("match_id")
            ),
            "match_id",
        )
        .join(results, "match_id")
        .groupBy("match_id", *LEAGUE_SEASON, "player_id", "role", "event")
        .agg(F.bool_or("is_special").alias("is_special"))
        .groupBy(*LEAGUE_SEASON, "player_id")
        .agg(
            count_events("listed").alias("appearances"),
            count_events("listed", only_special=True).alias("starts"),
            count_events("goal").alias("goals"),
            count_events("goal", only_special=True).alias("penalty_goals"),
            count_events("own goal").alias("own_goals"),
            count_events("assist").alias("assists"),
            count_events(football.YELLOW_CARD).alias("yellow_cards"),
            count_events(football.RED_CARD).alias("red_cards"),
        )
    )


def _team_spells(appearances: DataFrame) -> DataFrame:
    player_matches = appearances.select("player_id", *MATCH_ORDER, "team_id", "started")
    return (
        with_run_number(
            player_matches,
            ["player_id"],
            [*MATCH_ORDER, "team_id"],
            "team_id",
            "spell_no",
        )
        .groupBy("player_id", "spell_no", "team_id")
        .agg(
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.count("*").alias("appearances"),
            F.count_if("started").alias("starts"),
            F.max("changed_from").alias("from_team_id"),
        )
    )


def player_team_spells(appearances: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for a team into spells. Rejoining a team starts a new spell."""
    return _team_spells(appearances).drop("from_team_id")


def transfer_flows(appearances: DataFrame) -> DataFrame:
    """Count transfers inferred from lineups, and returns to a former team, by source and destination team."""
    spells = with_row_number(
        _team_spells(appearances), ["player_id", "team_id"], ["spell_no"], "stay_no"
    )
    return (
        spells.filter(F.isnotnull("from_team_id"))
        .groupBy("from_team_id", F.col("team_id").alias("to_team_id"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("player_id").alias("players"),
            F.count_if(F.col("stay_no") > 1).alias("return_moves"),
            F.min("first_date").alias("first_date"),
            F.max("first_date").alias("last_date"),
        )
    )


def teammate_pairs(starts: DataFrame, team_matches: DataFrame) -> DataFrame:
    """Count shared starts for each pair of teammates, and aggregate the team's results in those matches.

    Pairs are generated only within a team's starting lineup for a match, and every pair appears in the output.
    Each team's lineups are co-located first so that pairs are partially aggregated before the shuffle.
    Lineups with more than `TILE_PLAYERS` starters are split into tiles and distributed across tasks to limit skew.
    """
    sum_cols = ["points", "goals_for", "goals_against"]
    starters = materialize(starts.select(*LINEUP_KEY, "player_id"))
    tiles = assign_comparison_tiles(
        on_both_sides(starters), LINEUP_KEY, "is_left", "player_id", TILE_PLAYERS
    )
    left, right = (
        F.collect_list(F.when(F.col("is_left") == is_left, F.col("player_id")))
        for is_left in (True, False)
    )
    lineup_tiles = (
        tiles.groupBy(*LINEUP_KEY, "tile")
        .agg(left.alias("left"), right.alias("right"))
        .join(team_matches.select(*LINEUP_KEY, "match_date", *sum_cols), LINEUP_KEY)
    )
    return (
        gather(lineup_tiles, "team_id", "tile")
        .withColumn("player_a", F.explode("left"))
        .withColumn("player_b", F.explode("right"))
        .filter(F.col("player_a") < F.col("player_b"))
        .groupBy("team_id", "player_a", "player_b")
        .agg(
            F.count("*").alias("starts_together"),
            *[F.sum(name).alias(name) for name in sum_cols],
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )


def lineup_rotation(starts: DataFrame) -> DataFrame:
    """Count the starters each team retained, added and dropped between consecutive matches."""
    starts = materialize_if_large(starts.select(*LINEUP_KEY, "match_date", "player_id"))
    starter_counts = starts.groupBy(*LINEUP_KEY, "match_date").agg(
        F.count("*").alias("starters")
    )
    lineups = materialize_if_large(
        OrderedGroups.of(starter_counts, ["team_id"], MATCH_ORDER)
        .add(previous_match_id=lag("match_id"), previous_starters=lag("starters"))
        .rows
    )
    previous_starts = starts.select(
        F.col("match_id").alias("previous_match_id"), "team_id", "player_id"
    )
    retained_per_lineup = (
        starts.join(lineups.select(*LINEUP_KEY, "previous_match_id"), LINEUP_KEY)
        .join(previous_starts, previous_starts.columns, "left_semi")
        .groupBy(*LINEUP_KEY)
        .agg(F.count("*").alias("stayers"))
    )
    retained_count = F.when(
        F.isnotnull("previous_match_id"), F.coalesce("stayers", F.lit(0))
    )
    return lineups.join(retained_per_lineup, LINEUP_KEY, "left").select(
        *LINEUP_KEY,
        "starters",
        "previous_match_id",
        retained_count.alias("kept"),
        (F.col("starters") - retained_count).alias("brought_in"),
        (F.col("previous_starters") - retained_count).alias("left_out"),
    )
