"""Entity resolution queries that run on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.identity import matches, players, referees
from matchmart.marts import facts
from matchmart.marts.base import BaseTables
from matchmart.sources.tables import read_raw


def _load_squad_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    base = BaseTables.read(spark, data_dir)
    return players.build_squad_entries(
        base.results, facts.union_lineup_tables(base.raw)
    )


def resolve_unknown_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing player ids from lineup entries with the same team, season, shirt number and name."""
    return players.resolve_unknown_players(_load_squad_entries(spark, data_dir))


def player_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with multiple ids and map each id to a canonical id."""
    return players.player_id_clusters(_load_squad_entries(spark, data_dir))


def referee_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each referee spelling in a league to its canonical name and the rule that matched it."""
    return referees.merge_referee_names(
        BaseTables.read(spark, data_dir).results_with_cards
    )


def referee_name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cards per referee, merging names that differ by initials, case, country suffixes or typos."""
    return referees.sum_cards_by_referee(referee_spellings(spark, data_dir))


def near_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicate matches: pairs of match ids with nearly identical starting lineups."""
    return matches.near_duplicate_matches(
        facts.starting_lineups(read_raw(spark, data_dir))
    )
