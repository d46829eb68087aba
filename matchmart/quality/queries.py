"""Data quality audits and profiles, each computed from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.marts.base import BaseTables
from matchmart.marts.results import match_results
from matchmart.quality import completeness, keys, sketches, values
from matchmart.sources.tables import read_deliveries, read_raw, under_input_names
from matchmart.storage.warehouse import Warehouse


def raw_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that would fail a strict load or mart build, and quarantine their rows."""
    quarantine = Warehouse.temporary(spark).quarantine.table("raw_rows")
    quarantine.overwrite(
        values.find_invalid_rows(under_input_names(read_raw(spark, data_dir)))
    )
    return values.count_violations(quarantine.read())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and null fact table keys, distinguishing plain reloads from conflicting rows."""
    return keys.find_duplicate_keys(read_raw(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned match and player ids referenced by the fact tables."""
    return keys.find_orphan_keys(read_raw(spark, data_dir))


def coach_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches whose coach joins fan out, with the one coach to keep per side."""
    return keys.coach_fan_out(read_raw(spark, data_dir))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished matches whose listed goals do not add up to the final score."""
    base = BaseTables.read(spark, data_dir)
    return completeness.score_reconciliation(base.results, base.goals)


def lineup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-ups that are missing, incomplete or duplicated, or that share a player with the opponent."""
    base = BaseTables.read(spark, data_dir)
    return completeness.lineup_audit(base.results, base.lineups)


def season_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each league season has a result for every home and away pairing."""
    matches = read_raw(spark, data_dir)["matches"]
    return completeness.season_completeness(matches, match_results(matches))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players in line-ups per league season, league, season and overall."""
    base = BaseTables.read(spark, data_dir)
    sketch_table = Warehouse.temporary(spark).live.table("player_sketches")
    sketch_table.overwrite(sketches.player_sketches(base.results, base.lineups))
    return sketches.estimate_distinct_players(sketch_table.read())


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery delays per league, to decide how long to wait for late documents."""
    return sketches.estimate_delivery_delays(read_deliveries(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values, such as placeholder ids, in every column of the raw tables."""
    return sketches.estimate_frequent_values(
        under_input_names(read_raw(spark, data_dir))
    )
