"""Entity resolution for players with missing or multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.parsing import LENIENT
from matchmart.marts.results import team_id_for_side
from matchmart.operators.codebook import Codebook
from matchmart.operators.components import connected_components
from matchmart.operators.reshape import evaluate_once
from matchmart.storage.scratch import materialize_if_large

# Entries that match on all of these columns are treated as the same player.
PLAYER_KEY = ["team_id", "shirt_number", "name_key"]


def build_squad_entries(results: DataFrame, lineups: DataFrame) -> DataFrame:
    """Join the output of `union_lineup_tables` to results and return the distinct entries per team and season.

    Each entry has either a `player_id` or an `unknown_match`, the match in which the id was missing. Rows are
    dictionary-encoded and deduplicated first, so names and numbers are shuffled and cleaned per entry, not per match.
    """
    player_id = F.nullif(LENIENT.long("player_key"), F.lit(football.UNKNOWN_PERSON_ID))
    lineups = lineups.withColumns(
        {"match_id": LENIENT.long("match_id"), "player_id": player_id}
    )
    codebook = Codebook.of(lineups, "lineup_number", "lineup_player", "player_id")
    entries = codebook.decode(
        codebook.encode(lineups.withColumn("is_unknown", F.isnull("player_id")))
        .join(results.hint("shuffle_hash"), "match_id")
        .withColumn("unknown_match", F.when(F.col("is_unknown"), F.col("match_id")))
        .select(team_id_for_side("is_home"), "league_year", "code", "unknown_match")
        .repartition("code", "team_id")
        .distinct()
    )
    cleaned_columns = {
        "shirt_number": LENIENT.integer("lineup_number"),
        "name_key": F.lower(F.trim("lineup_player")),
    }
    return entries.select(
        "team_id",
        "league_year",
        evaluate_once(cleaned_columns),
        "player_id",
        "unknown_match",
    ).filter(F.isnotnull("shirt_number") & (F.col("name_key") != ""))


def resolve_unknown_players(entries: DataFrame) -> DataFrame:
    """Infer missing player ids from other entries with the same team, season, shirt number and name.

    `candidates` counts the matching ids, and `player_id` is null unless there is exactly one.
    """
    return (
        entries.distinct()
        .groupBy("team_id", "league_year", "shirt_number", "name_key")
        .agg(
            F.count("unknown_match").alias("unknown_matches"),
            F.count("player_id").alias("candidates"),
            F.when(F.count("player_id") == 1, F.min("player_id")).alias("player_id"),
        )
        .filter(F.col("unknown_matches") > 0)
    )


def player_id_clusters(entries: DataFrame) -> DataFrame:
    """For players with multiple ids, map each id to the smallest id in its cluster.

    Each id is linked to the minimum id of every `PLAYER_KEY` group it appears in, which gives the same
    connected components as linking all pairs.
    """
    player_ids = materialize_if_large(
        entries.select(*PLAYER_KEY, "player_id").dropna().distinct()
    )
    min_ids = player_ids.groupBy(*PLAYER_KEY).agg(
        F.min("player_id").alias("b"), F.count("*").alias("ids")
    )
    edges = player_ids.join(
        materialize_if_large(min_ids.filter(F.col("ids") > 1)), PLAYER_KEY
    ).select(F.col("player_id").alias("a"), "b")
    clusters = connected_components(edges).toDF("player_id", "canonical_id")
    cluster_sizes = materialize_if_large(
        clusters.groupBy("canonical_id").agg(F.count("*").alias("cluster_size"))
    )
    return clusters.join(cluster_sizes, "canonical_id").select(
        "player_id", "canonical_id", "cluster_size"
    )
