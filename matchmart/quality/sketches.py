"""Approximate data profiling with fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.text import blank_to_null
from matchmart.operators.reshape import union_with_source_label
from matchmart.operators.subtotals import league_season_subtotals
from matchmart.schemas import LEAGUE_SEASON
from matchmart.sources.tables import Tables

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and nearly exact.
PLAYER_SKETCH_BITS = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, the error in a value's count is less than 0.2% of the total row count.
VALUE_COUNTERS = 1000


def player_sketches(results: DataFrame, lineups: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the identified players in the line-ups of each league season's results.

    Duplicates do not affect the sketch, so the line-ups are not deduplicated first.
    """
    players = lineups.filter(football.is_identified("player_id")).join(
        results, "match_id"
    )
    return players.groupBy(*LEAGUE_SEASON).agg(
        F.hll_sketch_agg("player_id", PLAYER_SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct player count at every grain, using only the stored `player_sketches`."""
    return league_season_subtotals(
        sketches, F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players")
    )


def estimate_delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Return the exact maximum and approximate p50, p95 and p99 fetch-to-arrival delay per league, in seconds."""
    quantiles = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}
    delay = (
        (F.col("received_at") - F.col("fetched_at"))
        .cast("decimal(20, 6)")
        .cast("double")
    )
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        deliveries.select(
            "delivery_id",
            blank_to_null("league_id").alias("league_id"),
            delay.alias("delay"),
        )
        .distinct()
        .groupBy("league_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.max("delay").alias("max_delay"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def estimate_frequent_values(tables: Tables, min_support: float = 0.045) -> DataFrame:
    """Return each column's values, including null, whose estimated fraction of rows is at least `min_support`.

    Each table is scanned once, and only the sketches are shuffled.
    """
    top_k = F.lit(math.ceil(1 / min_support) + 1)

    def profile_table(df: DataFrame) -> DataFrame:
        sketches = [
            F.call_function(
                "approx_top_k", F.col(name), top_k, F.lit(VALUE_COUNTERS)
            ).alias(name)
            for name in df.columns
        ]
        summary = df.agg(F.count("*").alias("table_rows"), *sketches)
        return summary.unpivot("table_rows", df.columns, "column_name", "top")

    return (
        union_with_source_label(
            {name: profile_table(df) for name, df in tables.items()}, "table_name"
        )
        .select(
            "table_name",
            "column_name",
            F.inline("top").alias("value", "estimated_rows"),
            "table_rows",
        )
        .filter(F.col("estimated_rows") >= min_support * F.col("table_rows"))
    )
