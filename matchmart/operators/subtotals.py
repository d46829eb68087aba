"""Aggregates by league and season, with subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.schemas import LEAGUE_SEASON

# Grain names, indexed by the `grouping_id` of a cube over league and season.
GRAINS = ["league_season", "league", "season", "all"]


def league_season_subtotals(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute the aggregates at all four `GRAINS` in one pass. Grouping columns outside a grain are null."""
    grain = F.get(F.lit(GRAINS), F.grouping_id().cast("int"))
    totals_df = df.cube(*LEAGUE_SEASON).agg(*agg_exprs, grain.alias("grain"))
    return totals_df.select("grain", *totals_df.columns[:-1])
