"""Base tables for analyses, derived lazily from the raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchmart.marts import dimensions, facts, results
from matchmart.sources.tables import Tables, read_raw
from matchmart.storage.scratch import materialize_if_large


class BaseTables:
    """Lazily built base tables. Most depend on `results`, so it is computed once and shared."""

    def __init__(self, raw: Tables):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "BaseTables":
        return cls(read_raw(spark, data_dir))

    @cached_property
    def results(self) -> DataFrame:
        return materialize_if_large(results.match_results(self.raw["matches"]))

    @cached_property
    def team_results(self) -> DataFrame:
        return results.team_results(self.results)

    @cached_property
    def teams(self) -> DataFrame:
        return dimensions.dim_teams(self.raw)

    @cached_property
    def lineups(self) -> DataFrame:
        return facts.fact_match_player_lineups(self.raw)

    @cached_property
    def appearances(self) -> DataFrame:
        return results.player_appearances(self.results, self.lineups)

    @cached_property
    def starts(self) -> DataFrame:
        """Appearances of starting players, computed without reading the substitute tables."""
        return results.player_appearances(
            self.results, facts.starting_lineups(self.raw)
        )

    @cached_property
    def goals(self) -> DataFrame:
        return results.deduplicate_goals(self.results, self.raw["goalscorer"])

    @cached_property
    def timeline(self) -> DataFrame:
        return results.goal_timeline(self.goals)

    @cached_property
    def results_with_cards(self) -> DataFrame:
        return results.with_card_counts(self.results, self.raw["cards"])
