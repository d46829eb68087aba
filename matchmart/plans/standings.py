"""Stored season standings, maintained incrementally from the matches table.

Two helper tables allow the rows affected by a change to be looked up by key: the results, sorted by league season,
and each team's earliest record, which provides the team name used for display and ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analysis.standings import season_standings
from matchmart.functions.parsing import LENIENT
from matchmart.marts.dimensions import extract_team_records
from matchmart.marts.results import match_results, team_results
from matchmart.operators.keys import semi_join, semi_join_on_value, anti_join
from matchmart.operators.pick import least_per_key
from matchmart.plans.steps import write_concurrently
from matchmart.schemas import LEAGUE_SEASON, MATCH_SCHEMA, SEASON_ORDER
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import MicroBatch, Warehouse


class StoredStandings:
    """Keeps a warehouse's live `standings` in sync with its raw `matches`, building the standings if missing."""

    def __init__(self, warehouse: Warehouse):
        self.matches = warehouse.raw.table("matches")
        self.standings = warehouse.live.table("standings")
        self._results = warehouse.live.table("results")
        self._first_sightings = warehouse.live.table("first_sightings")
        if not self.standings.exists():
            self.rebuild()

    def rebuild(self) -> None:
        """Recompute the standings of all league seasons. Required after another job modifies the matches."""
        matches = self.matches.read_as(MATCH_SCHEMA)
        helper_tables = {
            "results": (self._results, match_results(matches), SEASON_ORDER),
            "first_sightings": (
                self._first_sightings,
                _get_earliest_team_records(_extract_identified_teams(matches)),
                ["id"],
            ),
        }

        def write_helper_table(name: str) -> None:
            table, df, sort_columns = helper_tables[name]
            table.overwrite(materialize(df), sort_columns)

        write_concurrently(
            matches.sparkSession, "live table", helper_tables, write_helper_table
        )
        standings = season_standings(
            team_results(self._results.read()), self._first_sightings.read()
        )
        self.standings.overwrite(materialize(standings), SEASON_ORDER)

    def merge(self, updates: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert raw match rows, one per `match_id`, and recompute the standings of the affected league seasons."""
        # Different id strings can parse to the same match, and only its greatest row produces a result.
        ids = updates.select("match_id")
        parsed_ids = updates.select(LENIENT.long("match_id").alias("match_id"))
        existing = materialize(
            semi_join_on_value(
                self.matches.read_near(ids, MATCH_SCHEMA),
                LENIENT.long("match_id"),
                parsed_ids,
            )
        )
        new_results = materialize(
            match_results(anti_join(existing, ids).unionByName(updates))
        )
        team_ids, earliest_records, renamed_ids = self._sighted_anew(
            semi_join(existing, ids), updates
        )

        seasons = match_results(existing).union(new_results).select(*SEASON_ORDER)
        if not renamed_ids.isEmpty():
            seasons = seasons.union(
                semi_join(self.standings.read(), renamed_ids.toDF("team_id")).select(
                    *SEASON_ORDER
                )
            )
        seasons = materialize(seasons.distinct())
        unchanged_results = anti_join(
            semi_join(self._results.read_near(seasons), seasons), parsed_ids
        )
        results = materialize(unchanged_results.unionByName(new_results))
        team_rows = team_results(results)
        team_names = anti_join(
            self._first_sightings.read_near(
                team_rows.select(F.col("team_id").alias("id"))
            ),
            team_ids,
        )
        standings = materialize(
            season_standings(team_rows, team_names.unionByName(earliest_records))
        )

        # Write the matches last, so a retry after a partial failure can find the affected keys from the old rows.
        self.standings.replace(seasons, standings, batch)
        self._results.replace(seasons, results, batch)
        self._first_sightings.replace(team_ids, earliest_records, batch)
        self.matches.replace(ids, updates, batch)

    def _sighted_anew(
        self, replaced: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the affected team ids, their earliest records after the merge, and the ids of renamed teams."""
        removed = _extract_identified_teams(replaced)
        added = _extract_identified_teams(updates)
        team_ids = removed.union(added).select("id")
        previous = materialize(
            semi_join(self._first_sightings.read_near(team_ids), team_ids)
        )
        earliest = materialize(_get_earliest_team_records(previous.union(added)))
        # A full scan of the matches is only needed for teams whose earliest record was removed.
        stale_ids = materialize(
            anti_join(semi_join(earliest, removed), added).select("id")
        )
        if not stale_ids.isEmpty():
            remaining = _extract_identified_teams(
                anti_join(
                    self.matches.read_as(MATCH_SCHEMA), updates.select("match_id")
                )
            )
            recomputed = _get_earliest_team_records(
                semi_join(remaining.union(added), stale_ids)
            )
            earliest = materialize(anti_join(earliest, stale_ids).union(recomputed))
        return (
            team_ids,
            earliest,
            anti_join(previous, earliest.select("id", "team_name")).select("id"),
        )


def _extract_identified_teams(matches: DataFrame) -> DataFrame:
    team_records = extract_team_records(matches).select(
        LENIENT.integer("team_id").alias("id"), "match_date", "team_name"
    )
    return team_records.filter(F.isnotnull("id"))


def _get_earliest_team_records(team_records: DataFrame) -> DataFrame:
    """Return each team's earliest record, which determines its name in `dim_teams`."""
    return least_per_key(
        team_records, ["id"], ["match_date", "team_name"], nulls_high=True
    )


def diff_standings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the teams whose position, matches played or points differ between two standings."""
    join_keys = [*LEAGUE_SEASON, "team_id"]
    metrics = F.struct("position", F.col("matches_played").alias("played"), "points")
    joined = old.select(*join_keys, metrics.alias("old")).join(
        new.select(*join_keys, metrics.alias("new")), join_keys, "full"
    )
    metric_columns = [
        F.col(version)[metric].alias(f"{version}_{metric}")
        for metric in ("position", "played", "points")
        for version in ("old", "new")
    ]
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *join_keys, *metric_columns
    )
