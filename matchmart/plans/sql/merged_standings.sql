-- The season standings over the matches table that the upsert leaves.
WITH raw_matches AS (SELECT * EXCLUDE (merge_action) FROM upsert_matches)
SELECT * FROM recomputed(season_standings)
