SELECT
    league_id,
    league_year,
    team_id,
    old.position AS old_position,
    new.position AS new_position,
    old.matches_played AS old_played,
    new.matches_played AS new_played,
    old.points AS old_points,
    new.points AS new_points
FROM season_standings old FULL JOIN merged_standings new USING (league_id, league_year, team_id)
WHERE [old_position, old_played, old_points] IS DISTINCT FROM [new_position, new_played, new_points]
