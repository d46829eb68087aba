SELECT
    team_id,
    a.player_id AS player_a,
    b.player_id AS player_b,
    count(*) AS starts_together,
    sum(points)::BIGINT AS points,
    sum(goals_for)::BIGINT AS goals_for,
    sum(goals_against)::BIGINT AS goals_against,
    min(t.match_date) AS first_date,
    max(t.match_date) AS last_date
FROM team_results t
JOIN player_appearances a USING (match_id, team_id)
JOIN player_appearances b USING (match_id, team_id)
WHERE a.started AND b.started AND a.player_id < b.player_id
GROUP BY ALL
