SELECT
    match_id,
    team_id,
    match_date,
    ifnull(string_agg(result, '') OVER recent, '') AS form,
    ifnull(sum(points) OVER recent, 0)::BIGINT AS form_points,
    ifnull(sum(goals_for) OVER recent, 0)::BIGINT AS form_goals_for,
    ifnull(sum(goals_against) OVER recent, 0)::BIGINT AS form_goals_against,
    match_date - max(match_date) OVER recent AS rest_days
FROM team_results
WINDOW recent AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
