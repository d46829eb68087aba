SELECT
    league_id,
    league_year,
    (1 + len(list_filter([15, 30, 45, 60, 75, 90], lambda bound: goal_minute > bound)))::INTEGER AS quarter_hour,
    count(*) AS goals,
    count(*) FILTER (is_home) AS home_side_goals,
    count(*) FILTER (stoppage > 0) AS stoppage_goals,
    count(*) FILTER (home_goals = away_goals) AS equalisers,
    count(*) / sum(count(*)) OVER (PARTITION BY league_id, league_year) AS goal_share
FROM goal_timeline JOIN match_results USING (match_id)
GROUP BY league_id, league_year, quarter_hour
