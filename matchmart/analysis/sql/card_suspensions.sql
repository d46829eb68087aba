WITH counted AS (
    SELECT
        a.*,
        count(DISTINCT card_id) FILTER (card = 'yellow card') AS yellows,
        count(DISTINCT card_id) FILTER (card = 'red card') AS reds
    FROM player_appearances a LEFT JOIN fact_match_cards USING (match_id, player_id)
    GROUP BY ALL
),
totals AS (
    SELECT
        *,
        sum(yellows) OVER (
            PARTITION BY league_id, league_year, team_id, player_id ORDER BY match_date, match_id
        )::BIGINT AS yellow_total
    FROM counted
),
schedule AS (
    SELECT
        match_id,
        team_id,
        lead(match_id) OVER (PARTITION BY league_id, league_year, team_id ORDER BY match_date, match_id)
            AS next_match_id
    FROM team_results
)
SELECT
    match_id,
    team_id,
    player_id,
    if(reds > 0, 'red', 'yellows') AS reason,
    yellow_total,
    next_match_id,
    CASE WHEN next_match_id IS NOT NULL THEN EXISTS (
        SELECT 1
        FROM player_appearances n
        WHERE n.match_id = next_match_id AND n.team_id = t.team_id AND n.player_id = t.player_id
    ) END AS listed_next
FROM totals t JOIN schedule USING (match_id, team_id)
WHERE reds > 0 OR yellow_total // 5 > (yellow_total - yellows) // 5
