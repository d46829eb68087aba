-- The results with their card counts, without reloads.
WITH shown AS (
    SELECT DISTINCT read_bigint(c.match_id) AS match_id, time, card, home_player_id, away_player_id
    FROM raw_cards c
    WHERE card IN ('yellow card', 'red card')
)
SELECT
    r.*,
    count(card) AS cards,
    count(*) FILTER (card = 'red card') AS red_cards,
    count(home_player_id) FILTER (away_player_id IS NULL) AS home_cards,
    count(away_player_id) AS away_cards
FROM match_results r LEFT JOIN shown USING (match_id)
GROUP BY ALL
