SELECT m.referee, count(c.card_id) AS count
FROM fact_matches m JOIN fact_match_cards c ON c.match_id = m.match_id
GROUP BY m.referee
ORDER BY count DESC, m.referee
