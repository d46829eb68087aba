SELECT
    league_id,
    league_year,
    referee,
    count(*) AS match_count,
    sum(cards)::BIGINT AS cards,
    sum(red_cards)::BIGINT AS red_cards,
    sum(home_cards)::BIGINT AS home_cards,
    sum(away_cards)::BIGINT AS away_cards,
    avg(cards) AS cards_per_match,
    any_value(league_rate) AS league_cards_per_match
FROM (SELECT *, avg(cards) OVER (PARTITION BY league_id, league_year) AS league_rate FROM results_with_cards)
WHERE referee IS NOT NULL
GROUP BY ALL
