-- The raw matches under the marts' names and types.
SELECT
    m.match_id AS match_key,
    read_bigint(m.match_id) AS match_id,
    read_bigint(m.country_id) AS country_id,
    read_bigint(m.league_id) AS league_id,
    m.match_status,
    read_date(m.match_date) AS match_date,
    read_time(m.match_time) AS match_time,
    read_bigint(m.match_hometeam_id) AS home_team_id,
    read_bigint(m.match_awayteam_id) AS away_team_id,
    read_bigint(m.match_hometeam_score) AS home_team_score,
    read_bigint(m.match_awayteam_score) AS away_team_score,
    read_bigint(m.match_hometeam_halftime_score) AS home_team_ht_score,
    read_bigint(m.match_awayteam_halftime_score) AS away_team_ht_score,
    read_bigint(m.match_hometeam_extra_score) AS home_team_et_score,
    read_bigint(m.match_awayteam_extra_score) AS away_team_et_score,
    read_bigint(m.match_hometeam_penalty_score) AS home_team_penalty_score,
    read_bigint(m.match_awayteam_penalty_score) AS away_team_penalty_score,
    read_bigint(m.match_hometeam_ft_score) AS home_team_ft_score,
    read_bigint(m.match_awayteam_ft_score) AS away_team_ft_score,
    m.match_hometeam_system AS home_team_system,
    m.match_awayteam_system AS away_team_system,
    read_bigint(m.match_round) AS match_round,
    m.match_stadium AS stadium,
    m.match_referee AS referee,
    m.league_year
FROM raw_matches m
