WITH counted AS (
    SELECT *, count(*) AS row_count, string_split(value, '+')[1] AS regular, string_split(value, '+')[2] AS added
    FROM raw_cells
    WHERE value IS NOT NULL
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, 'too_long' AS problem, value, row_count FROM counted WHERE length(value) > 255
UNION ALL
SELECT table_name, column_name, 'unreadable', value, row_count
FROM counted
WHERE CASE
    WHEN column_name = 'match_date' THEN read_date(value) IS NULL
    WHEN column_name = 'match_time' THEN read_time(value) IS NULL
    WHEN column_name SIMILAR TO 'country_id|.*team_id|lineup_number|lineup_position' THEN read_int(value) IS NULL
    WHEN column_name SIMILAR TO 'match_round|player_key|.*_id|.*_score' THEN read_bigint(value) IS NULL
    WHEN column_name = 'time' AND table_name = 'raw_goalscorer'
        THEN read_int(regular) IS NULL OR (added <> '' AND read_int(added) IS NULL)
END
