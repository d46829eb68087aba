SELECT *, false AS is_replaced FROM raw_goalscorer ANTI JOIN newest_versions USING (match_id)
UNION ALL BY NAME
SELECT nullif(COLUMNS(*), ''), true AS is_replaced
FROM (SELECT unnest(goalscorer, recursive := true), match_id FROM newest_versions)
