SELECT * EXCLUDE (fetched_at, response_id) FROM pulled_statistics
