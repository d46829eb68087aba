"""Entity resolution for players, referees and matches that have multiple ids or names in the feed."""
