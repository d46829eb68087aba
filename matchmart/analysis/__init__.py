"""Season analyses of standings, teams, players, goals and discipline."""
