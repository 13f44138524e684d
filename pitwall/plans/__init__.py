"""Jobs of the project: ingests, marts, leaderboards and analytics over the racing feeds."""
