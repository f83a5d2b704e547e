"""Transform captured pages into articles, summaries, counts and company mentions."""
