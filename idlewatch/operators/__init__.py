"""DataFrame-to-DataFrame operators. Key, time column and durations are parameters."""
