"""DataFrame-to-DataFrame operators: cleaning, statistics, scoring, ranking."""
