"""DataFrame-to-DataFrame operators: history, rates, sessions, text, encoding, profiling, ranking, metrics, models."""
