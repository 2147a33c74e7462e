"""Table-to-table building blocks: clean, profile, sample, encode, fit, evaluate, score."""
