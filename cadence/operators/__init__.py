"""Generic DataFrame operators: best-row dedup, exact and approximate ranks, checks."""
