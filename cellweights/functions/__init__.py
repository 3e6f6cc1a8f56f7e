"""Column expressions: keyed draws, strict field parsing and row-wise sums."""
