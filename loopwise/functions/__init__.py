"""Column expressions: time arithmetic, numeric helpers, traffic rules and mergeable aggregates."""
