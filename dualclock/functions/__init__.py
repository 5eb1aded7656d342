"""Column expressions: labels, targets, calendar parts, code flags and exact rounding."""
