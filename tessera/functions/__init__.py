"""Column expressions: text folding, tokenising and JSON checks."""
