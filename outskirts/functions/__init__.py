"""Column expressions: geometry, text parsing and reproducible random draws."""
