"""Column expressions for exact money arithmetic, text parsing and seeded random values."""
