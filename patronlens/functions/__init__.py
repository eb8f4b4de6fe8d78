"""Column expressions: parsing, calendar arithmetic, money sums, fingerprints and forecast formulas."""
