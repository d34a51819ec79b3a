"""Column expressions: text rules, exact rounding, fixed-width bins, run stamps."""
