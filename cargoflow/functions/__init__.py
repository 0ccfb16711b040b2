"""Column expressions shared by the analyses: exact rounding, safe ratios, dates, labels."""
