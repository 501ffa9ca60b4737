"""Column expressions: report dates, month arithmetic, source-order references."""
