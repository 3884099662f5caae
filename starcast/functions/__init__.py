"""Column expressions and small per-batch helpers. None of them triggers a shuffle."""
