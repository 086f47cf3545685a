"""Column expressions and array helpers that work on one row, or one batch of rows, at a time."""
