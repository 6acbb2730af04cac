"""Column expressions shared by the operators: list text, dates and guarded arithmetic."""
