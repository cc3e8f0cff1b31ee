"""Column expressions shared by the marts and reports."""
