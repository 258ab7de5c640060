"""Column expressions shared by the operators: JSON fields, ISO times, ids and tokens."""
