"""Column expressions shared by the operators: text fields, numbers, times, distances."""
