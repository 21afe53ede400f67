"""Column expressions shared by the operators: time, classification, measures."""
