"""Column expressions shared by the operators: text parsing, business days and clock differences."""
