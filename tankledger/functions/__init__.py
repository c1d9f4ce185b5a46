"""Column expressions shared by the operators: days, periods and rates."""
