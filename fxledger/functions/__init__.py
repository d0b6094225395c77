"""Column expressions shared by the operators: parsing, time, money and names."""
