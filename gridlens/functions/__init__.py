"""Column expressions shared by the operators: calendar fields, clock bands, safe ratios."""
