"""Column-expression helpers shared by the reports (time, money, text, keys)."""
