"""Column expressions and SQL-registered functions used by the operators."""
