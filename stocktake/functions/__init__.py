"""Column-expression helpers (dates, zip codes, roles). All are built-in Spark expressions."""
