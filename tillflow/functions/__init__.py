"""Column expressions for numbers, dates and constants. All are built-in Spark expressions and never raise."""
