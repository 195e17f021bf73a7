"""Storage-independent DataFrame transformations for parsing, cleaning, filtering, reporting and data quality."""
