"""DataFrame operators: quality checks, cleaning, metrics, as-of lookups, investments and reports."""
