"""Column expression helpers. Functions ending in ``_sql`` return SQL strings for catalog views."""
