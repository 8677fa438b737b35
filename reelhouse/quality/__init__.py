"""Data quality tests and audits, from landed files to silver keys."""
