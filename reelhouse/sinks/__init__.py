"""Parquet tables with safe overwrites, upserts and reloads, plus catalog registration."""
