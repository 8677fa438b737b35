"""Scheduled jobs that load data from the landing zone into bronze."""
