"""Incremental jobs. Each run processes the files that have arrived, checkpoints and stops."""
