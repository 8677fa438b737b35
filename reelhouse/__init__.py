"""A film catalogue lakehouse on Spark that turns landed JSON into tested dashboard tables."""

__version__ = "0.1.0"
