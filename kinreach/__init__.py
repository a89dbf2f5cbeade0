"""Audience expansion on Spark: find the web users who browse like a campaign's converters and tag them."""

__version__ = "0.1.0"
