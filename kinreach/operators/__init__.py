"""Reusable DataFrame transformations that are resilient to key skew."""
