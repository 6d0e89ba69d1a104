"""Reusable DataFrame query patterns that handle data skew."""
