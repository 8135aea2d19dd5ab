"""Reusable relational building blocks: dedup, fan-out weights, calendars."""
