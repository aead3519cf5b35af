"""Reusable DataFrame operators that take column names and work on any table."""
