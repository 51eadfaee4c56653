"""Reusable DataFrame operators that take column names and contain no patent-specific logic."""
