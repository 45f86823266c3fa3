"""Runnable jobs: each reads tables from a location, applies operators and returns its result."""
