"""Incremental upkeep of fitted state from streams of event files."""
