"""Structured Streaming jobs: driver statistics, distinct rides and sales staging."""
