"""Structured Streaming jobs: incremental dedupe, running aggregates and login checks."""
