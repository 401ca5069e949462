"""Structured Streaming jobs that incrementally update tables and query results as data arrives."""
