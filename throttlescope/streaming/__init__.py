"""Structured Streaming jobs that update the store as data arrives."""
