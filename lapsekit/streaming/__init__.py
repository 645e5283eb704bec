"""Structured Streaming jobs that keep churn tables current as data arrives."""
