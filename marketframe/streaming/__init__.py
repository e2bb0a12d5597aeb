"""Structured Streaming jobs that keep bar tables up to date as data lands."""
