"""Structured Streaming: event time, streaming windows and the jobs."""
