"""Structured Streaming jobs that update warehouse tables as ratings and tags arrive."""
