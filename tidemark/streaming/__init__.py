"""Structured Streaming jobs that load the three topics into the warehouse tables."""
