"""Structured Streaming: sources, results per micro-batch, the stream jobs and their reports."""
