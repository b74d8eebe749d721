"""Continuous loads with Structured Streaming: facts, dimension members, deduplication."""
