"""Structured Streaming jobs. Each incrementally updates an output table and resumes from its checkpoint."""
